"""Model fitting, forecasting and classification on the cluster, using DataFrame-based features."""
