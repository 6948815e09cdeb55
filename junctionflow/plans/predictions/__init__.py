"""Model fitting, forecasting and classification."""
