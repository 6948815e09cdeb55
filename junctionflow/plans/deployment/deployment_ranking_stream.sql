SELECT * EXCLUDE (peak_vehicle_count) FROM $daily_scores
