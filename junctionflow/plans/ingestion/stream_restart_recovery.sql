SELECT sensor_id, window_start, readings, alerts, total_vehicle_count FROM $message_windows
