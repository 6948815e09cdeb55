SELECT DISTINCT sensor_id, event_time, vehicle_count, speed AS avg_speed FROM $valid_messages
