SELECT sensor_id, window_start, readings, total_vehicle_count,
    greatest(congestion_index, 0) AS congestion_index, is_negative AS was_floored, is_congested
FROM $message_windows
