SELECT * EXCLUDE (readings, alerts, is_negative) FROM $message_windows
