SELECT msg_partition, msg_offset, msg_time, octet_length(msg_value)::INTEGER AS value_bytes, reason
FROM $parsed_messages
WHERE reason IS NOT NULL
