SELECT * EXCLUDE (file_path, line_no)
FROM $exported_readings AS exported ANTI JOIN sensor_readings USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, line_no) = 1
