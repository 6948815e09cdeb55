SELECT * FROM $export_backfill WHERE local_day = DATE '2025-03-13'
