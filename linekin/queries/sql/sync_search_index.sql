SELECT * FROM synced_rows
