SELECT * FROM live_writes
