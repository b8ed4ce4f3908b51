SELECT * FROM sighting_runs
