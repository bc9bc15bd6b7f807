SELECT * EXCLUDE (landed_at, outcome) FROM record_trips WHERE outcome = 'loaded'
