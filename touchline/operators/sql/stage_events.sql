-- uses: events
SELECT * FROM staged_events
