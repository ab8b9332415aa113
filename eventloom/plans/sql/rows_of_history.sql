-- Every stored row of the history, as stored.
SELECT * FROM store_events
