-- Distinct rows of the history.
SELECT DISTINCT * FROM store_events
