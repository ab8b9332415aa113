-- History rows up to and including 2024-01-14 00:00 UTC.
SELECT * FROM store_events WHERE event_time <= TIMESTAMPTZ '2024-01-14 00:00:00+00'
