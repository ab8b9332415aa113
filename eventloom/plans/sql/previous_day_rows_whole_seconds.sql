-- Live-feed rows of 2024-01-14 with both bounds inclusive at whole seconds.
SELECT * FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time <= TIMESTAMPTZ '2024-01-14 23:59:59+00'
