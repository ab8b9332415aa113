-- Live-feed rows of 2024-01-14, by the half-open range [2024-01-14, 2024-01-15).
SELECT * FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00'
