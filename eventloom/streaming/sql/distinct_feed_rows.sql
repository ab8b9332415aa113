-- Each distinct live-feed row once.
SELECT DISTINCT * FROM store_events_live
