-- History rows whose price is exactly zero.
SELECT * FROM store_events WHERE price = 0
