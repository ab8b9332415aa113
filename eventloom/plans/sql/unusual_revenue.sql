WITH purchases AS (
    SELECT DISTINCT * REPLACE (price + 0.0 AS price) FROM store_events WHERE event_type = 'purchase' AND event_time IS NOT NULL
), sold AS (
    SELECT date_trunc('hour', event_time) AS hour_start, sum(price) FILTER (NOT isnan(price)) AS revenue FROM purchases GROUP BY 1
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM sold
), revenues AS (
    SELECT hour_start, round(100 * coalesce(revenue, 0)) AS cents, (dayofweek(hour_start), hour(hour_start)) AS slot
    FROM hours LEFT JOIN sold USING (hour_start)
), usual AS (
    SELECT *, median(cents) OVER (PARTITION BY slot) AS expected FROM revenues
), spread AS (
    SELECT *, median(abs(cents - expected)) OVER (PARTITION BY slot) AS deviation FROM usual
)
SELECT hour_start, cents / 100 AS revenue, expected / 100 AS expected, deviation / 100 AS deviation,
    abs(cents - expected) > 5 * deviation AS unusual
FROM spread
