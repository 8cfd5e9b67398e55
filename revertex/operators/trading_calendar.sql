-- Every weekday of 2024 marked against the exchange calendar.
SELECT d::DATE AS session, m.session IS NOT NULL AS is_open, m.close_ts
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS g(d)
LEFT JOIN market_calendar AS m ON m.session = d::DATE
WHERE isodow(d) <= 5
