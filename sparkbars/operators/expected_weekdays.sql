-- Weekdays inside each symbol's span, counted by joining a day-by-day weekday calendar.
WITH spans AS (
    SELECT symbol AS ticker, min(date) AS min_d, max(date) AS max_d
    FROM equity_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL
    GROUP BY symbol
),
cal AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series((SELECT min(min_d) FROM spans), (SELECT max(max_d) FROM spans), INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5
)
SELECT s.ticker, s.min_d, s.max_d, CAST(count(c.d) AS BIGINT) AS expected_days
FROM spans s LEFT JOIN cal c ON c.d BETWEEN s.min_d AND s.max_d
GROUP BY s.ticker, s.min_d, s.max_d
