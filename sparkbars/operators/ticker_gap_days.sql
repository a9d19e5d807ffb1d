-- Weekdays inside each symbol's span with no row, for symbols with a weekday row.
WITH pairs AS (
    SELECT DISTINCT symbol AS ticker, date FROM equity_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
spans AS (
    SELECT ticker, min(date) AS min_d, max(date) AS max_d
    FROM pairs GROUP BY ticker
    HAVING count(CASE WHEN isodow(date) <= 5 THEN 1 END) > 0
),
days AS (
    SELECT s.ticker, CAST(g.d AS DATE) AS d
    FROM spans s, LATERAL generate_series(s.min_d, s.max_d, INTERVAL 1 DAY) g(d)
    WHERE isodow(g.d) <= 5
)
SELECT d.ticker, d.d AS missing_date
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.ticker = d.ticker AND p.date = d.d)
