-- Per symbol: latest date and weekdays stale as of 2025-01-03.
WITH t AS (
    SELECT symbol AS ticker, max(date) AS max_date FROM equity_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol
)
SELECT ticker, max_date,
       CAST(abs((5 * floor(date_diff('day', DATE '1970-01-05', DATE '2025-01-03') / 7) + least((date_diff('day', DATE '1970-01-05', DATE '2025-01-03') % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', max_date) / 7) + least((date_diff('day', DATE '1970-01-05', max_date) % 7 + 7) % 7, 5))) AS BIGINT) AS business_days_stale,
       abs((5 * floor(date_diff('day', DATE '1970-01-05', DATE '2025-01-03') / 7) + least((date_diff('day', DATE '1970-01-05', DATE '2025-01-03') % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', max_date) / 7) + least((date_diff('day', DATE '1970-01-05', max_date) % 7 + 7) % 7, 5))) > 3 AS stale
FROM t
