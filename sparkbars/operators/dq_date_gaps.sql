-- Missing weekdays inside each symbol's own span.
WITH gaps AS (
    SELECT symbol AS ticker, min(date) AS min_d, max(date) AS max_d,
           CAST(count(DISTINCT CASE WHEN isodow(date) <= 5 THEN date END) AS BIGINT) AS have_days
    FROM equity_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL
    GROUP BY symbol
),
est AS (
    SELECT ticker, min_d, max_d, have_days,
           CAST((5 * floor(date_diff('day', DATE '1970-01-05', max_d + 1) / 7) + least((date_diff('day', DATE '1970-01-05', max_d + 1) % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', min_d) / 7) + least((date_diff('day', DATE '1970-01-05', min_d) % 7 + 7) % 7, 5)) - have_days AS BIGINT) AS missing_weekdays_estimate
    FROM gaps WHERE have_days > 0
)
SELECT * FROM est
