-- Weekdays between the latest price date and 2025-01-03; passes at three or fewer.
WITH f AS (
    SELECT max(date) AS max_date,
           CAST(abs((5 * floor(date_diff('day', DATE '1970-01-05', DATE '2025-01-03') / 7) + least((date_diff('day', DATE '1970-01-05', DATE '2025-01-03') % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', max(date)) / 7) + least((date_diff('day', DATE '1970-01-05', max(date)) % 7 + 7) % 7, 5))) AS BIGINT) AS business_days_since_max_date
    FROM equity_bars
)
SELECT max_date, business_days_since_max_date, coalesce(business_days_since_max_date <= 3, false) AS passed FROM f
