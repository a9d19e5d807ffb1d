-- Missing-value counts; a missing return is allowed on each series' first row.
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
r AS (
    SELECT symbol, date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS rn,
           CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) = 0 THEN NULL ELSE close / lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) - 1 END AS ret_1d
    FROM b
),
nulls AS (
    SELECT CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_date,
           CAST(sum(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ticker,
           CAST(sum(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_close,
           CAST(sum(CASE WHEN rn > 1 AND ret_1d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ret_1d_excl_first,
           CAST(sum(CASE WHEN rn = 1 AND ret_1d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ret_1d_first_rows
    FROM r
),
dupes AS (
    SELECT CAST(count(*) AS BIGINT) AS n_dupes
    FROM (SELECT date, symbol FROM equity_bars GROUP BY date, symbol HAVING count(*) > 1)
),
fresh AS (
    SELECT max(date) AS max_date,
           CAST(abs((5 * floor(date_diff('day', DATE '1970-01-05', DATE '2025-01-03') / 7) + least((date_diff('day', DATE '1970-01-05', DATE '2025-01-03') % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', max(date)) / 7) + least((date_diff('day', DATE '1970-01-05', max(date)) % 7 + 7) % 7, 5))) AS BIGINT) AS business_days_since_max_date
    FROM equity_bars
)
SELECT * FROM nulls
