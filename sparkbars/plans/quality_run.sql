-- Every check with value, severity and outcome, then the verdict (as of 2025-01-03).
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
),
gaps AS (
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
),
fn AS (
    SELECT CAST(sum(CASE WHEN rsi_14 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rsi,
           CAST(sum(CASE WHEN momentum_10d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_mom,
           CAST(sum(CASE WHEN vol_21d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_vol
    FROM feat_daily
),
rows AS (
    SELECT 'null_date' AS "check", null_date AS value, 'hard' AS severity FROM nulls
    UNION ALL SELECT 'null_ticker', null_ticker, 'hard' FROM nulls
    UNION ALL SELECT 'null_close', null_close, 'hard' FROM nulls
    UNION ALL SELECT 'null_ret_1d_excl_first', null_ret_1d_excl_first, 'hard' FROM nulls
    UNION ALL SELECT 'null_ret_1d_first_rows', null_ret_1d_first_rows, 'info' FROM nulls
    UNION ALL SELECT 'n_dupes', n_dupes, 'hard' FROM dupes
    UNION ALL SELECT 'missing_weekdays', CAST(sum(missing_weekdays_estimate) AS BIGINT), 'info' FROM est
    UNION ALL SELECT 'null_rsi', null_rsi, 'info' FROM fn
    UNION ALL SELECT 'null_mom', null_mom, 'info' FROM fn
    UNION ALL SELECT 'null_vol', null_vol, 'info' FROM fn
    UNION ALL SELECT 'business_days_since_max_date', business_days_since_max_date, 'hard' FROM fresh
),
judged AS (
    SELECT "check", value, severity,
           CASE WHEN severity = 'info' THEN true
                WHEN "check" = 'business_days_since_max_date' THEN coalesce(value <= 3, false)
                ELSE coalesce(value = 0, false) END AS passed
    FROM rows
)
SELECT * FROM judged
UNION ALL
SELECT 'verdict', CAST(sum(CASE WHEN passed THEN 0 ELSE 1 END) AS BIGINT), 'hard',
       sum(CASE WHEN passed THEN 0 ELSE 1 END) = 0
FROM judged
