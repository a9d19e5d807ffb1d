-- Per ticker and month: feature rows in both versions of the table, changed, added and removed.
WITH
a AS (SELECT date, ticker, [CASE WHEN NOT isnan(rsi_14) THEN rsi_14 END, CASE WHEN NOT isnan(momentum_10d) THEN momentum_10d END,
      CASE WHEN NOT isnan(vol_21d) THEN vol_21d END] AS v FROM feat_daily_prior),
b AS (SELECT date, ticker, [CASE WHEN NOT isnan(rsi_14) THEN rsi_14 END, CASE WHEN NOT isnan(momentum_10d) THEN momentum_10d END,
      CASE WHEN NOT isnan(vol_21d) THEN vol_21d END] AS v FROM feat_daily),
-- One row per key and feature.
f AS (
    SELECT coalesce(a.date, b.date) AS date, coalesce(a.ticker, b.ticker) AS ticker, a.v IS NOT NULL AS old, b.v IS NOT NULL AS new,
           a.v[i] AS x, b.v[i] AS y
    FROM a FULL JOIN b ON a.date = b.date AND a.ticker = b.ticker, range(1, 4) AS r(i)
),
k AS (
    SELECT date, ticker, any_value(old) AS old, any_value(new) AS new,
           bool_or((x IS NULL) <> (y IS NULL) OR coalesce(abs(x - y) > 1e-6 * greatest(abs(x), abs(y)), false)) AS changed
    FROM f GROUP BY ALL
)
SELECT ticker, date_trunc('month', date)::DATE AS month, count(*) FILTER (old AND new) AS common_rows,
       count(*) FILTER (old AND new AND changed) AS changed_rows, count(*) FILTER (NOT old) AS added_rows,
       count(*) FILTER (NOT new) AS removed_rows
FROM k GROUP BY ALL
