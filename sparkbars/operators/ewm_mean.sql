-- Recursive exponential mean of gain (alpha 1/14), shown once 14 gains were seen.
WITH RECURSIVE b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
d AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS rn,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS delta,
           lag(close, 10) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS close_10,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
    FROM b
),
g AS (
    SELECT *,
           CASE WHEN delta IS NULL THEN NULL ELSE greatest(delta, 0.0) END AS gain,
           CASE WHEN delta IS NULL THEN NULL ELSE greatest(-delta, 0.0) END AS loss,
           CASE WHEN lag(cf) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) = 0 THEN NULL ELSE cf / lag(cf) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) - 1 END AS ret_f
    FROM d
),
e(symbol, rn, mg, ml, seen, lastrn) AS (
    SELECT symbol, rn, gain, loss,
           CASE WHEN gain IS NULL THEN 0 ELSE 1 END,
           CASE WHEN gain IS NULL THEN NULL ELSE rn END
    FROM g WHERE rn = 1
    UNION ALL
    SELECT g.symbol, g.rn,
           CASE WHEN g.gain IS NULL THEN e.mg
                WHEN e.seen = 0 THEN g.gain
                WHEN e.mg = g.gain THEN e.mg
                ELSE (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) * e.mg + (1::DOUBLE / 14) * g.gain)
                     / (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) + 1::DOUBLE / 14) END,
           CASE WHEN g.loss IS NULL THEN e.ml
                WHEN e.seen = 0 THEN g.loss
                WHEN e.ml = g.loss THEN e.ml
                ELSE (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) * e.ml + (1::DOUBLE / 14) * g.loss)
                     / (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) + 1::DOUBLE / 14) END,
           e.seen + CASE WHEN g.gain IS NULL THEN 0 ELSE 1 END,
           CASE WHEN g.gain IS NULL THEN e.lastrn ELSE g.rn END
    FROM e JOIN g ON g.symbol IS NOT DISTINCT FROM e.symbol AND g.rn = e.rn + 1
)
SELECT g.symbol, g.date, CASE WHEN e.seen >= 14 THEN e.mg END AS ewm_gain_14
FROM g JOIN e ON g.symbol IS NOT DISTINCT FROM e.symbol AND g.rn = e.rn
