-- Stored versus freshly computed features on shared keys, with a change flag.
WITH RECURSIVE b0 AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
b AS (
    SELECT * FROM b0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY close ASC NULLS LAST, open ASC NULLS LAST,
                               high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) = 1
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
),
f AS (
    SELECT g.symbol, g.date, g.rn,
           CASE WHEN count(gain) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 13 PRECEDING) = 14
                THEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 13 PRECEDING) END AS mean_gain,
           CASE WHEN count(loss) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 13 PRECEDING) = 14
                THEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 13 PRECEDING) END AS mean_loss,
           CASE WHEN close_10 = 0 THEN NULL ELSE close / close_10 - 1 END AS momentum_10d,
           CASE WHEN count(ret_f) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 20 PRECEDING) = 21
                THEN stddev_samp(ret_f) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST ROWS 20 PRECEDING) END AS vol_21d
    FROM g
),
x AS (
    SELECT f.*,
           coalesce(f.mean_gain, CASE WHEN e.seen >= 14 THEN e.mg END) AS gg,
           coalesce(f.mean_loss, CASE WHEN e.seen >= 14 THEN e.ml END) AS ll
    FROM f JOIN e ON f.symbol IS NOT DISTINCT FROM e.symbol AND f.rn = e.rn
),
feat AS (
    SELECT date, symbol AS ticker,
           CASE WHEN gg IS NULL OR ll IS NULL OR ll = 0 THEN NULL ELSE 100 - 100 / (1 + gg / ll) END AS rsi_14,
           momentum_10d, vol_21d
    FROM x
),
j AS (
    SELECT s.date, s.ticker,
           s.rsi_14 AS stored_rsi_14, n.rsi_14 AS new_rsi_14,
           s.momentum_10d AS stored_momentum_10d, n.momentum_10d AS new_momentum_10d,
           s.vol_21d AS stored_vol_21d, n.vol_21d AS new_vol_21d
    FROM feat_daily s JOIN feat n ON s.date = n.date AND s.ticker = n.ticker
)
SELECT *,
       ((stored_rsi_14 IS NULL) <> (new_rsi_14 IS NULL)
        OR abs(stored_rsi_14 - new_rsi_14) > 1e-6 * greatest(abs(stored_rsi_14), abs(new_rsi_14))
        OR (stored_momentum_10d IS NULL) <> (new_momentum_10d IS NULL)
        OR abs(stored_momentum_10d - new_momentum_10d) > 1e-6 * greatest(abs(stored_momentum_10d), abs(new_momentum_10d))
        OR (stored_vol_21d IS NULL) <> (new_vol_21d IS NULL)
        OR abs(stored_vol_21d - new_vol_21d) > 1e-6 * greatest(abs(stored_vol_21d), abs(new_vol_21d))) IS TRUE AS changed
FROM j
