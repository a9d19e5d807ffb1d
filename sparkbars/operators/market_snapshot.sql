-- Each symbol's own latest price and return with its latest stored features.
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
h AS (
    SELECT date, symbol AS ticker, close,
           CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) = 0 THEN NULL ELSE close / lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) - 1 END AS ret_1d
    FROM b
),
lp AS (
    SELECT ticker, arg_max(struct_pack(date, close, ret_1d), date) AS p
    FROM h WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker
),
lf AS (
    SELECT ticker, arg_max(struct_pack(date, rsi_14, momentum_10d, vol_21d), date) AS f
    FROM feat_daily WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker
)
SELECT lp.ticker, lp.p.date AS price_date, lp.p.close AS close, lp.p.ret_1d AS ret_1d,
       lf.f.date AS feature_date, lf.f.rsi_14 AS rsi_14, lf.f.momentum_10d AS momentum_10d, lf.f.vol_21d AS vol_21d
FROM lp LEFT JOIN lf ON lp.ticker = lf.ticker
