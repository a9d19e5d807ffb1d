-- One-day simple return per symbol series (date order, NULL dates last).
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
p AS (SELECT symbol, date, close, volume, lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS prev FROM b)
SELECT symbol, date, close, volume,
       CASE WHEN prev = 0 THEN NULL ELSE close / prev - 1 END AS ret_1d
FROM p
