-- Row-to-row close change split into gain and loss.
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
d AS (SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS delta FROM b)
SELECT symbol, date, delta,
       CASE WHEN delta IS NULL THEN NULL ELSE greatest(delta, 0.0) END AS gain,
       CASE WHEN delta IS NULL THEN NULL ELSE greatest(-delta, 0.0) END AS loss
FROM d
