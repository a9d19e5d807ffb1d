-- 1-based position of each row in its symbol's series: date order, missing dates last,
-- then the price and volume values (a missing or NaN close counts as missing).
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
)
SELECT symbol, date, close,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS BIGINT) AS rn
FROM b
