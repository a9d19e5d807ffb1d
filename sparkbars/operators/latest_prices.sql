-- Prices and full-history returns on the table-wide latest date.
WITH b AS (
    SELECT symbol, date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM equity_bars
),
h AS (
    SELECT date, symbol AS ticker, close,
           CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) = 0 THEN NULL ELSE close / lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) - 1 END AS ret_1d
    FROM b
)
SELECT date, ticker, close, ret_1d FROM h WHERE date = (SELECT max(date) FROM equity_bars)
