-- The raw price table projected to date, ticker and close (no fact table exists beside it).
SELECT CAST(date AS DATE) AS date, CAST(symbol AS VARCHAR) AS ticker, CAST(close AS DOUBLE) AS close
FROM equity_bars
