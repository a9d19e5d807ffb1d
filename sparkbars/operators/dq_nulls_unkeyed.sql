-- Missing dates and closes of the price table taken as one series (NaN close counts as missing).
SELECT CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_date,
       CAST(sum(CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END) AS BIGINT) AS null_close
FROM equity_bars
