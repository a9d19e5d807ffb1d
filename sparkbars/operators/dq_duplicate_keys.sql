-- Number of (date, symbol) keys on more than one row.
SELECT CAST(count(*) AS BIGINT) AS n_dupes
FROM (SELECT date, symbol FROM equity_bars GROUP BY date, symbol HAVING count(*) > 1)
