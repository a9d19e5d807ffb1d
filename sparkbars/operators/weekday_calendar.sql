-- Monday-Friday dates from the earliest to the latest price date.
SELECT CAST(d AS DATE) AS d
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d
      FROM equity_bars HAVING min(date) IS NOT NULL)
WHERE isodow(d) <= 5
