-- Total return and worst drawdown of each ticker, from sums of logarithms of the stored growth.
WITH w AS (
    SELECT symbol, date,
           exp(sum(ln(1 + CASE WHEN ret_1d IS NULL OR isnan(ret_1d) THEN 0 ELSE ret_1d END)) OVER (PARTITION BY symbol ORDER BY date)) AS wealth
    FROM fact_prices
),
h AS (SELECT *, greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY date)) AS high FROM w)
SELECT symbol AS ticker, min(date) AS first_date, max(date) AS last_date, arg_max(wealth, date) - 1 AS total_return,
       max(1 - wealth / high) AS max_drawdown
FROM h GROUP BY symbol
