-- Distinct Monday-Friday dates per symbol; symbols with weekend rows only are absent.
SELECT symbol AS ticker,
       CAST(count(DISTINCT date) AS BIGINT) AS have_days
FROM equity_bars
WHERE date IS NOT NULL AND symbol IS NOT NULL AND isodow(date) <= 5
GROUP BY symbol
