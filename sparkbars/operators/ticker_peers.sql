-- The ten other symbols whose stored returns correlate best with each symbol's, over at least 250 common dates.
WITH r AS (SELECT symbol, date, ret_1d AS x FROM fact_prices WHERE ret_1d IS NOT NULL AND NOT isnan(ret_1d)),
p AS (
    SELECT a.symbol AS ticker, b.symbol AS peer, count(*) AS common_dates, round(corr(a.x, b.x), 6) AS correlation
    FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 250 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank, peer, common_dates, correlation
FROM p QUALIFY rank <= 10
