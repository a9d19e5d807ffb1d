-- Downloads per symbol that cover its missing trading days, each planned for the earliest day still open.
WITH RECURSIVE
d AS (
    SELECT symbol, date, coalesce(bool_or(close IS NOT NULL AND NOT isnan(close) AND close <> 0), false) AS priced
    FROM equity_bars WHERE date IS NOT NULL AND symbol IS NOT NULL GROUP BY symbol, date
),
span AS (SELECT symbol, min(date) AS a, max(date) AS b FROM d GROUP BY symbol),
present AS (SELECT date, count(*) AS n FROM d WHERE isodow(date) <= 5 GROUP BY date),
trading AS (
    SELECT p.date FROM present p JOIN span s ON p.date BETWEEN s.a AND s.b
    GROUP BY p.date, p.n HAVING 2 * p.n >= count(*)
),
missing AS (
    SELECT s.symbol, t.date FROM span s JOIN trading t ON t.date BETWEEN s.a AND s.b
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = s.symbol AND d.date = t.date AND d.priced)
),
plan AS (
    SELECT symbol, min(date) AS day FROM missing GROUP BY symbol
    UNION ALL
    SELECT p.symbol, min(m.date) FROM plan p JOIN missing m ON m.symbol = p.symbol AND m.date > p.day + 120
    GROUP BY p.symbol, p.day
)
SELECT p.symbol, least(p.day + 120, (SELECT max(date) FROM d)) AS as_of, p.day AS first_missing, count(*) AS missing_days
FROM plan p JOIN missing m ON m.symbol = p.symbol AND m.date BETWEEN p.day AND p.day + 120
GROUP BY p.symbol, p.day
