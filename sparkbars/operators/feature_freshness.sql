-- Per priced ticker: latest price and feature dates and how many weekdays features trail.
WITH p AS (
    SELECT symbol AS ticker, max(date) AS price_date FROM equity_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol
),
f AS (
    SELECT ticker, max(date) AS feature_date FROM feat_daily
    WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker
),
j AS (
    SELECT p.ticker, p.price_date, f.feature_date,
           CASE WHEN f.feature_date IS NOT NULL THEN CAST(greatest((5 * floor(date_diff('day', DATE '1970-01-05', p.price_date) / 7) + least((date_diff('day', DATE '1970-01-05', p.price_date) % 7 + 7) % 7, 5)) - (5 * floor(date_diff('day', DATE '1970-01-05', f.feature_date) / 7) + least((date_diff('day', DATE '1970-01-05', f.feature_date) % 7 + 7) % 7, 5)), 0) AS BIGINT) END AS weekdays_behind
    FROM p LEFT JOIN f ON p.ticker = f.ticker
)
SELECT ticker, price_date, feature_date, weekdays_behind, coalesce(weekdays_behind > 3, true) AS stale FROM j
