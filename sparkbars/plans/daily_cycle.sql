-- The joined history after a whole daily cycle that starts with empty tables.
WITH RECURSIVE first AS (
    SELECT pull_id, arg_min(cells, bar_ts) AS cells FROM vendor_rows GROUP BY pull_id
),
named AS (
    SELECT pull_id,
           list_transform(cells, lambda c: replace(lower(array_to_string(
               list_filter([c.level0, c.level1], lambda x: x IS NOT NULL AND x <> ''), '_')), ' ', '_')) AS names
    FROM first
),
lay AS (
    SELECT p.pull_id, p.run_id, upper(trim(p.requested, ' ')) AS symbol, lower(trim(p.requested, ' ')) AS t,
           n.names, n.names IS NOT NULL AS has_rows, coalesce(lower(p.index_name) = 'date', false) AS has_date
    FROM vendor_pulls p LEFT JOIN named n ON p.pull_id = n.pull_id
),
pos AS (
    SELECT *,
           coalesce(list_position(names, 'open'), list_position(names, 'open_' || t),
                    list_position(names, t || '_open'),
                    list_position(list_transform(names, lambda n: starts_with(n, 'open_')), true), 0) AS pos_open,
           coalesce(list_position(names, 'high'), list_position(names, 'high_' || t),
                    list_position(names, t || '_high'),
                    list_position(list_transform(names, lambda n: starts_with(n, 'high_')), true), 0) AS pos_high,
           coalesce(list_position(names, 'low'), list_position(names, 'low_' || t),
                    list_position(names, t || '_low'),
                    list_position(list_transform(names, lambda n: starts_with(n, 'low_')), true), 0) AS pos_low,
           coalesce(list_position(names, 'close'), list_position(names, 'close_' || t),
                    list_position(names, t || '_close'),
                    list_position(list_transform(names, lambda n: starts_with(n, 'close_')), true), 0) AS pos_close,
           coalesce(list_position(names, 'volume'), list_position(names, 'volume_' || t),
                    list_position(names, t || '_volume'),
                    list_position(list_transform(names, lambda n: starts_with(n, 'volume_')), true), 0) AS pos_volume
    FROM lay
),
judged AS (
    SELECT *,
           list_filter(['open', 'high', 'low', 'close', 'volume'],
                       lambda f, i: [pos_open, pos_high, pos_low, pos_close, pos_volume][i] = 0) AS missing
    FROM pos
),
why AS (
    SELECT *,
           CASE WHEN NOT has_rows THEN 'empty'
                WHEN len(missing) > 0 THEN 'missing:' || array_to_string(missing, ',')
                WHEN NOT has_date THEN 'no_date' END AS reason
    FROM judged
),
bars AS (
    SELECT r.pull_id, r.bar_ts, CAST(r.bar_ts AS DATE) AS date,
           r.cells[w.pos_open].value AS open, r.cells[w.pos_high].value AS high,
           r.cells[w.pos_low].value AS low, r.cells[w.pos_close].value AS close,
           CAST(round(r.cells[w.pos_volume].value) AS BIGINT) AS volume, w.symbol, w.run_id
    FROM vendor_rows r JOIN why w ON r.pull_id = w.pull_id
    WHERE w.reason IS NULL
),
accepted AS (
    SELECT b.*, l.loader, l.as_of
    FROM bars b JOIN loader_runs l ON b.run_id = l.run_id
    WHERE b.date BETWEEN CAST(l.as_of - INTERVAL 120 DAY AS DATE) AND l.as_of
),
landed AS (
    SELECT * FROM accepted a WHERE run_id = (SELECT max(run_id) FROM accepted o WHERE o.loader = a.loader AND o.as_of = a.as_of)
),
warehouse AS (
    SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM landed
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY as_of DESC, run_id DESC, pull_id DESC, bar_ts DESC) = 1
),
d AS (
    SELECT *, row_number() OVER w AS rn, close - lag(close) OVER w AS delta, lag(close, 10) OVER w AS close_10,
           CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS ret_1d
    FROM warehouse WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
g AS (SELECT *, greatest(delta, 0.0) + 0 * delta AS gain, greatest(-delta, 0.0) + 0 * delta AS loss FROM d),
e(symbol, rn, mg, ml, seen, lastrn) AS (
    SELECT symbol, rn, gain, loss,
           CASE WHEN gain IS NULL THEN 0 ELSE 1 END,
           CASE WHEN gain IS NULL THEN NULL ELSE rn END
    FROM g WHERE rn = 1
    UNION ALL
    SELECT g.symbol, g.rn,
           CASE WHEN g.gain IS NULL THEN e.mg
                WHEN e.seen = 0 THEN g.gain
                WHEN e.mg = g.gain THEN e.mg
                ELSE (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) * e.mg + (1::DOUBLE / 14) * g.gain)
                     / (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) + 1::DOUBLE / 14) END,
           CASE WHEN g.loss IS NULL THEN e.ml
                WHEN e.seen = 0 THEN g.loss
                WHEN e.ml = g.loss THEN e.ml
                ELSE (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) * e.ml + (1::DOUBLE / 14) * g.loss)
                     / (pow(1 - 1::DOUBLE / 14, g.rn - e.lastrn) + 1::DOUBLE / 14) END,
           e.seen + CASE WHEN g.gain IS NULL THEN 0 ELSE 1 END,
           CASE WHEN g.gain IS NULL THEN e.lastrn ELSE g.rn END
    FROM e JOIN g ON g.symbol IS NOT DISTINCT FROM e.symbol AND g.rn = e.rn + 1
),
f AS (
    SELECT *,
           CASE WHEN count(gain) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) = 14 THEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) END AS mean_gain,
           CASE WHEN count(loss) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) = 14 THEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) END AS mean_loss,
           CASE WHEN close_10 = 0 THEN NULL ELSE close / close_10 - 1 END AS momentum_10d,
           CASE WHEN count(ret_1d) OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING) = 21 THEN stddev_samp(ret_1d) OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING) END AS vol_21d
    FROM g
),
x AS (
    SELECT f.*, coalesce(f.mean_gain, CASE WHEN e.seen >= 14 THEN e.mg END) AS gg,
           coalesce(f.mean_loss, CASE WHEN e.seen >= 14 THEN e.ml END) AS ll
    FROM f JOIN e ON f.symbol = e.symbol AND f.rn = e.rn
)
SELECT date, symbol AS ticker, close, ret_1d,
       CASE WHEN gg IS NULL OR ll IS NULL OR ll = 0 THEN NULL ELSE 100 - 100 / (1 + gg / ll) END AS rsi_14, momentum_10d, vol_21d
FROM x
