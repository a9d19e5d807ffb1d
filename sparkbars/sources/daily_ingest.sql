-- Each run's accepted bars inside the 120-day window ending on its run date.
WITH first AS (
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
    SELECT r.pull_id, CAST(r.bar_ts AS DATE) AS date,
           r.cells[w.pos_open].value AS open, r.cells[w.pos_high].value AS high,
           r.cells[w.pos_low].value AS low, r.cells[w.pos_close].value AS close,
           CAST(round(r.cells[w.pos_volume].value) AS BIGINT) AS volume, w.symbol, w.run_id
    FROM vendor_rows r JOIN why w ON r.pull_id = w.pull_id
    WHERE w.reason IS NULL
)
SELECT l.run_id, l.as_of, b.date, b.open, b.high, b.low, b.close, b.volume, b.symbol
FROM bars b JOIN loader_runs l ON b.run_id = l.run_id
WHERE b.date BETWEEN CAST(l.as_of - INTERVAL 120 DAY AS DATE) AND l.as_of
