-- Flattened column names of each downloaded frame, by position.
WITH first AS (
    SELECT pull_id, arg_min(cells, bar_ts) AS cells FROM vendor_rows GROUP BY pull_id
),
cells AS (
    SELECT pull_id, generate_subscripts(cells, 1) AS i, cells FROM first
)
SELECT pull_id, CAST(i AS INTEGER) AS position,
       replace(lower(array_to_string(list_filter([cells[i].level0, cells[i].level1], lambda x: x IS NOT NULL AND x <> ''), '_')),
               ' ', '_') AS name
FROM cells
