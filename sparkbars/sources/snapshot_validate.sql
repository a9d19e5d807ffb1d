-- Current snapshot lines with a cell that fails the typed load.
WITH cur AS (
    SELECT s.* FROM snapshot_lines s
    WHERE s.landed_at = (SELECT max(t.landed_at) FROM snapshot_lines t WHERE t.file_name = s.file_name)
),
chk AS (
    SELECT *,
           (date IS NULL OR (regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |$)')
                             AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL)) AS ok_date,
           (open IS NULL OR regexp_matches(open, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok_open,
           (high IS NULL OR regexp_matches(high, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok_high,
           (low IS NULL OR regexp_matches(low, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok_low,
           (close IS NULL OR regexp_matches(close, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok_close,
           (volume IS NULL OR (regexp_matches(volume, '^[0-9]+(\.0*)?$')
                               AND TRY_CAST(regexp_extract(volume, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL)) AS ok_volume
    FROM cur
)
SELECT file_name, line_no,
       CASE WHEN NOT ok_date THEN 'date' WHEN NOT ok_open THEN 'open' WHEN NOT ok_high THEN 'high'
            WHEN NOT ok_low THEN 'low' WHEN NOT ok_close THEN 'close' ELSE 'volume' END AS "column",
       CASE WHEN NOT ok_date THEN date WHEN NOT ok_open THEN open WHEN NOT ok_high THEN high
            WHEN NOT ok_low THEN low WHEN NOT ok_close THEN close ELSE volume END AS value
FROM chk
WHERE NOT (ok_date AND ok_open AND ok_high AND ok_low AND ok_close AND ok_volume)
