-- Fact rows with one-day returns rebuilt from current valid snapshot lines.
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
),
typed AS (
    SELECT file_name, landed_at, line_no,
           TRY_CAST(substr(date, 1, 10) AS DATE) AS date,
           CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
           CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
           CAST(regexp_extract(volume, '^([0-9]+)', 1) AS BIGINT) AS volume,
           upper(symbol) AS symbol
    FROM chk
    WHERE ok_date AND ok_open AND ok_high AND ok_low AND ok_close AND ok_volume
),
p AS (
    SELECT symbol, date, close, volume,
           lag(close) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS prev
    FROM typed
)
SELECT symbol, date, close, volume, CASE WHEN prev = 0 THEN NULL ELSE close / prev - 1 END AS ret_1d FROM p
