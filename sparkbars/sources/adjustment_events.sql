-- Factors by which a symbol's prices and volumes were restated between two of its successive run dates.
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
bar AS (
    SELECT symbol, date, close, volume, strptime(regexp_extract(file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS run_date
    FROM typed WHERE date IS NOT NULL AND symbol IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, run_date, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
run AS (
    SELECT symbol, run_date AS prev_run_date, lead(run_date) OVER (PARTITION BY symbol ORDER BY run_date) AS run_date
    FROM (SELECT DISTINCT symbol, run_date FROM bar)
)
SELECT r.symbol, r.prev_run_date, r.run_date, count(*) AS shared_dates, median(b.close / a.close) AS price_factor,
       median(CASE WHEN a.volume > 0 AND b.volume > 0 THEN b.volume / a.volume END) AS volume_factor
FROM run r
JOIN bar a ON a.symbol = r.symbol AND a.run_date = r.prev_run_date
JOIN bar b ON b.symbol = r.symbol AND b.run_date = r.run_date AND b.date = a.date
GROUP BY r.symbol, r.prev_run_date, r.run_date
HAVING abs(median(b.close / a.close) - 1) > 0.0001
