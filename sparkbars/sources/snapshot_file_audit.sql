-- One row per landed file version: size, bad lines, symbols, dates, currency, lateness.
WITH cur AS (SELECT * FROM snapshot_lines),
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
v AS (
    SELECT *, (ok_date AND ok_open AND ok_high AND ok_low AND ok_close AND ok_volume) AS ok FROM chk
),
a AS (
    SELECT file_name, landed_at,
           CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS bad_lines,
           CAST(count(DISTINCT CASE WHEN ok THEN upper(symbol) END) AS BIGINT) AS symbols,
           min(CASE WHEN ok THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) AS min_date,
           max(CASE WHEN ok THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) AS max_date
    FROM v GROUP BY file_name, landed_at
)
SELECT file_name, landed_at,
       CAST(strptime(regexp_extract(file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
       lines, bad_lines, symbols, min_date, max_date,
       landed_at = max(landed_at) OVER (PARTITION BY file_name) AS current,
       CAST(date_diff('day', CAST(strptime(regexp_extract(file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE),
                      CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM a
