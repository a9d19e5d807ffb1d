-- One continuous series per symbol: returns from the newest file that holds both dates, prices going back from the last close.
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
line AS (
    SELECT file_name, symbol, date, arg_max(close, line_no) AS close,
           any_value((regexp_extract(file_name, '([0-9]{8})\.csv$', 1), landed_at, file_name)) AS newness
    FROM typed WHERE date IS NOT NULL AND symbol IS NOT NULL AND close > 0
    GROUP BY file_name, symbol, date
),
newest AS (
    SELECT symbol, date, close FROM line
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY newness DESC) = 1
),
steps AS (SELECT *, lag(date) OVER w AS before, lag(close) OVER w AS close_before FROM newest WINDOW w AS (PARTITION BY symbol ORDER BY date)),
inside AS (
    SELECT s.symbol, s.date, b.close / a.close AS ratio
    FROM steps s
    JOIN line b ON b.symbol = s.symbol AND b.date = s.date
    JOIN line a ON a.symbol = s.symbol AND a.date = s.before AND a.file_name = b.file_name
    QUALIFY row_number() OVER (PARTITION BY s.symbol, s.date ORDER BY b.newness DESC) = 1
),
r AS (SELECT s.symbol, s.date, s.close, coalesce(i.ratio, s.close / s.close_before) AS ratio FROM steps s LEFT JOIN inside i USING (symbol, date))
SELECT symbol, date, close,
       first_value(close) OVER w / coalesce(product(ratio) OVER (PARTITION BY symbol ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adj_close,
       ratio - 1 AS ret_1d
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date DESC)
