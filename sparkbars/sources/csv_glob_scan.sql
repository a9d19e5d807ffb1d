-- Current version of every landed snapshot file, as text.
WITH cur AS (
    SELECT s.* FROM snapshot_lines s
    WHERE s.landed_at = (SELECT max(t.landed_at) FROM snapshot_lines t WHERE t.file_name = s.file_name)
)
SELECT file_name, line_no, date, open, high, low, close, volume, symbol FROM cur
