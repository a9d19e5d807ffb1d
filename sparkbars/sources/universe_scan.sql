-- Each run's landed rows for its listed tickers inside the 120-day window.
SELECT p.run_id, p.pull_id, upper(trim(p.requested, ' ')) AS symbol, CAST(r.bar_ts AS DATE) AS date
FROM vendor_pulls p
JOIN loader_runs l ON p.run_id = l.run_id
JOIN vendor_rows r ON r.pull_id = p.pull_id
WHERE trim(p.requested, ' ') <> ''
  AND CAST(r.bar_ts AS DATE) BETWEEN l.as_of - INTERVAL 120 DAY AND l.as_of
