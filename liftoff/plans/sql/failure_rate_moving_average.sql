, yearly AS (
  SELECT CAST(year(launch_time) AS INTEGER) AS year,
    count(*) FILTER (WHERE status_id IN (3, 4, 7)) AS flown,
    count(*) FILTER (WHERE status_id IN (4, 7)) AS failed
  FROM launch WHERE launch_time IS NOT NULL GROUP BY 1
)
SELECT y.year, coalesce(c.flown, 0) AS flown, coalesce(c.failed, 0) AS failed,
  (SELECT sum(d.failed) FROM yearly d WHERE d.year BETWEEN y.year - 4 AND y.year)
    / NULLIF((SELECT sum(d.flown) FROM yearly d WHERE d.year BETWEEN y.year - 4 AND y.year), 0) AS failure_rate_5y
FROM (SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM yearly) y
LEFT JOIN yearly c ON c.year = y.year
