SELECT CAST(year(launch_time) AS INTEGER) AS year, CAST(month(launch_time) AS INTEGER) AS month,
  count(*) AS launches, count(*) FILTER (WHERE status_id IN (3, 4, 7)) AS flown,
  count(*) FILTER (WHERE status_id = 3) AS successful
FROM launch WHERE launch_time IS NOT NULL GROUP BY 1, 2
