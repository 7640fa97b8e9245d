SELECT CAST(year(launch_time) AS INTEGER) AS year, count(*) AS total_launches
FROM launch WHERE status_id = 3 GROUP BY 1
