SELECT CAST(year(la.launch_time) AS INTEGER) AS year, la.status_id, s.status_name, count(*) AS launches
FROM launch la LEFT JOIN status s ON la.status_id = s.status_id GROUP BY 1, 2, 3
