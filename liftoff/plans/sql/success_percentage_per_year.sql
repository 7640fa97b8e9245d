SELECT CAST(year(la.launch_time) AS INTEGER) AS year,
  (count(*) FILTER (WHERE la.status_id = 3)) * 100 // count(*) AS success_percentage
FROM launch la JOIN status s ON la.status_id = s.status_id GROUP BY 1
