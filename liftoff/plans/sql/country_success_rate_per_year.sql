SELECT CAST(year(la.launch_time) AS INTEGER) AS year, lo.country_code, count(*) AS flown,
  count(*) FILTER (WHERE la.status_id = 3) AS successful,
  (count(*) FILTER (WHERE la.status_id = 3)) * 100 // count(*) AS success_rate
FROM launch la JOIN location lo ON la.location_id = lo.location_id
WHERE la.status_id IN (3, 4, 7) GROUP BY 1, 2
