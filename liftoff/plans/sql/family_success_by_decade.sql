SELECT r.rocket_family, CAST(year(la.launch_time) - year(la.launch_time) % 10 AS INTEGER) AS decade,
  count(*) AS flown, count(*) FILTER (WHERE la.status_id = 3) AS successful,
  (count(*) FILTER (WHERE la.status_id = 3)) * 100 // count(*) AS success_rate
FROM launch la JOIN rocket r ON la.rocket_id = r.rocket_id
WHERE la.status_id IN (3, 4, 7) GROUP BY 1, 2
