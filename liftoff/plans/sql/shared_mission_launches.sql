SELECT la.mission_id, m.mission_name, count(*) AS launches, min(la.launch_time) AS first_launch,
  max(la.launch_time) AS last_launch
FROM launch la JOIN mission m ON la.mission_id = m.mission_id
GROUP BY 1, 2 HAVING count(*) >= 2
