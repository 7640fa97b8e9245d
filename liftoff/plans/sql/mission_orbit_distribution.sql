SELECT m.orbit_name, m.type, count(*) AS launches, count(*) FILTER (WHERE la.status_id = 3) AS successful
FROM launch la JOIN mission m ON la.mission_id = m.mission_id GROUP BY 1, 2
