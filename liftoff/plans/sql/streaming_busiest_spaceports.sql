SELECT lo.location_id, lo.location_name, count(*) AS total_launches
FROM location lo JOIN launch la ON lo.location_id = la.location_id GROUP BY 1, 2
