SELECT r.rocket_family, min(la.launch_time) AS first_launch, max(la.launch_time) AS last_launch, count(*) AS flown
FROM launch la JOIN rocket r ON la.rocket_id = r.rocket_id
WHERE la.status_id IN (3, 4, 7) GROUP BY 1
