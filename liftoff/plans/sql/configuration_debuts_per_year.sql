SELECT CAST(year(debut) AS INTEGER) AS year, count(*) AS debuts FROM (
  SELECT r.rocket_config_id, min(la.launch_time) AS debut
  FROM launch la JOIN rocket r ON la.rocket_id = r.rocket_id
  WHERE la.status_id IN (3, 4, 7) AND la.launch_time IS NOT NULL AND r.rocket_config_id IS NOT NULL
  GROUP BY 1)
GROUP BY 1
