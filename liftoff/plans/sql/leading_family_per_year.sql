SELECT year, rocket_family, family_launches FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY family_launches DESC) AS rk FROM (
    SELECT CAST(year(la.launch_time) AS INTEGER) AS year, r.rocket_family, count(*) AS family_launches
    FROM launch la JOIN rocket r ON la.rocket_id = r.rocket_id
    WHERE la.status_id IN (3, 4, 7) GROUP BY 1, 2))
WHERE rk = 1
