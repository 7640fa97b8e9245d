SELECT year, country_code, country_launches,
  CAST(rank() OVER (PARTITION BY year ORDER BY country_launches DESC) AS INTEGER) AS rank
FROM (
  SELECT CAST(year(la.launch_time) AS INTEGER) AS year, lo.country_code, count(*) AS country_launches
  FROM launch la JOIN location lo ON la.location_id = lo.location_id
  WHERE la.status_id IN (3, 4, 7) GROUP BY 1, 2)
