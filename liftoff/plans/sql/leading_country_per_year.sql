SELECT year, country_code, country_launches
FROM (
  SELECT year, country_code, sum(n)::BIGINT AS country_launches, max(sum(n)) OVER (PARTITION BY year) AS most
  FROM (SELECT year(launch_time)::INTEGER AS year, location_id, count(*) AS n FROM launch WHERE status_id IN (3, 4, 7) GROUP BY ALL) site_year
  JOIN location USING (location_id)
  GROUP BY year, country_code)
WHERE country_launches = most
