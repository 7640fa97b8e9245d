SELECT CASE WHEN count(*) >= 2 THEN regr_slope(p, year) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(p, year) END AS intercept, count(*) AS years
FROM (
  SELECT CAST(year(launch_time) AS DOUBLE) AS year, 100.0 * count(*) FILTER (WHERE status_id = 3) / count(*) AS p
  FROM launch WHERE launch_time IS NOT NULL GROUP BY 1)
