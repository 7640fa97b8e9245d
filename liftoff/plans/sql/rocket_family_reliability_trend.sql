SELECT rocket_family,
  CASE WHEN count(*) >= 2 THEN regr_slope(p, year) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(p, year) END AS intercept,
  count(*) AS years, CAST(sum(n) AS BIGINT) AS flown_launches
FROM (
  SELECT r.rocket_family, CAST(year(la.launch_time) AS DOUBLE) AS year,
    100.0 * count(*) FILTER (WHERE la.status_id = 3) / count(*) AS p, count(*) AS n
  FROM launch la JOIN rocket r ON r.rocket_id = la.rocket_id
  WHERE la.launch_time IS NOT NULL AND la.status_id IN (3, 4, 7)
  GROUP BY 1, 2)
GROUP BY 1
