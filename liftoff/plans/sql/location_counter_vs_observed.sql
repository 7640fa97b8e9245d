SELECT lo.location_id, lo.total_launch_count AS copied_count, coalesce(n.c, 0) AS observed_launches,
  lo.total_launch_count - coalesce(n.c, 0) AS difference
FROM location lo LEFT JOIN (SELECT location_id, count(*) AS c FROM launch GROUP BY 1) n
  ON n.location_id = lo.location_id
