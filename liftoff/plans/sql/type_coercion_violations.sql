, u AS (
  SELECT page_no, pos, landed_at, 'launch_time' AS column_name, r_launch_time AS value, launch_time IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'last_updated_api' AS column_name, r_last_updated_api AS value, last_updated_api IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'status_id' AS column_name, r_status_id AS value, status_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'rocket_id' AS column_name, r_rocket_id AS value, rocket_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'rocket_config_id' AS column_name, r_rocket_config_id AS value, rocket_config_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'mission_id' AS column_name, r_mission_id AS value, mission_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'pad_id' AS column_name, r_pad_id AS value, pad_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'latitude' AS column_name, r_latitude AS value, latitude IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'longitude' AS column_name, r_longitude AS value, longitude IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'location_id' AS column_name, r_location_id AS value, location_id IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'total_launch_count' AS column_name, r_total_launch_count AS value, total_launch_count IS NULL AS bad FROM typed_all
  UNION ALL
  SELECT page_no, pos, landed_at, 'total_landing_count' AS column_name, r_total_landing_count AS value, total_landing_count IS NULL AS bad FROM typed_all
)
SELECT u.page_no, u.pos, u.column_name, u.value FROM u
JOIN (SELECT page_no, max(landed_at) AS t FROM landing GROUP BY page_no) m
  ON m.page_no = u.page_no AND m.t = u.landed_at
WHERE u.value IS NOT NULL AND u.bad
