, v AS (SELECT * FROM flat_all WHERE len(violations) = 0),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY landed_at DESC, page_no DESC, pos DESC) AS rn FROM v
)
SELECT api_id, launch_name, launch_time, status_id, location_id, landed_at
FROM latest WHERE rn = 1 AND launch_time IS NOT NULL AND launch_time > landed_at
