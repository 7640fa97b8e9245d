, v AS (SELECT * FROM flat_all WHERE len(violations) = 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY last_updated_api DESC NULLS LAST,
    landed_at DESC, page_no DESC, pos DESC) AS rn
  FROM v
)
SELECT api_id, launch_name, launch_time, last_updated_api, status_id, rocket_id, mission_id, pad_id,
  location_id, landed_at
FROM ranked WHERE rn = 1
