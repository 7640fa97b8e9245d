, v AS (SELECT * FROM flat_all WHERE len(violations) = 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY landed_at DESC, page_no DESC, pos DESC) AS rn,
    count(DISTINCT (page_no, landed_at)) OVER (PARTITION BY api_id) AS landings
  FROM v
)
SELECT api_id, launch_name, launch_time, last_updated_api, status_id, rocket_id, mission_id, pad_id, location_id,
  landed_at, landings
FROM ranked WHERE rn = 1
