, r AS (
  SELECT location_id, landed_at, page_no, pos, total_launch_count,
    lag(total_launch_count) OVER (PARTITION BY location_id ORDER BY landed_at, page_no, pos) AS prev
  FROM flat_all WHERE location_id IS NOT NULL AND total_launch_count IS NOT NULL
),
s AS (SELECT * FROM r WHERE prev IS NULL OR prev <> total_launch_count)
SELECT location_id, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY location_id ORDER BY landed_at, page_no, pos) AS valid_to,
  total_launch_count,
  lead(landed_at) OVER (PARTITION BY location_id ORDER BY landed_at, page_no, pos) IS NULL AS is_current
FROM s
