, old_flat AS (
  SELECT f.* FROM flat_all f
  JOIN (
    SELECT page_no, max(landed_at) AS t FROM landing
    WHERE landed_at <= (SELECT max(landed_at) - INTERVAL 14 DAY FROM launch_feed) GROUP BY page_no
  ) m ON f.page_no = m.page_no AND f.landed_at = m.t
),
old_load AS (
  SELECT DISTINCT ON (api_id) * FROM old_flat
  WHERE api_id IS NOT NULL AND page_no NOT IN (SELECT page_no FROM old_flat WHERE len(violations) > 0)
  ORDER BY api_id, page_no, pos
),
new_load AS (SELECT DISTINCT ON (api_id) * FROM kept WHERE api_id IS NOT NULL ORDER BY api_id, page_no, pos),
compared AS (
  SELECT coalesce(o.api_id, n.api_id) AS api_id,
    CASE WHEN o.api_id IS NULL THEN 'added' WHEN n.api_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.api_id IS NULL OR n.api_id IS NULL THEN [] ELSE list_filter([
      CASE WHEN o.last_updated_api IS DISTINCT FROM n.last_updated_api THEN 'last_updated_api' END,
      CASE WHEN o.launch_name IS DISTINCT FROM n.launch_name THEN 'launch_name' END,
      CASE WHEN o.launch_time IS DISTINCT FROM n.launch_time THEN 'launch_time' END,
      CASE WHEN o.location_id IS DISTINCT FROM n.location_id THEN 'location_id' END,
      CASE WHEN o.mission_id IS DISTINCT FROM n.mission_id THEN 'mission_id' END,
      CASE WHEN o.pad_id IS DISTINCT FROM n.pad_id THEN 'pad_id' END,
      CASE WHEN o.rocket_id IS DISTINCT FROM n.rocket_id THEN 'rocket_id' END,
      CASE WHEN o.status_id IS DISTINCT FROM n.status_id THEN 'status_id' END
    ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM old_load o FULL JOIN new_load n ON o.api_id = n.api_id
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
