, latest AS (
  SELECT api_id, count(*) FILTER (WHERE len(violations) = 0) AS good FROM flat GROUP BY api_id
),
newest AS (
  SELECT DISTINCT ON (api_id) api_id, page_no, landed_at FROM flat_all
  WHERE api_id IS NOT NULL ORDER BY api_id, landed_at DESC, page_no DESC
)
SELECT n.api_id,
  CASE WHEN l.api_id IS NULL THEN 'not_in_latest' WHEN l.good = 0 THEN 'invalid_record' ELSE 'rejected_page' END AS reason,
  n.page_no, n.landed_at,
  (SELECT max(f.landed_at) FROM flat_all f WHERE f.api_id = n.api_id AND len(f.violations) = 0) AS last_valid_landing
FROM newest n LEFT JOIN latest l ON l.api_id = n.api_id
WHERE n.api_id NOT IN (SELECT api_id FROM kept WHERE api_id IS NOT NULL)
