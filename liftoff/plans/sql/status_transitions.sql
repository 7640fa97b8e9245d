SELECT api_id, landed_at AS changed_at, prev AS from_status, status_id AS to_status FROM (
  SELECT api_id, landed_at, status_id,
    lag(status_id) OVER (PARTITION BY api_id ORDER BY landed_at, page_no, pos) AS prev
  FROM flat_all WHERE status_id IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> status_id
