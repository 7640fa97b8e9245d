, size AS (
  SELECT count AS n FROM page_log WHERE http_status = 200 AND count IS NOT NULL
  ORDER BY landed_at DESC, page_no DESC LIMIT 1
),
listed AS (SELECT unnest(range(0, CAST(ceil(n / 100.0) AS BIGINT))) AS page_no FROM size),
reason AS (
  SELECT page_no, 'not_landed' AS r FROM listed
  WHERE page_no NOT IN (SELECT page_no FROM page_log WHERE http_status = 200)
  UNION ALL SELECT DISTINCT page_no, 'rejected' FROM flat WHERE len(violations) > 0
  UNION ALL SELECT DISTINCT page_no, 'outdated' FROM flat
  WHERE launch_time > landed_at AND launch_time <= (SELECT max(landed_at) FROM page_log)
),
wanted AS (SELECT page_no, list_sort(list(r)) AS reasons FROM listed JOIN reason USING (page_no) GROUP BY page_no)
SELECT page_no, reasons, row_number() OVER (ORDER BY page_no) AS request_no,
  280 * (row_number() OVER (ORDER BY page_no) - 1) AS start_seconds
FROM wanted
