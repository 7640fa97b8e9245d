-- standalone
WITH l AS (SELECT DISTINCT ON (page_no, landed_at) * FROM page_log)
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, count(*) AS landings,
  count(*) FILTER (WHERE http_status = 200) AS ok_landings,
  count(*) FILTER (WHERE http_status <> 200) AS error_landings
FROM l GROUP BY 1
