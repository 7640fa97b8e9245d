-- standalone
WITH l AS (SELECT DISTINCT ON (page_no, landed_at) * FROM page_log),
sz AS (SELECT arg_min(count, (landed_at, page_no)) AS n FROM page_log WHERE http_status = 200),
ex AS (SELECT coalesce(CAST(ceil((SELECT n FROM sz) / 100.0) AS BIGINT), 0) AS e),
pages AS (
  SELECT unnest(range(0, (SELECT e FROM ex))) AS page_no
  UNION SELECT page_no FROM page_log
),
st AS (
  SELECT page_no, count(*) FILTER (WHERE http_status = 200) AS ok, count(*) FILTER (WHERE http_status <> 200) AS err
  FROM l GROUP BY 1
)
SELECT p.page_no, p.page_no < (SELECT e FROM ex) AS is_expected, coalesce(st.ok, 0) AS ok_landings,
  coalesce(st.err, 0) AS error_landings,
  CASE WHEN coalesce(st.ok, 0) > 0 THEN 'loaded' WHEN coalesce(st.err, 0) > 0 THEN 'failed' ELSE 'missing' END AS state
FROM pages p LEFT JOIN st ON st.page_no = p.page_no
