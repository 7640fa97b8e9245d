, long AS (
  UNPIVOT (SELECT page_no, pos, len(violations) > 0 AS bad, rocket_id::BIGINT AS rocket, coalesce(mission_id, -1)::BIGINT AS mission, location_id::BIGINT AS location,
      pad_id::BIGINT AS pad, status_id::BIGINT AS status, (1000 * page_no + pos)::BIGINT AS launch FROM flat)
  ON rocket, mission, location, pad, status, launch INTO NAME table_name VALUE key
),
page AS (SELECT page_no, count(*) AS records, bool_or(len(violations) > 0) AS refused FROM flat GROUP BY page_no),
told AS (
  SELECT l.page_no, table_name, key = -1 AND table_name = 'mission' AS no_key,
    row_number() OVER (PARTITION BY table_name, key ORDER BY l.page_no, pos) = 1 AS first
  FROM long l JOIN page p ON l.page_no = p.page_no AND NOT refused
),
counted AS (
  SELECT page_no, table_name, count(*) FILTER (WHERE no_key) AS null_keys, count(*) FILTER (WHERE first AND NOT no_key) AS inserted
  FROM told GROUP BY page_no, table_name
)
SELECT p.page_no, t.table_name, p.records, CASE WHEN refused THEN p.records ELSE 0 END AS rejected,
  coalesce(null_keys, 0) AS null_keys, coalesce(inserted, 0) AS inserted,
  CASE WHEN refused THEN 0 ELSE p.records - coalesce(null_keys, 0) - coalesce(inserted, 0) END AS ignored
FROM page p
CROSS JOIN (SELECT unnest(['rocket', 'mission', 'location', 'pad', 'status', 'launch']) AS table_name) t
LEFT JOIN counted c ON c.page_no = p.page_no AND c.table_name = t.table_name
