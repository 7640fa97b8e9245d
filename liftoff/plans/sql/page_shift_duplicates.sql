, o AS (
  SELECT page_no, pos, api_id, lag(api_id) OVER (PARTITION BY page_no ORDER BY pos) AS prev FROM flat
),
lastrec AS (SELECT page_no + 1 AS page_no, arg_max(api_id, pos) AS prev FROM flat GROUP BY page_no)
SELECT page_no, pos, api_id, 'within_page' AS kind FROM o WHERE prev = api_id
UNION ALL
SELECT f.page_no, f.pos, f.api_id, 'across_pages' FROM flat f JOIN lastrec l ON l.page_no = f.page_no
WHERE f.pos = 0 AND l.prev = f.api_id
