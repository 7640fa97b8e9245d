-- standalone
WITH f AS (SELECT page_no, min(landed_at) AS t FROM page_log WHERE http_status = 200 GROUP BY 1)
SELECT a.page_no, a.t AS first_ok_at, count(*) AS overtaken_by
FROM f a JOIN f b ON b.page_no > a.page_no AND b.t < a.t
GROUP BY 1, 2
