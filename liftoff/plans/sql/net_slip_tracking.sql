, t AS (SELECT * FROM flat_all WHERE launch_time IS NOT NULL),
s AS (
  SELECT api_id, arg_min(launch_time, (landed_at, page_no, pos)) AS first_net,
    arg_max(launch_time, (landed_at, page_no, pos)) AS last_net,
    count(DISTINCT (page_no, landed_at)) AS landings
  FROM t GROUP BY api_id
)
SELECT api_id, first_net, last_net, CAST(date_diff('second', first_net, last_net) AS BIGINT) AS slip_seconds, landings
FROM s WHERE first_net <> last_net
