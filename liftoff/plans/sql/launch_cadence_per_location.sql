, t AS (
  SELECT location_id, launch_time,
    lag(launch_time) OVER (PARTITION BY location_id ORDER BY launch_time) AS prev
  FROM launch WHERE launch_time IS NOT NULL
),
g AS (
  SELECT location_id, (epoch_us(launch_time) - epoch_us(prev)) / 86400e6 AS gap,
    row_number() OVER (PARTITION BY location_id ORDER BY (epoch_us(launch_time) - epoch_us(prev))) AS k,
    count(*) OVER (PARTITION BY location_id) AS n
  FROM t WHERE prev IS NOT NULL
)
SELECT a.location_id, a.launches, a.mean_gap_days, m.median_gap_days FROM (
  SELECT location_id, count(*) AS launches,
    CASE WHEN count(*) >= 2 THEN (epoch_us(max(launch_time)) - epoch_us(min(launch_time))) / 86400e6 / (count(*) - 1) END AS mean_gap_days
  FROM launch WHERE launch_time IS NOT NULL GROUP BY 1) a
LEFT JOIN (SELECT location_id, min(gap) AS median_gap_days FROM g WHERE k * 2 >= n GROUP BY 1) m
  ON m.location_id = a.location_id
