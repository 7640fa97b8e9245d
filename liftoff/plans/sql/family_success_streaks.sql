, ordered AS (
  SELECT rocket_family, launch_time, launch_id, status_id = 3 AS won,
    count(*) FILTER (WHERE status_id <> 3) OVER (PARTITION BY rocket_family ORDER BY launch_time, launch_id) AS lost_before
  FROM launch JOIN rocket USING (rocket_id)
  WHERE status_id IN (3, 4, 7) AND launch_time IS NOT NULL
),
streak AS (
  SELECT rocket_family, lost_before, count(*) AS n, min(launch_time) AS a, max(launch_time) AS b,
    row_number() OVER (PARTITION BY rocket_family ORDER BY count(*) DESC, lost_before) AS place
  FROM ordered WHERE won GROUP BY rocket_family, lost_before
),
family AS (SELECT rocket_family, max(lost_before) AS lost FROM ordered GROUP BY rocket_family)
SELECT f.rocket_family, coalesce(s.n, 0) AS longest_streak, s.a AS streak_start, s.b AS streak_end, coalesce(c.n, 0) AS current_streak
FROM family f
LEFT JOIN streak s ON s.rocket_family IS NOT DISTINCT FROM f.rocket_family AND s.place = 1
LEFT JOIN streak c ON c.rocket_family IS NOT DISTINCT FROM f.rocket_family AND c.lost_before = f.lost
