SELECT rank, location_id, location_name, total_launches, share,
  sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_launches DESC, location_id) AS INTEGER) AS rank,
    location_id, location_name, total_launches,
    total_launches / (SELECT count(*) FROM launch) AS share
  FROM (SELECT lo.location_id, lo.location_name, count(*) AS total_launches
        FROM location lo JOIN launch la ON lo.location_id = la.location_id GROUP BY 1, 2))
WHERE rank <= 5
