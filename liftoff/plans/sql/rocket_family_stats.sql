SELECT rocket_family, CAST(sum(won + lost) AS BIGINT) AS total_launches, CAST(sum(won) AS BIGINT) AS successful_launches,
  CAST(sum(lost) AS BIGINT) AS failed_launches, CAST(100 * sum(won) // NULLIF(sum(won + lost), 0) AS BIGINT) AS success_rate
FROM (
  SELECT rocket_id, sum(CASE WHEN status_id = 3 THEN 1 ELSE 0 END) AS won, sum(CASE WHEN status_id IN (4, 7) THEN 1 ELSE 0 END) AS lost
  FROM launch GROUP BY rocket_id
) JOIN rocket USING (rocket_id)
GROUP BY rocket_family
