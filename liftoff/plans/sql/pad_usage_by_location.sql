SELECT p.pad_id, p.location_id, p.pad_name, n.launches,
  n.launches / NULLIF((SELECT count(*) FROM launch x WHERE x.location_id = p.location_id), 0) AS share
FROM pad p JOIN (SELECT pad_id, count(*) AS launches FROM launch GROUP BY 1) n ON n.pad_id = p.pad_id
