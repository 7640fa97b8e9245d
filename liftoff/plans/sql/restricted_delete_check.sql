, req AS (
  SELECT request_id, lower(trim(entity)) AS entity, entity_id FROM deletion_request
)
SELECT r.request_id, r.entity, r.entity_id, count(*) AS blocking_launches
FROM req r JOIN launch la ON
  (r.entity = 'rocket' AND la.rocket_id = r.entity_id AND r.entity_id IN (SELECT rocket_id FROM rocket)) OR
  (r.entity = 'location' AND la.location_id = r.entity_id AND r.entity_id IN (SELECT location_id FROM location)) OR
  (r.entity = 'pad' AND la.pad_id = r.entity_id AND r.entity_id IN (SELECT pad_id FROM pad)) OR
  (r.entity = 'status' AND la.status_id = r.entity_id AND r.entity_id IN (SELECT status_id FROM status))
GROUP BY 1, 2, 3
