, req AS (
  SELECT request_id, lower(trim(entity)) AS entity, entity_id FROM deletion_request
)
SELECT launch_id, 'rocket_id' AS fk_column, rocket_id AS fk_value FROM launch
  WHERE rocket_id IN (SELECT entity_id FROM req WHERE entity = 'rocket' AND entity_id IN (SELECT rocket_id FROM rocket))
UNION ALL SELECT launch_id, 'mission_id', mission_id FROM launch
  WHERE mission_id IN (SELECT entity_id FROM req WHERE entity = 'mission' AND entity_id IN (SELECT mission_id FROM mission))
UNION ALL SELECT launch_id, 'location_id', location_id FROM launch
  WHERE location_id IN (SELECT entity_id FROM req WHERE entity = 'location' AND entity_id IN (SELECT location_id FROM location))
UNION ALL SELECT launch_id, 'pad_id', pad_id FROM launch
  WHERE pad_id IN (SELECT entity_id FROM req WHERE entity = 'pad' AND entity_id IN (SELECT pad_id FROM pad))
UNION ALL SELECT launch_id, 'status_id', status_id FROM launch
  WHERE status_id IN (SELECT entity_id FROM req WHERE entity = 'status' AND entity_id IN (SELECT status_id FROM status))
