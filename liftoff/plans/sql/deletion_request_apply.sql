, req AS (
  SELECT request_id, lower(trim(entity)) AS entity, entity_id,
    row_number() OVER (PARTITION BY lower(trim(entity)), entity_id ORDER BY requested_at, request_id) AS nth
  FROM deletion_request
),
facts AS (
  SELECT r.*,
    CASE r.entity
      WHEN 'rocket' THEN r.entity_id IN (SELECT rocket_id FROM rocket)
      WHEN 'mission' THEN r.entity_id IN (SELECT mission_id FROM mission)
      WHEN 'location' THEN r.entity_id IN (SELECT location_id FROM location)
      WHEN 'pad' THEN r.entity_id IN (SELECT pad_id FROM pad)
      WHEN 'status' THEN r.entity_id IN (SELECT status_id FROM status)
    END AS present,
    CASE r.entity
      WHEN 'rocket' THEN (SELECT count(*) FROM launch WHERE rocket_id = r.entity_id)
      WHEN 'mission' THEN (SELECT count(*) FROM launch WHERE mission_id = r.entity_id)
      WHEN 'location' THEN (SELECT count(*) FROM launch WHERE location_id = r.entity_id)
      WHEN 'pad' THEN (SELECT count(*) FROM launch WHERE pad_id = r.entity_id)
      WHEN 'status' THEN (SELECT count(*) FROM launch WHERE status_id = r.entity_id)
    END AS refs
  FROM req r
)
SELECT request_id, entity, entity_id,
  CASE WHEN present IS NULL THEN 'unknown_entity'
       WHEN NOT present THEN 'not_found'
       WHEN entity = 'mission' AND nth = 1 THEN 'deleted'
       WHEN entity = 'mission' THEN 'not_found'
       WHEN refs > 0 THEN 'refused'
       WHEN nth = 1 THEN 'deleted'
       ELSE 'not_found' END AS outcome,
  CASE WHEN present IS NULL OR NOT present THEN 0
       WHEN entity = 'mission' AND nth = 1 THEN refs
       WHEN entity = 'mission' THEN 0
       WHEN refs > 0 THEN refs
       ELSE 0 END AS referencing_launches
FROM facts
