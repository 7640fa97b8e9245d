SELECT launch_id, mission_id AS old_mission_id FROM launch
WHERE mission_id IN (
  SELECT entity_id FROM deletion_request WHERE lower(trim(entity)) = 'mission'
    AND entity_id IN (SELECT mission_id FROM mission))
