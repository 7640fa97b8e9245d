SELECT l.launch_id, l.launch_name, l.launch_time, year(l.launch_time) AS year, l.status_id, s.status_name,
  l.rocket_id, r.rocket_config_id, r.rocket_name, r.rocket_family, r.rocket_variant,
  l.mission_id, m.mission_name, m.type, m.orbit_name,
  l.location_id, o.location_name, o.country_code, l.pad_id, p.pad_name, p.latitude, p.longitude
FROM launch l
LEFT JOIN status s ON s.status_id = l.status_id
LEFT JOIN rocket r ON r.rocket_id = l.rocket_id
LEFT JOIN mission m ON m.mission_id = l.mission_id
LEFT JOIN location o ON o.location_id = l.location_id
LEFT JOIN pad p ON p.pad_id = l.pad_id
