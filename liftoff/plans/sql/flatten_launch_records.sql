SELECT page_no, pos, landed_at, api_id, launch_name, launch_time, last_updated_api, status_id, status_name,
  status_description, rocket_id, rocket_config_id, rocket_name, rocket_family, rocket_variant, mission_id,
  mission_name, type, orbit_name, mission_description, pad_id, pad_name, latitude, longitude, location_id,
  location_name, country_code, total_launch_count, total_landing_count, violations
FROM flat
