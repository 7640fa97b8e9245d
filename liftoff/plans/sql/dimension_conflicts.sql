SELECT 'rocket' AS table_name, rocket_id AS key_value, count(DISTINCT (rocket_config_id, rocket_name, rocket_family, rocket_variant)) AS versions,
  count(*) AS records, min(page_no) AS first_page_no
FROM kept WHERE rocket_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (rocket_config_id, rocket_name, rocket_family, rocket_variant)) > 1
UNION ALL
SELECT 'mission', mission_id, count(DISTINCT (mission_name, type, orbit_name, mission_description)), count(*), min(page_no)
FROM kept WHERE mission_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (mission_name, type, orbit_name, mission_description)) > 1
UNION ALL
SELECT 'location', location_id, count(DISTINCT (location_name, country_code, total_launch_count, total_landing_count)), count(*), min(page_no)
FROM kept WHERE location_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (location_name, country_code, total_launch_count, total_landing_count)) > 1
UNION ALL
SELECT 'pad', pad_id, count(DISTINCT (location_id, pad_name, latitude, longitude)), count(*), min(page_no)
FROM kept WHERE pad_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (location_id, pad_name, latitude, longitude)) > 1
UNION ALL
SELECT 'status', status_id, count(DISTINCT (status_name, status_description)), count(*), min(page_no)
FROM kept WHERE status_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (status_name, status_description)) > 1
