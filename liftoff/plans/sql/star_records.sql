-- DuckDB statement of the load rules, used to test the Spark jobs.
-- Defines: landing (exact copies once), chosen (latest landing per page),
-- flat (typed record + violations), kept (records of accepted pages),
-- the five dimensions and launch (fact without last_updated_db).
WITH
landing AS (
  SELECT DISTINCT ON (page_no, landed_at, pos) * FROM launch_feed
),
chosen AS (
  SELECT l.* FROM landing l
  JOIN (SELECT page_no, max(landed_at) AS t FROM landing GROUP BY page_no) m
    ON l.page_no = m.page_no AND l.landed_at = m.t
),
raw_all AS (
  SELECT page_no, pos, landed_at,
    NULLIF(id, '') AS api_id,
    NULLIF(name, '') AS launch_name,
    NULLIF(net, '') AS r_launch_time,
    NULLIF(last_updated, '') AS r_last_updated_api,
    NULLIF(status.id, '') AS r_status_id,
    NULLIF(status.name, '') AS status_name,
    NULLIF(status.description, '') AS status_description,
    NULLIF(rocket.id, '') AS r_rocket_id,
    NULLIF(rocket.configuration.id, '') AS r_rocket_config_id,
    NULLIF(rocket.configuration.full_name, '') AS rocket_name,
    NULLIF(rocket.configuration.family, '') AS rocket_family,
    NULLIF(rocket.configuration.variant, '') AS rocket_variant,
    NULLIF(mission.id, '') AS r_mission_id,
    NULLIF(mission.name, '') AS mission_name,
    NULLIF(mission.type, '') AS type,
    NULLIF(mission.orbit.name, '') AS orbit_name,
    NULLIF(mission.description, '') AS mission_description,
    NULLIF(pad.id, '') AS r_pad_id,
    NULLIF(pad.name, '') AS pad_name,
    NULLIF(pad.latitude, '') AS r_latitude,
    NULLIF(pad.longitude, '') AS r_longitude,
    NULLIF(pad.location.id, '') AS r_location_id,
    NULLIF(pad.location.name, '') AS location_name,
    NULLIF(pad.location.country_code, '') AS country_code,
    NULLIF(pad.location.total_launch_count, '') AS r_total_launch_count,
    NULLIF(pad.location.total_landing_count, '') AS r_total_landing_count
  FROM landing
),
raw AS (
  SELECT r.* FROM raw_all r
  JOIN (SELECT page_no, max(landed_at) AS t FROM landing GROUP BY page_no) m
    ON r.page_no = m.page_no AND r.landed_at = m.t
),
typed_all AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_launch_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_replace(r_launch_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS launch_time,
    CASE WHEN regexp_full_match(r_last_updated_api, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_replace(r_last_updated_api, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS last_updated_api,
    CASE WHEN regexp_full_match(r_status_id, '[+-]?[0-9]+') THEN TRY_CAST(r_status_id AS INTEGER) END AS status_id,
    CASE WHEN regexp_full_match(r_rocket_id, '[+-]?[0-9]+') THEN TRY_CAST(r_rocket_id AS INTEGER) END AS rocket_id,
    CASE WHEN regexp_full_match(r_rocket_config_id, '[+-]?[0-9]+') THEN TRY_CAST(r_rocket_config_id AS INTEGER) END AS rocket_config_id,
    CASE WHEN regexp_full_match(r_mission_id, '[+-]?[0-9]+') THEN TRY_CAST(r_mission_id AS INTEGER) END AS mission_id,
    CASE WHEN regexp_full_match(r_pad_id, '[+-]?[0-9]+') THEN TRY_CAST(r_pad_id AS INTEGER) END AS pad_id,
    CASE WHEN regexp_full_match(r_location_id, '[+-]?[0-9]+') THEN TRY_CAST(r_location_id AS INTEGER) END AS location_id,
    CASE WHEN regexp_full_match(r_total_launch_count, '[+-]?[0-9]+') THEN TRY_CAST(r_total_launch_count AS INTEGER) END AS total_launch_count,
    CASE WHEN regexp_full_match(r_total_landing_count, '[+-]?[0-9]+') THEN TRY_CAST(r_total_landing_count AS INTEGER) END AS total_landing_count,
    CASE WHEN regexp_full_match(r_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_latitude AS FLOAT) END AS latitude,
    CASE WHEN regexp_full_match(r_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_longitude AS FLOAT) END AS longitude
  FROM raw_all
),
checked_all AS (
  SELECT *,
    list_sort(list_distinct(list_filter([
      CASE WHEN r_launch_time IS NOT NULL AND launch_time IS NULL THEN 'bad_value:launch_time' END,
      CASE WHEN r_last_updated_api IS NOT NULL AND last_updated_api IS NULL THEN 'bad_value:last_updated_api' END,
      CASE WHEN r_status_id IS NOT NULL AND status_id IS NULL THEN 'bad_value:status_id' END,
      CASE WHEN r_rocket_id IS NOT NULL AND rocket_id IS NULL THEN 'bad_value:rocket_id' END,
      CASE WHEN r_rocket_config_id IS NOT NULL AND rocket_config_id IS NULL THEN 'bad_value:rocket_config_id' END,
      CASE WHEN r_mission_id IS NOT NULL AND mission_id IS NULL THEN 'bad_value:mission_id' END,
      CASE WHEN r_pad_id IS NOT NULL AND pad_id IS NULL THEN 'bad_value:pad_id' END,
      CASE WHEN r_location_id IS NOT NULL AND location_id IS NULL THEN 'bad_value:location_id' END,
      CASE WHEN r_total_launch_count IS NOT NULL AND total_launch_count IS NULL THEN 'bad_value:total_launch_count' END,
      CASE WHEN r_total_landing_count IS NOT NULL AND total_landing_count IS NULL THEN 'bad_value:total_landing_count' END,
      CASE WHEN r_latitude IS NOT NULL AND latitude IS NULL THEN 'bad_value:latitude' END,
      CASE WHEN r_longitude IS NOT NULL AND longitude IS NULL THEN 'bad_value:longitude' END,
      CASE WHEN rocket_id IS NULL THEN 'null_key:rocket_id' END,
      CASE WHEN pad_id IS NULL THEN 'null_key:pad_id' END,
      CASE WHEN location_id IS NULL THEN 'null_key:location_id' END,
      CASE WHEN status_id IS NULL THEN 'null_key:status_id' END,
      CASE WHEN length(rtrim(launch_name, ' ')) > 255 THEN 'too_long:launch_name' END,
      CASE WHEN length(rtrim(status_name, ' ')) > 255 THEN 'too_long:status_name' END,
      CASE WHEN length(rtrim(rocket_name, ' ')) > 255 THEN 'too_long:rocket_name' END,
      CASE WHEN length(rtrim(rocket_family, ' ')) > 255 THEN 'too_long:rocket_family' END,
      CASE WHEN length(rtrim(rocket_variant, ' ')) > 255 THEN 'too_long:rocket_variant' END,
      CASE WHEN length(rtrim(mission_name, ' ')) > 255 THEN 'too_long:mission_name' END,
      CASE WHEN length(rtrim(type, ' ')) > 255 THEN 'too_long:type' END,
      CASE WHEN length(rtrim(orbit_name, ' ')) > 255 THEN 'too_long:orbit_name' END,
      CASE WHEN length(rtrim(pad_name, ' ')) > 255 THEN 'too_long:pad_name' END,
      CASE WHEN length(rtrim(location_name, ' ')) > 255 THEN 'too_long:location_name' END,
      CASE WHEN length(rtrim(country_code, ' ')) > 5 THEN 'too_long:country_code' END
    ], lambda x: x IS NOT NULL))) AS violations
  FROM typed_all
),
flat_all AS (
  SELECT page_no, pos, landed_at, api_id,
    CASE WHEN length(launch_name) > 255 AND length(rtrim(launch_name, ' ')) <= 255 THEN substr(launch_name, 1, 255) ELSE launch_name END AS launch_name,
    launch_time, last_updated_api, status_id,
    CASE WHEN length(status_name) > 255 AND length(rtrim(status_name, ' ')) <= 255 THEN substr(status_name, 1, 255) ELSE status_name END AS status_name,
    status_description, rocket_id, rocket_config_id,
    CASE WHEN length(rocket_name) > 255 AND length(rtrim(rocket_name, ' ')) <= 255 THEN substr(rocket_name, 1, 255) ELSE rocket_name END AS rocket_name,
    CASE WHEN length(rocket_family) > 255 AND length(rtrim(rocket_family, ' ')) <= 255 THEN substr(rocket_family, 1, 255) ELSE rocket_family END AS rocket_family,
    CASE WHEN length(rocket_variant) > 255 AND length(rtrim(rocket_variant, ' ')) <= 255 THEN substr(rocket_variant, 1, 255) ELSE rocket_variant END AS rocket_variant,
    mission_id,
    CASE WHEN length(mission_name) > 255 AND length(rtrim(mission_name, ' ')) <= 255 THEN substr(mission_name, 1, 255) ELSE mission_name END AS mission_name,
    CASE WHEN length(type) > 255 AND length(rtrim(type, ' ')) <= 255 THEN substr(type, 1, 255) ELSE type END AS type,
    CASE WHEN length(orbit_name) > 255 AND length(rtrim(orbit_name, ' ')) <= 255 THEN substr(orbit_name, 1, 255) ELSE orbit_name END AS orbit_name,
    mission_description, pad_id,
    CASE WHEN length(pad_name) > 255 AND length(rtrim(pad_name, ' ')) <= 255 THEN substr(pad_name, 1, 255) ELSE pad_name END AS pad_name,
    latitude, longitude, location_id,
    CASE WHEN length(location_name) > 255 AND length(rtrim(location_name, ' ')) <= 255 THEN substr(location_name, 1, 255) ELSE location_name END AS location_name,
    CASE WHEN length(country_code) > 5 AND length(rtrim(country_code, ' ')) <= 5 THEN substr(country_code, 1, 5) ELSE country_code END AS country_code,
    total_launch_count, total_landing_count, violations
  FROM checked_all
),
flat AS (
  SELECT f.* FROM flat_all f
  JOIN (SELECT page_no, max(landed_at) AS t FROM landing GROUP BY page_no) m
    ON f.page_no = m.page_no AND f.landed_at = m.t
),
kept AS (
  SELECT * FROM flat
  WHERE page_no NOT IN (SELECT page_no FROM flat WHERE len(violations) > 0)
),
rocket AS (
  SELECT rocket_id, rocket_config_id, rocket_name, rocket_family, rocket_variant FROM (
    SELECT *, row_number() OVER (PARTITION BY rocket_id ORDER BY page_no, pos) AS rn
    FROM kept WHERE rocket_id IS NOT NULL) WHERE rn = 1
),
mission AS (
  SELECT mission_id, mission_name, type, orbit_name, mission_description FROM (
    SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY page_no, pos) AS rn
    FROM kept WHERE mission_id IS NOT NULL) WHERE rn = 1
),
location AS (
  SELECT location_id, location_name, country_code, total_launch_count, total_landing_count FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY page_no, pos) AS rn
    FROM kept WHERE location_id IS NOT NULL) WHERE rn = 1
),
pad AS (
  SELECT pad_id, location_id, pad_name, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY pad_id ORDER BY page_no, pos) AS rn
    FROM kept WHERE pad_id IS NOT NULL) WHERE rn = 1
),
status AS (
  SELECT status_id, status_name, status_description FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY page_no, pos) AS rn
    FROM kept WHERE status_id IS NOT NULL) WHERE rn = 1
),
launch AS (
  SELECT row_number() OVER (ORDER BY page_no, pos) AS launch_id,
    launch_name, rocket_id, mission_id, location_id, pad_id, status_id, launch_time, last_updated_api,
    api_id, page_no, pos
  FROM kept
)
