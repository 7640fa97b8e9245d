, u AS (
  SELECT page_no, pos, 'launch_name' AS column_name, name AS value, CAST(length(rtrim(name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'status_name' AS column_name, status.name AS value, CAST(length(rtrim(status.name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'rocket_name' AS column_name, rocket.configuration.full_name AS value, CAST(length(rtrim(rocket.configuration.full_name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'rocket_family' AS column_name, rocket.configuration.family AS value, CAST(length(rtrim(rocket.configuration.family, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'rocket_variant' AS column_name, rocket.configuration.variant AS value, CAST(length(rtrim(rocket.configuration.variant, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'mission_name' AS column_name, mission.name AS value, CAST(length(rtrim(mission.name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'type' AS column_name, mission.type AS value, CAST(length(rtrim(mission.type, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'orbit_name' AS column_name, mission.orbit.name AS value, CAST(length(rtrim(mission.orbit.name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'location_name' AS column_name, pad.location.name AS value, CAST(length(rtrim(pad.location.name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'pad_name' AS column_name, pad.name AS value, CAST(length(rtrim(pad.name, ' ')) AS INTEGER) AS char_length, 255 AS lim FROM chosen
  UNION ALL
  SELECT page_no, pos, 'country_code' AS column_name, pad.location.country_code AS value, CAST(length(rtrim(pad.location.country_code, ' ')) AS INTEGER) AS char_length, 5 AS lim FROM chosen
)
SELECT page_no, pos, column_name, value, char_length FROM u WHERE char_length > lim
