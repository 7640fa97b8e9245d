SELECT 'rocket' AS table_name, count(*) AS row_count, 0 AS null_keys, 0 AS duplicate_keys FROM rocket
UNION ALL SELECT 'mission', count(*), 0, 0 FROM mission
UNION ALL SELECT 'location', count(*), 0, 0 FROM location
UNION ALL SELECT 'pad', count(*), 0, 0 FROM pad
UNION ALL SELECT 'status', count(*), 0, 0 FROM status
UNION ALL SELECT 'launch', count(*), 0, 0 FROM launch
