SELECT location_id, location_name, total_launches
FROM (SELECT location_id, count(*) AS total_launches FROM launch GROUP BY location_id) JOIN location USING (location_id)
