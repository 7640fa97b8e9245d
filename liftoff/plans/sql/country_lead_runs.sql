SELECT country_code, min(year) AS first_year, max(year) AS last_year, count(*) AS years, count(*) FILTER (WHERE leaders > 1) AS tied_years
FROM (
  SELECT year, country_code, count(*) OVER (PARTITION BY year) AS leaders,
    year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS run
  FROM ({leading_country_per_year}) WHERE year IS NOT NULL)
GROUP BY country_code, run
