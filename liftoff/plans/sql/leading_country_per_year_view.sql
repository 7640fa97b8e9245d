SELECT year, country_launches AS total_launches, country_code AS leading_country
FROM ({leading_country_per_year})
