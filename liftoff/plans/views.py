"""Definitions of the two stored views, over the warehouse's launch tables.

Written as SQL because catalog views are stored as SQL text; ``{db}`` is the
warehouse database. Both views promise no row order.
"""

from __future__ import annotations

from liftoff.schema import FAMILY_STATS_VIEW, LEADING_COUNTRY_VIEW

# Countries whose sites have the year's most flown launches (3, 4, 7). Launches
# are counted once for each site, so a busy one sends few rows to the join.
LEADING_COUNTRY_SQL = """
WITH site_year AS (
  SELECT year(launch_time) AS year, location_id, COUNT_IF(status_id IN (3, 4, 7)) AS flown
  FROM {db}.launch GROUP BY year(launch_time), location_id
), country_year AS (
  SELECT year, country_code, SUM(flown) AS total, MAX(SUM(flown)) OVER (PARTITION BY year) AS most
  FROM site_year JOIN {db}.location USING (location_id) GROUP BY year, country_code
)
SELECT year, total, country_code FROM country_year WHERE total = most AND total > 0
"""
LEADING_COUNTRY_COLUMNS = ("year", "total_launches", "leading_country")

# Launches are counted once for each rocket; families then add up their rockets' counts.
FAMILY_STATS_SQL = """
WITH per_rocket AS (
  SELECT rocket_id, COUNT_IF(status_id = 3) AS won, COUNT_IF(status_id IN (4, 7)) AS lost
  FROM {db}.launch GROUP BY rocket_id
), per_family AS (
  SELECT rocket_family, SUM(won) AS won, SUM(lost) AS lost
  FROM per_rocket JOIN {db}.rocket USING (rocket_id) GROUP BY rocket_family
)
SELECT rocket_family, won + lost AS total_launches, won AS successful_launches, lost AS failed_launches,
       100 * won div NULLIF(won + lost, 0) AS success_rate
FROM per_family
"""
FAMILY_STATS_COLUMNS = (
    "rocket_family",
    "total_launches",
    "successful_launches",
    "failed_launches",
    "success_rate",
)

VIEWS = {
    LEADING_COUNTRY_VIEW: (LEADING_COUNTRY_SQL, LEADING_COUNTRY_COLUMNS),
    FAMILY_STATS_VIEW: (FAMILY_STATS_SQL, FAMILY_STATS_COLUMNS),
}
