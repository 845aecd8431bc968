"""Gold-layer counts and the related geographic and time series reports."""

from pyspark.sql import DataFrame, SparkSession

from lauter.operators import changes, counts, places, trends
from lauter.plans import sketches
from lauter.queries.common import create_temp_lake
from lauter.queries.sql_terms import CURRENT_LISTINGS_CTE, DAILY_LISTINGS_CTE
from lauter.sources.inputs import read_input


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null listing ids by brewery type and country."""
    return counts.grouped_count(read_input(spark, data_dir, "listings"))


GROUPED_COUNT_SQL = (
    "SELECT brewery_type, country, count(id) AS count_id FROM listings GROUP BY ALL"
)


def preview_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the grouped counts, truncating long values."""
    return counts.preview(grouped_count(spark, data_dir), counts.GOLD_KEYS)


GROUP_PREVIEW_SQL = f"""
    SELECT row_number() OVER (ORDER BY g.brewery_type NULLS FIRST, g.country NULLS FIRST)
               AS line_no,
           if(length(brewery_type) > 20, left(brewery_type, 17) || '...', brewery_type)
               AS brewery_type,
           if(length(country) > 20, left(country, 17) || '...', country) AS country, count_id
    FROM ({GROUPED_COUNT_SQL}) g QUALIFY line_no <= 20"""


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's id counts and distinct id counts, with subtotals and a grand total."""
    return counts.gold_cube(read_input(spark, data_dir, "listings"))


GOLD_CUBE_SQL = """
    SELECT extracted_at,
           ['type_country', 'type', 'country', 'all'][grouping(brewery_type, country) + 1] AS level,
           brewery_type, country, count(id) AS count_id, count(DISTINCT id) AS distinct_ids
    FROM (SELECT * REPLACE (nullif(country, '') AS country) FROM listings)
    GROUP BY extracted_at, CUBE (brewery_type, country)"""


def type_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest extract's counts to one row per country and one column per main type."""
    return counts.pivot_type_counts(read_input(spark, data_dir, "listings"))


TYPE_MIX_SQL = f"""
    WITH {DAILY_LISTINGS_CTE},
    newest AS (
        SELECT nullif(country, '') AS country, coalesce(lower(trim(brewery_type, ' ')), '') AS kind
        FROM daily_listings WHERE extracted_at = (SELECT max(extracted_at) FROM listings))
    SELECT country,
           {", ".join(f"count(*) FILTER (kind = '{t}') AS n_{t}" for t in counts.MAIN_TYPES)},
           count(*) FILTER (kind = '') AS n_unknown,
           count(*) FILTER (kind <> '' AND kind NOT IN {counts.MAIN_TYPES}) AS n_other,
           count(*) AS n_breweries
    FROM newest GROUP BY country"""


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up brewery counts by country, state and city, with each row's share of its parent."""
    return places.location_rollup(read_input(spark, data_dir, "listings"))


LOCATION_ROLLUP_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE},
    places AS (
        SELECT 3 - bit_count(grouping(country, state_province, city)) AS depth,
               country, state_province, city, count(*) AS n_breweries
        FROM current_listings GROUP BY ROLLUP (country, state_province, city) HAVING count(*) > 0)
    SELECT ['all', 'country', 'state', 'city'][depth + 1] AS level, * EXCLUDE (depth),
           n_breweries / sum(n_breweries) OVER (PARTITION BY depth,
               if(depth > 1, country, NULL), if(depth > 2, state_province, NULL)) AS share
    FROM places"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten cities with the most breweries in each country."""
    listings = read_input(spark, data_dir, "listings")
    return places.top_cities(listings, read_input(spark, data_dir, "country_aliases"))


TOP_CITIES_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE},
    cities AS (
        SELECT coalesce(a.country, trim(l.country, ' ')) AS country,
               lower(trim(l.city, ' ')) AS city,
               count(*) AS n_breweries
        FROM current_listings l
        LEFT JOIN country_aliases a ON spelling = lower(trim(l.country, ' '))
        WHERE trim(l.country, ' ') <> '' AND trim(l.city, ' ') <> '' GROUP BY ALL)
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY n_breweries DESC, city) AS place,
           city, n_breweries
    FROM cities QUALIFY place <= 10"""


def gold_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each gold count between consecutive extracts."""
    return trends.compute_count_changes(read_input(spark, data_dir, "listings"))


COUNT_SERIES_CTE = """
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT extracted_at) FROM listings)) AS extracted_at
        FROM (SELECT DISTINCT brewery_type, nullif(country, '') AS country FROM listings)),
    series AS (
        SELECT g.extracted_at, g.brewery_type, g.country, count(id) AS count_id
        FROM grid g LEFT JOIN listings l ON g.extracted_at = l.extracted_at
         AND g.brewery_type IS NOT DISTINCT FROM l.brewery_type
         AND g.country IS NOT DISTINCT FROM nullif(l.country, '')
        GROUP BY ALL)"""

COUNT_CHANGES_SQL = f"""
    WITH {COUNT_SERIES_CTE}
    SELECT *, count_id - lag(count_id) OVER w AS change,
           change / nullif(lag(count_id) OVER w, 0) AS growth
    FROM series WINDOW w AS (PARTITION BY brewery_type, country ORDER BY extracted_at)"""


def forecast_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each gold count and extrapolate one week past the latest extract."""
    return trends.forecast_counts(read_input(spark, data_dir, "listings"))


COUNT_FORECAST_SQL = f"""
    WITH {COUNT_SERIES_CTE},
    points AS (SELECT *, max(extracted_at) OVER () + 7 AS forecast_date FROM series)
    SELECT brewery_type, country, forecast_date,
           if(count(*) = 1, 0, regr_slope(count_id, extracted_at - forecast_date)) AS per_day,
           greatest(avg(count_id) - per_day * avg(extracted_at - forecast_date), 0) AS forecast
    FROM points GROUP BY brewery_type, country, forecast_date"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to open."""
    return changes.type_transitions(read_input(spark, data_dir, "listings"))


TYPE_TRANSITIONS_SQL = f"""
    WITH {DAILY_LISTINGS_CTE},
    steps AS (
        SELECT extracted_at, lower(trim(brewery_type, ' ')) AS to_type,
               lag(to_type) OVER (PARTITION BY id ORDER BY extracted_at) AS from_type
        FROM daily_listings WHERE to_type <> '')
    SELECT extracted_at, from_type, to_type, count(*) AS n_breweries
    FROM steps WHERE from_type <> to_type GROUP BY ALL"""


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention across extracts, grouping breweries by first-seen date."""
    return changes.compute_cohort_retention(read_input(spark, data_dir, "listings"))


COHORT_RETENTION_SQL = f"""
    WITH {DAILY_LISTINGS_CTE},
    cohorts AS (SELECT id, min(extracted_at) AS first_seen FROM daily_listings GROUP BY id)
    SELECT first_seen, extracted_at, count(*) AS cohort_size, count(record_no) AS n_listed,
           count(record_no) / count(*) AS retention
    FROM cohorts JOIN (SELECT DISTINCT extracted_at FROM listings) ON extracted_at >= first_seen
    LEFT JOIN daily_listings USING (id, extracted_at) GROUP BY ALL"""


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store id sketches per extract and country, and estimate running distinct counts from them."""
    table = sketches.store_sketches(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )
    return sketches.running_distinct_ids(table.latest())
