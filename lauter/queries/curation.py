"""Queries that clean the extracts and track brewery changes across them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.frames import create_empty_df
from lauter.operators.changes import COMPARED_FIELDS
from lauter.operators.counts import GOLD_KEYS
from lauter.operators.dates import distinct_dates
from lauter.plans import curate, deliveries, history, versions
from lauter.queries.common import create_temp_lake, read_table_as
from lauter.queries.sql_terms import (
    CURRENT_LISTINGS_CTE,
    DAILY_LISTINGS_CTE,
    HAS_VALID_COORDINATES,
    NUMBERED_LISTINGS_CTE,
)
from lauter.sources.inputs import read_input


def load_curated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated layer, with one cleaned row per brewery and extract, and read it back."""
    listings = read_input(spark, data_dir, "listings")
    aliases = read_input(spark, data_dir, "country_aliases")
    return read_table_as(
        curate.load_curated(create_temp_lake(spark), listings, aliases),
        "extracted_at date, id string, record_no bigint, name string, brewery_type string, "
        "city string, country string, longitude double, latitude double",
    )


CURATED_LISTINGS_SQL = f"""
    SELECT extracted_at, trim(l.id, ' ') AS id, record_no, nullif(trim(name, ' '), '') AS name,
           lower(nullif(trim(brewery_type, ' '), '')) AS brewery_type,
           nullif(trim(city, ' '), '') AS city,
           coalesce(a.country, nullif(trim(l.country, ' '), '')) AS country,
           CASE WHEN is_located THEN longitude END AS longitude,
           CASE WHEN is_located THEN latitude END AS latitude
    FROM (SELECT *, {HAS_VALID_COORDINATES} AS is_located FROM listings) l
    LEFT JOIN country_aliases a ON spelling = lower(nullif(trim(l.country, ' '), ''))
    WHERE trim(l.id, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, trim(l.id, ' ') ORDER BY record_no DESC) = 1"""


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the listings and return the quarantined records with their rejection reasons."""
    _, quarantine = curate.validate(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )
    return quarantine.latest().select("record_no", "extracted_at", "id", "reasons")


INVALID_LISTINGS_SQL = f"""
    SELECT DISTINCT record_no, extracted_at, id, concat_ws(',',
        CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'no_id' END,
        CASE WHEN coalesce(trim(brewery_type, ' '), '') = '' THEN 'no_type' END,
        CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'no_country' END,
        CASE WHEN coalesce(latitude, longitude) IS NOT NULL AND NOT {HAS_VALID_COORDINATES}
             THEN 'bad_coordinates' END,
        CASE WHEN trim(id, ' ') <> ''
              AND record_no < max(record_no) OVER (PARTITION BY extracted_at, id)
             THEN 'repeated_id' END) AS reasons
    FROM listings QUALIFY reasons <> ''"""


def restate_gold_for_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch into gold and return the counts as of each batch."""
    gold = deliveries.restate_gold(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )
    if gold.head is None:
        return create_empty_df(
            spark,
            "as_of bigint, received_on date, extracted_at date, brewery_type string, "
            "country string, count_id bigint",
        )
    counts = versions.totals_as_of(
        gold, ["extracted_at", *GOLD_KEYS], count_id=F.sum("count_id")
    )
    delivery_dates = versions.history(gold).select(
        "version", deliveries.delivery_day("label")
    )
    return delivery_dates.toDF("as_of", "received_on").join(counts, "as_of")


RESTATED_COUNTS_SQL = """
    WITH deliveries AS (
        SELECT row_number() OVER (ORDER BY received_on) - 1 AS as_of, received_on
        FROM (SELECT DISTINCT CAST(received_at AS DATE) AS received_on FROM listings))
    SELECT as_of, received_on, extracted_at, brewery_type, nullif(country, '') AS country,
           count(id) AS count_id
    FROM deliveries JOIN listings ON CAST(received_at AS DATE) <= received_on GROUP BY ALL"""


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch into a table with one row per brewery, and read it back."""
    table = deliveries.upsert_current(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )
    schema = StructType.fromDDL(
        "id string, record_no bigint, name string, brewery_type string, city string, "
        "country string, first_seen date, last_seen date, is_listed boolean"
    )
    if table.head is None:
        return create_empty_df(spark, schema)
    return deliveries.current_rows(table).select(*schema.names)


CURRENT_BREWERIES_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE}
    SELECT id, record_no, name, brewery_type, city, country, first_seen, extracted_at AS last_seen,
           extracted_at = max(extracted_at) OVER () AS is_listed
    FROM current_listings
    JOIN (SELECT id, min(extracted_at) AS first_seen FROM listings GROUP BY id) USING (id)"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from earlier extracts, apply the latest one, and read it back."""
    lake = create_temp_lake(spark)
    listings = read_input(spark, data_dir, "listings")
    is_latest = F.col("extracted_at").isin(distinct_dates(listings)[-1:])
    history.extend_history(lake, listings.filter(~is_latest))
    return read_table_as(
        history.extend_history(lake, listings.filter(is_latest)),
        "id string, valid_from date, valid_to date, name string, brewery_type string, "
        "street string, city string, country string",
    )


LISTING_PERIODS_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}, {DAILY_LISTINGS_CTE},
    sightings AS (
        SELECT *, day_no - row_number() OVER (
            PARTITION BY id, name, brewery_type, street, city, country ORDER BY day_no) AS streak
        FROM daily_listings JOIN days USING (extracted_at)),
    periods AS (
        SELECT id, name, brewery_type, street, city, country, streak,
               min(extracted_at) AS valid_from, max(day_no) + 1 AS day_no
        FROM sightings GROUP BY ALL)
    SELECT id, valid_from, extracted_at AS valid_to, name, brewery_type, street, city, country
    FROM periods LEFT JOIN days USING (day_no)"""


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes between consecutive extracts, and read them back."""
    feed = history.write_change_feed(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )
    return feed.latest().select(
        "extracted_at",
        "id",
        "change",
        "changed_fields",
        F.col("before.record_no").alias("old_record_no"),
        F.col("after.record_no").alias("new_record_no"),
    )


CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in COMPARED_FIELDS
)

CHANGE_FEED_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}, {DAILY_LISTINGS_CTE},
    now AS (SELECT * FROM daily_listings JOIN days USING (extracted_at)),
    was AS (SELECT * REPLACE (day_no + 1 AS day_no) FROM now)
    SELECT days.extracted_at, id,
           CASE WHEN was.record_no IS NULL THEN 'insert'
                WHEN now.record_no IS NULL THEN 'delete' ELSE 'update' END AS change,
           if(change = 'update', concat_ws(',', {CHANGED_FIELDS_SQL}), NULL) AS changed_fields,
           was.record_no AS old_record_no, now.record_no AS new_record_no
    FROM was FULL JOIN now USING (day_no, id) JOIN days USING (day_no)
    WHERE changed_fields IS DISTINCT FROM ''"""
