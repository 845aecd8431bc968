"""Queries for versioned and catalog tables: writes, time travel and table maintenance."""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.frames import create_empty_df, union_all
from lauter.lake import label_loads_by_date
from lauter.operators.dates import distinct_dates
from lauter.plans import compaction, maintenance
from lauter.plans.daily import append_extracts
from lauter.plans.versions import changes_between, storage_summary, totals_as_of
from lauter.queries.common import create_temp_lake, read_table_as
from lauter.queries.sql_terms import CURRENT_LISTINGS_CTE, NUMBERED_LISTINGS_CTE
from lauter.session import preferring
from lauter.sources.catalog import PublishedTable
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize
from lauter.sources.storage import parallel_listing_conf
from lauter.sources.versioned import VersionedTable

LISTING_COLUMNS = (
    "record_no",
    "extracted_at",
    "id",
    "name",
    "brewery_type",
    "city",
    "country",
)
VERSIONED_LISTING_SCHEMA = (
    "load_version bigint, record_no bigint, id string, name string, brewery_type string, "
    "city string, country string"
)
ROW_COUNTS_SCHEMA = "n_rows bigint, count_id bigint"
SCANNED_COUNTRIES = ("Velmora", "Quel/Amar", "007")


def _write_extracts(
    table: VersionedTable, listings: DataFrame, overwriting: Collection[int]
) -> Iterator[int]:
    """Commit each extract and yield its version. Versions not in `overwriting` are appended."""
    for load in table.stage_each(
        listings, "extracted_at", label_loads_by_date(distinct_dates(listings))
    ):
        yield table.commit(load, overwrite=load.version in overwriting)


def _row_count_aggregates() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.count("id").alias("count_id")]


def _count_by_version(table: VersionedTable, key_schema: str) -> DataFrame:
    """Count rows and non-null ids per group in every retained version."""
    if table.head is None:
        return create_empty_df(
            table.spark, f"as_of bigint, {key_schema}, {ROW_COUNTS_SCHEMA}"
        )
    group_keys = StructType.fromDDL(key_schema).names
    return totals_as_of(table, group_keys, n_rows=F.count("*"), count_id=F.count("id"))


def versioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract as a version, and read all rows with the version that added them."""
    table = create_temp_lake(spark).bronze
    append_extracts(table, read_input(spark, data_dir, "listings"))
    return read_table_as(table, VERSIONED_LISTING_SCHEMA)


VERSIONED_LISTINGS_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}
    SELECT day_no AS load_version, record_no, id, name, brewery_type, city, country FROM numbered"""


def versioned_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `versioned_append`, but write to a table partitioned by country."""
    table = create_temp_lake(spark).silver()
    append_extracts(table, read_input(spark, data_dir, "listings"))
    return read_table_as(table, VERSIONED_LISTING_SCHEMA)


VERSIONED_BY_COUNTRY_SQL = f"""
    SELECT * REPLACE (nullif(country, '') AS country) FROM ({VERSIONED_LISTINGS_SQL})"""


def first_version_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract, then read the table's default version, which is the first."""
    table = create_temp_lake(spark).bronze
    listings = read_input(spark, data_dir, "listings")
    versions = append_extracts(table, listings)
    first_version_df = (
        table.read() if versions else create_empty_df(spark, listings.schema)
    )
    return first_version_df.select(*LISTING_COLUMNS)


FIRST_EXTRACT_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE} SELECT {", ".join(LISTING_COLUMNS)} FROM numbered WHERE day_no = 0"""


def as_of_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract, then count rows by type and country as of every version."""
    table = create_temp_lake(spark).bronze
    append_extracts(table, read_input(spark, data_dir, "listings"))
    return _count_by_version(table, "brewery_type string, country string")


COUNTS_AS_OF_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}
    SELECT v.day_no AS as_of, brewery_type, country, count(*) AS n_rows, count(id) AS count_id
    FROM days v JOIN numbered n ON n.day_no <= v.day_no GROUP BY ALL"""


def versioned_overwrite(
    spark: SparkSession, data_dir: str, overwriting: Collection[int] = (2, 5)
) -> DataFrame:
    """Mix appends and overwrites on a partitioned table, then count rows as of every version."""
    table = create_temp_lake(spark).silver()
    list(_write_extracts(table, read_input(spark, data_dir, "listings"), overwriting))
    return _count_by_version(table, "extracted_at date, country string")


COUNTS_SINCE_OVERWRITE_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}
    SELECT v.day_no AS as_of, n.extracted_at, stored_country AS country, count(*) AS n_rows,
           count(id) AS count_id
    FROM days v JOIN numbered n ON n.day_no BETWEEN
        CASE WHEN v.day_no >= 5 THEN 5 WHEN v.day_no >= 2 THEN 2 ELSE 0 END AND v.day_no
    GROUP BY ALL"""


def silver_country_scan(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = SCANNED_COUNTRIES
) -> DataFrame:
    """Read `countries` as of silver's second-to-last version, pruning all other partitions."""
    silver = create_temp_lake(spark).silver()
    versions = append_extracts(silver, read_input(spark, data_dir, "listings"))
    empty_df = create_empty_df(spark, VERSIONED_LISTING_SCHEMA)
    if not versions:
        return empty_df
    prev_version = max(versions[-1] - 1, 0)
    return silver.read_partitions(countries, prev_version, stamped=True).select(
        empty_df.columns
    )


SELECTED_COUNTRIES_SQL = f"""
    SELECT * FROM ({VERSIONED_LISTINGS_SQL})
    WHERE country IN {SCANNED_COUNTRIES}
      AND load_version <= (SELECT greatest(count(DISTINCT extracted_at) - 2, 0) FROM listings)"""


def catalog_write(
    spark: SparkSession, data_dir: str, name: str = "breweries"
) -> DataFrame:
    """Save the latest extract as an external table, append the others, and query it by name."""
    lake = create_temp_lake(spark)
    listings = read_input(spark, data_dir, "listings")
    is_latest = F.col("extracted_at").isin(distinct_dates(listings)[-1:])
    lake.write(listings.filter(is_latest), "catalog", "gold", name, "overwrite")
    lake.write(listings.filter(~is_latest), "catalog", "gold", name, "append")
    return spark.table(name).select(*LISTING_COLUMNS)


PUBLISHED_LISTINGS_SQL = f"SELECT {', '.join(LISTING_COLUMNS)} FROM listings"


def catalog_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    name: str = "breweries_by_country",
    overwriting: Collection[int] = (1,),
) -> DataFrame:
    """Write each extract to a versioned catalog table, counting via its view after each write."""
    table = PublishedTable(
        spark, create_temp_lake(spark).path("silver", name), name, ["country"]
    )
    counts = [
        create_empty_df(
            spark, f"after_load bigint, country string, {ROW_COUNTS_SCHEMA}"
        )
    ]
    for version in _write_extracts(
        table, read_input(spark, data_dir, "listings"), overwriting
    ):
        snapshot_df = table.by_name().withColumn("after_load", F.lit(version))
        counts.append(
            snapshot_df.groupBy("after_load", "country").agg(*_row_count_aggregates())
        )
    # Materialize now: the name may refer to another table by the time the result is evaluated.
    with preferring(spark, parallel_listing_conf(spark)):
        return materialize(union_all(counts), "counts")


COUNTS_BY_NAME_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}
    SELECT v.day_no AS after_load, stored_country AS country, count(*) AS n_rows,
           count(id) AS count_id
    FROM days v JOIN numbered n ON n.day_no BETWEEN least(v.day_no, 1) AND v.day_no GROUP BY ALL"""


def _build_corrected_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    silver = create_temp_lake(spark).silver()
    silver.write(read_input(spark, data_dir, "listings"))
    maintenance.correct_countries(
        silver, read_input(spark, data_dir, "country_aliases")
    )
    return silver


def update_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings to silver, correct their country names, and read the new version."""
    corrected_df = _build_corrected_silver(spark, data_dir).latest()
    return corrected_df.select(
        "record_no", "extracted_at", "id", "brewery_type", "country"
    )


CORRECTED_COUNTRIES_SQL = """
    SELECT record_no, extracted_at, id, brewery_type,
           coalesce(a.country, nullif(l.country, '')) AS country
    FROM listings l
    LEFT JOIN country_aliases a ON spelling = lower(trim(nullif(l.country, ''), ' '))"""


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct country names in silver, then diff its two versions to find the changed rows."""
    changes_df = changes_between(_build_corrected_silver(spark, data_dir), 0, 1)
    return changes_df.select("record_no", "id", "country", "n_added")


CHANGED_ROWS_SQL = f"""
    SELECT record_no, id, country, CAST(sum(sign) AS BIGINT) AS n_added
    FROM (SELECT record_no, id, country, 1 AS sign FROM ({CORRECTED_COUNTRIES_SQL})
          UNION ALL SELECT record_no, id, nullif(country, ''), -1 FROM listings)
    GROUP BY ALL HAVING n_added <> 0"""


def delete_closed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings to silver, delete closed breweries, and read the remaining rows."""
    silver = create_temp_lake(spark).silver()
    silver.write(read_input(spark, data_dir, "listings"))
    maintenance.delete_ids(silver, maintenance.closed_ids(silver.latest()))
    return silver.latest().select(
        "record_no", "extracted_at", "id", "brewery_type", "country"
    )


WITHOUT_CLOSED_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE},
    closed AS (SELECT id FROM current_listings WHERE lower(trim(brewery_type, ' ')) = 'closed')
    SELECT record_no, extracted_at, id, brewery_type, nullif(country, '') AS country
    FROM listings ANTI JOIN closed USING (id)"""


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract to silver, compact it, and count the files before and after."""
    silver = create_temp_lake(spark).silver()
    if not append_extracts(silver, read_input(spark, data_dir, "listings")):
        schema = f"country string, {ROW_COUNTS_SCHEMA}, files_before bigint, files_after bigint"
        return create_empty_df(spark, schema)
    n_files = F.count_distinct("_metadata.file_path")
    before_df = silver.latest().groupBy("country").agg(n_files.alias("files_before"))
    compaction.compact(silver)
    after_df = (
        silver.latest()
        .groupBy("country")
        .agg(*_row_count_aggregates(), n_files.alias("files_after"))
    )
    return (
        after_df.unionByName(before_df, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            *[
                F.max(c).alias(c)
                for c in ("n_rows", "count_id", "files_before", "files_after")
            ]
        )
    )


def expire_old_versions(
    spark: SparkSession,
    data_dir: str,
    keep: int = 3,
    overwriting: Collection[int] = (2,),
) -> DataFrame:
    """Write each extract, expire all but the latest `keep` versions, and summarize storage."""
    table = create_temp_lake(spark).bronze
    if not list(
        _write_extracts(table, read_input(spark, data_dir, "listings"), overwriting)
    ):
        return create_empty_df(
            spark,
            "version bigint, extracted_at date, is_readable boolean, n_rows bigint, "
            "data_kept boolean",
        )
    table.expire(keep)
    return storage_summary(table).select(
        "version",
        F.to_date("label").alias("extracted_at"),
        "is_readable",
        "n_rows",
        "data_kept",
    )


VERSIONS_AFTER_EXPIRY_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE},
    versions AS (
        SELECT *, day_no >= (SELECT count(*) - 3 FROM days) AS is_readable,
               CASE WHEN day_no >= 2 THEN 2 ELSE 0 END AS base
        FROM days)
    SELECT day_no AS version, extracted_at, is_readable,
           CASE WHEN is_readable THEN
               (SELECT count(*) FROM numbered n WHERE n.day_no BETWEEN v.base AND v.day_no)
           END AS n_rows,
           EXISTS (SELECT 1 FROM versions kept
                   WHERE kept.is_readable AND v.day_no BETWEEN kept.base AND kept.day_no)
               AS data_kept
    FROM versions v"""
