"""Entity resolution and geospatial queries on brewery names, contact details and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators import duplicates
from lauter.operators.density import density_clusters
from lauter.operators.latest import current_listings
from lauter.operators.map_cells import with_balanced_cell
from lauter.operators.nearest import nearest_neighbours
from lauter.queries.common import create_temp_lake
from lauter.sources.inputs import read_input
from lauter.sources.parquet import read_parquet

MERGED_FIELDS = (
    "name",
    "brewery_type",
    "street",
    "city",
    "country",
    "phone",
    "website_url",
)


def _read_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_listings(
        read_input(spark, data_dir, "listings"), "latitude", "longitude"
    )


def possible_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids in the same city whose names have an edit distance of at most two."""
    return duplicates.find_similar_names(read_input(spark, data_dir, "listings"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids into businesses by transitive matches on phone number or address."""
    return duplicates.cluster_businesses(read_input(spark, data_dir, "listings"))


def merged_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each business's listings into one record, filling missing values from duplicates."""
    return duplicates.merge_cluster_records(
        read_input(spark, data_dir, "listings"), MERGED_FIELDS
    )


def business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct businesses by type and country to show how duplicates inflate id counts."""
    return duplicates.business_counts(read_input(spark, data_dir, "listings"))


def nearest_listing(
    spark: SparkSession, data_dir: str, within_m: int = 25_000
) -> DataFrame:
    """Find each brewery's nearest neighbour."""
    return nearest_neighbours(_read_current_points(spark, data_dir), within_m)


def brewing_districts(
    spark: SparkSession, data_dir: str, radius_m: int = 500, min_neighbours: int = 3
) -> DataFrame:
    """Group breweries into districts by density-based clustering of their coordinates."""
    clusters = density_clusters(
        _read_current_points(spark, data_dir), radius_m, min_neighbours
    )
    return clusters.withColumnRenamed("cluster_id", "district_id")


def balanced_location_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings partitioned by balanced spatial cells and count rows per partition."""
    lake = create_temp_lake(spark)
    listings_with_cell = with_balanced_cell(read_input(spark, data_dir, "listings"))
    lake.write(listings_with_cell, "parquet", "silver", "by_cell", partition_by="cell")
    partitioned_df = read_parquet(
        spark, lake.path("silver", "by_cell"), listings_with_cell.schema
    )
    return partitioned_df.groupBy("cell").agg(F.count("*").alias("n_rows"))
