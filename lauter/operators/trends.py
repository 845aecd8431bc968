"""Time series of counts. All window functions run on counts pre-aggregated by extraction date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.operators.counts import GOLD_KEYS, nullify_empty_country, daily_counts
from lauter.operators.dates import date_array, fill_dates

# A day is anomalous if its volume deviates from the median by more than both this many median
# absolute deviations (MADs) and this share of the median.
ANOMALY_MAD_MULTIPLIER = 3
ANOMALY_SHARE = 0.25
FORECAST_DAYS = 7
EPSILON = 1e-9


def build_count_series(listings_df: DataFrame) -> DataFrame:
    """Return the gold count for every group and extraction date, filling gaps with 0."""
    series_df = fill_dates(
        daily_counts(listings_df), GOLD_KEYS, date_array(listings_df)
    )
    return series_df.select(
        "extracted_at", *GOLD_KEYS, F.zeroifnull("count_id").alias("count_id")
    )


def compute_count_changes(listings_df: DataFrame) -> DataFrame:
    """Return each gold count with its `change` and relative `growth` since the previous extract."""
    prev_count = F.lag("count_id").over(
        Window.partitionBy(*GOLD_KEYS).orderBy("extracted_at")
    )
    change = F.col("count_id") - prev_count
    return build_count_series(listings_df).withColumns(
        {"change": change, "growth": F.try_divide(change, prev_count)}
    )


def forecast_counts(
    listings_df: DataFrame, days_ahead: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast each gold count `days_ahead` past the latest extract using linear regression.

    The sums use exact arithmetic, so a constant series has a slope of exactly 0 at any scale.
    """
    latest_date = F.max("extracted_at").over(Window.partitionBy(*GOLD_KEYS))
    x = F.col("x")
    y = F.col("count_id").cast("decimal(20,0)")
    n = F.count("*")
    covariance = (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")
    slope = F.zeroifnull(
        F.try_divide(covariance, n * F.sum(x * x) - F.sum(x) * F.sum(x))
    )
    intercept = (F.sum(y).cast("double") - slope * F.sum(x)) / n
    return (
        build_count_series(listings_df)
        .withColumn("forecast_date", F.date_add(latest_date, days_ahead))
        .withColumn("x", F.datediff("extracted_at", "forecast_date").cast("bigint"))
        .groupBy(*GOLD_KEYS, "forecast_date")
        .agg(
            _zero_if_negligible(slope).alias("per_day"),
            _zero_if_negligible(F.greatest(intercept, F.lit(0.0))).alias("forecast"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) > EPSILON, value).otherwise(0.0)


def detect_volume_anomalies(listings_df: DataFrame) -> DataFrame:
    """Flag anomalous daily row counts using each country's median and median absolute deviation."""
    n_rows = F.count("*").alias("n_rows")
    volumes_df = (
        nullify_empty_country(listings_df)
        .groupBy("country", "extracted_at")
        .agg(n_rows)
    )
    country_window = Window.partitionBy("country")
    deviation = F.abs(F.col("n_rows") - F.col("usual_rows"))
    tolerance = F.greatest(
        ANOMALY_MAD_MULTIPLIER * F.col("spread"), ANOMALY_SHARE * F.col("usual_rows")
    )
    return (
        fill_dates(volumes_df, ["country"], date_array(listings_df))
        .withColumn("n_rows", F.zeroifnull("n_rows"))
        .withColumn("usual_rows", F.median("n_rows").over(country_window))
        .withColumn("spread", F.median(deviation).over(country_window))
        .withColumn("is_anomaly", deviation > tolerance)
    )


def arrival_delays(listings_df: DataFrame) -> DataFrame:
    """Count each extract's rows by `days_late`, with the cumulative share received by that day."""
    days_late = F.datediff(F.col("received_at").cast("date"), "extracted_at").cast(
        "bigint"
    )
    extract_window = Window.partitionBy("extracted_at")
    cumulative_rows = F.sum("n_rows").over(extract_window.orderBy("days_late"))
    return (
        listings_df.groupBy("extracted_at", days_late.alias("days_late"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share_arrived", cumulative_rows / F.sum("n_rows").over(extract_window)
        )
    )
