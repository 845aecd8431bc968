"""The raw layer, partitioned by extraction date.

Records are stored in `raw/extracted_at=DATE/*.json`, with one JSON array per file. Files may be
written by the ingest job or by any external tool.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.session import new_session_with_defaults
from lauter.sources.json_files import JsonFiles, JsonScanResult
from lauter.sources.landing import LandingZone, parse_source_id
from lauter.sources.scratch import Materializer, materialize
from lauter.sources.storage import Folder, escape_glob, parallel_listing_conf
from lauter.sources.task_files import list_folders

DATE_PARTITION_PATTERN = r"raw/extracted_at=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def parse_extraction_date(path: Column | str) -> Column:
    """Parse the date from a path relative to the lake root. Non-matching paths return null."""
    return F.regexp_extract(
        path, rf"^{DATE_PARTITION_PATTERN}/[^/]*\.json\z", 1
    ).try_cast("date")


def with_extraction_date(files: DataFrame) -> DataFrame:
    """Add `extracted_at`, parsed from `path`, and drop rows without a valid date."""
    dated_df = files.withColumn("extracted_at", parse_extraction_date("path"))
    return dated_df.filter(F.col("extracted_at").isNotNull())


class Fingerprint(NamedTuple):
    """A digest of a date's file paths, sizes and mtimes, with the latest mtime in `newest`."""

    files: str
    newest: int
    older_files: str


class RawExtracts(JsonFiles):
    """The files matching the raw layout for a set of dates. Entries include `extracted_at`."""

    def fingerprints(self, watermarks: Mapping[date, int]) -> dict[date, Fingerprint]:
        """Return a fingerprint for each date that has files, in ascending date order.

        `older_files` covers the files modified at or before that date's watermark.
        """
        file_hash = F.xxhash64("path", "size", "modified_ns")

        def digest(hashes: Column) -> Column:
            return F.concat_ws("-", F.count(hashes), F.hex(F.bit_xor(hashes)))

        fingerprints_df = self.listing.groupBy("extracted_at").agg(
            digest(file_hash),
            F.max("modified_ns"),
            digest(F.when(~_is_newer(watermarks), file_hash)),
        )
        return {
            day: Fingerprint(*values)
            for day, *values in sorted(fingerprints_df.collect())
        }

    def only(
        self, days: Iterable[date], watermarks: Mapping[date, int]
    ) -> "RawExtracts":
        """Filter to files in `days` modified after their date's watermark, if it has one."""
        condition = F.col("extracted_at").isin(list(days)) & _is_newer(watermarks)
        return RawExtracts(self.root, self.listing.filter(condition), self._store)

    def _described(self, files: DataFrame) -> DataFrame:
        return with_extraction_date(files)


class RawLayer:
    """The raw layer of the data lake at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.landings = LandingZone(self.root)

    def days(self) -> list[date]:
        """Return the dates that have a partition folder, in ascending order."""
        return self._days_matching("raw/extracted_at=*")

    def has(self, day: date) -> bool:
        """Return whether a partition folder exists for `day`."""
        return self.root.exists(f"raw/extracted_at={day}")

    def extracts(
        self, days: Collection[date], materializer: Materializer = materialize
    ) -> RawExtracts:
        """List the files for `days` on the executors. Raise if any date's partition is missing."""
        if missing_days := [str(day) for day in days if not self.has(day)]:
            raise FileNotFoundError(
                f"Never landed in {self.root.path}: {', '.join(missing_days)}"
            )
        files = list_folders(
            self.root, [f"raw/extracted_at={day}" for day in set(days)]
        )
        return RawExtracts(
            self.root,
            materializer(with_extraction_date(files), "listing"),
            materializer,
        )

    def scan(self, day: date, types: Mapping[str, str] | None = None) -> JsonScanResult:
        """Read one date's records using the declared `types`, or infer the schema if omitted."""
        extract = self.extracts([day])
        return (
            extract.scan()
            if types is None
            else extract.scan_declared(types, "extracted_at")
        )

    def landed(self, record_type: str = "string") -> DataFrame:
        """Return each ingested `record` (a JSON string by default) with its source and date."""
        entries_df = self.extracts(self.days()).entries(record_type)
        return entries_df.select(
            parse_source_id("path"), "extracted_at", "record"
        ).dropna()

    def arrivals(self) -> DataFrame:
        """Return a stream with the `extracted_at` of each new file under a date partition.

        Spark skips empty files and hidden files (see `days_with_hidden_files`).
        """
        conf = parallel_listing_conf(self.spark) | {
            "spark.sql.files.openCostInBytes": "64k"
        }
        files = (
            new_session_with_defaults(self.spark, conf)
            .readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(
                maxFileAge="36500d",
                recursiveFileLookup="true",
                ignoreMissingFiles="true",
            )
            .option("pathGlobFilter", "*.{json,done}")
            .load(f"{escape_glob(self.root.path)}/raw/extracted_at=*")
        )
        relative_path = F.substr("path", F.lit(len(self.root.path) + 2))
        day = F.regexp_extract(
            relative_path, f"^{DATE_PARTITION_PATTERN}/", 1
        ).try_cast("date")
        return files.select(day.alias("extracted_at")).dropna()

    def days_with_hidden_files(self) -> list[date]:
        """Return the dates with a JSON file whose name starts with a dot or an underscore."""
        return self._days_matching("raw/extracted_at=*/[._]*json")

    def _days_matching(self, pattern: str) -> list[date]:
        days = set()
        for path in self.root.find(pattern):
            if match := re.match(rf"{DATE_PARTITION_PATTERN}(/|\Z)", path):
                with suppress(ValueError):
                    days.add(date.fromisoformat(match[1]))
        return sorted(days)


def _is_newer(watermarks: Mapping[date, int]) -> Column:
    if not watermarks:
        return F.lit(True)
    watermark = F.map_from_arrays(
        F.lit(list(watermarks)), F.lit(list(watermarks.values()))
    )[F.col("extracted_at")]
    return F.coalesce(F.col("modified_ns") > watermark, F.lit(True))
