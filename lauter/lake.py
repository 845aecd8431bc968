"""Data lake layers and tables, with reads and writes addressed by layer and name."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.payloads import DECLARABLE_TYPES
from lauter.schemas import RECORD_TYPES
from lauter.sources.catalog import PublishedTable, save_as_table
from lauter.sources.json_files import scan_json
from lauter.sources.load_log import PART_MARK
from lauter.sources.parquet import read_parquet, write_parquet
from lauter.sources.raw import RawLayer
from lauter.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Dataset:
    """Dataset configuration for the raw, bronze, silver and gold stages.

    `declared` maps field names to types for loads that don't use schema inference.
    """

    name: str
    partition_by: tuple[str, ...]
    group_by: tuple[str, ...]
    counted: str
    declared: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if unsupported := sorted(
            set(self.declared.values()).difference(DECLARABLE_TYPES)
        ):
            raise ValueError(
                f"A field can be declared as one of {DECLARABLE_TYPES}, not {unsupported}"
            )

    @property
    def columns(self) -> list[str]:
        """The columns required by the silver and gold layers."""
        return list(dict.fromkeys([*self.partition_by, *self.group_by, self.counted]))

    @property
    def field_types(self) -> dict[str, str]:
        """The `declared` field types, followed by any undeclared `columns` typed as strings."""
        return {
            name: self.declared.get(name, "string")
            for name in (*self.declared, *self.columns)
        }

    def with_its_columns(self, df: DataFrame) -> DataFrame:
        """Add any missing required `columns` as null string columns."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        return df.select(
            "*", *[F.lit(None).cast("string").alias(name) for name in missing_columns]
        )


BREWERIES = Dataset(
    name="breweries",
    partition_by=("country",),
    group_by=("brewery_type", "country"),
    counted="id",
    declared=RECORD_TYPES,
)


class Policy(StrEnum):
    """Selects which load a run reads from the upstream layer."""

    CURRENT = "current"
    """The load added by the current run."""
    FIRST = "first"
    """Version 0, which pins silver and gold to the earliest extract."""


def label_loads_by_date(days: Iterable[date]) -> dict[str, date]:
    """Map an ISO-format load label to each date, as expected by `VersionedTable.append_each`."""
    return {day.isoformat(): day for day in days}


def day_of(label: str) -> date | None:
    """Parse the date from a full-day or partial-day load label. Return None for other labels."""
    try:
        return date.fromisoformat(label.partition(PART_MARK)[0])
    except ValueError:
        return None


class Lake:
    """A data lake for one dataset, stored at `root` (any Hadoop-compatible path or URI)."""

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset = BREWERIES):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.dataset = dataset
        self._tables: dict[tuple, VersionedTable] = {}

    def path(self, layer: str, name: str | None) -> str:
        """Return the storage path of a dataset."""
        if not layer or not name:
            raise ValueError("A dataset is addressed by a layer and a name")
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, partition_by: Sequence[str] | None = None
    ) -> VersionedTable:
        """Return a cached handle to a versioned table, which may not exist yet."""
        cache_key = (layer, name, None if partition_by is None else tuple(partition_by))
        if cache_key not in self._tables:
            self._tables[cache_key] = VersionedTable(
                self.spark, self.path(layer, name), partition_by
            )
        return self._tables[cache_key]

    @cached_property
    def raw(self) -> RawLayer:
        """The raw layer of JSON extracts, organized by date."""
        return RawLayer(self.spark, self.root)

    @property
    def bronze(self) -> VersionedTable:
        """The bronze table of all ingested records, with one version per extract."""
        return self.table("bronze", self.dataset.name)

    def silver(self, policy: Policy = Policy.CURRENT) -> VersionedTable:
        """Return the partitioned silver table of promoted records. Each policy has its own."""
        return self.table("silver", self.name_under(policy), self.dataset.partition_by)

    def gold(self, policy: Policy = Policy.CURRENT) -> VersionedTable:
        """Return the gold table of per-run counts. Each policy has its own."""
        return self.table("gold", self.name_under(policy))

    def name_under(self, policy: Policy) -> str:
        """Return the dataset's table name for the given policy."""
        return self.dataset.name + (
            "" if Policy(policy) is Policy.CURRENT else f"_{policy}"
        )

    def read(
        self,
        format: str,
        layer: str,
        name: str | None = None,
        day: date | None = None,
        version: int = 0,
    ) -> DataFrame:
        """Read "parquet", "json" or "versioned" data. Raw JSON can be selected by `day`."""
        match format:
            case "json" if layer == "raw" and name is None and day is not None:
                return self.raw.scan(day).records
            case "json":
                return scan_json(self.spark, self.path(layer, name)).records
            case "parquet":
                return read_parquet(self.spark, self.path(layer, name))
            case "versioned":
                return self.table(layer, name).read(version)
        raise ValueError(
            f"Can't read the format {format!r}; use parquet, json or versioned"
        )

    def write(
        self,
        df: DataFrame,
        format: str,
        layer: str,
        name: str,
        mode: str | None = None,
        partition_by: Sequence[str] | str = (),
    ) -> None:
        """Write "parquet", "versioned" or "catalog" data using the given Spark save mode.

        A catalog table can be queried by `name`. It is versioned if it is partitioned, and plain
        Parquet otherwise.
        """
        path = self.path(layer, name)
        partition_cols = (
            (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)
        )
        match format:
            case "parquet":
                write_parquet(df, path, mode, partition_cols)
            case "versioned":
                self.table(layer, name, partition_cols or None).write(df, mode)
            case "catalog" if partition_cols:
                PublishedTable(self.spark, path, name, partition_cols).write(df, mode)
            case "catalog":
                save_as_table(df, name, path, mode)
            case _:
                raise ValueError(
                    f"Can't write the format {format!r}; use parquet, versioned or catalog"
                )
