"""Versioned Parquet tables with time travel.

    TABLE/data/write_id=.../load_version=N/[country=.../]part-*.parquet
    TABLE/log/N.json

Each load is written to its own folder and becomes visible once its commit record exists in the log.
A job that fails midway therefore leaves the table unchanged, and writes never modify older files.
Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.frames import create_empty_df
from lauter.functions.names import column, quoted
from lauter.sources.load_log import (
    LOADING_OPERATIONS,
    PART_MARK,
    PREPARE,
    REBUILD,
    REPAIR,
    RESTORE,
    Commit,
    Contents,
    LoadLog,
    VersionError,
    combined,
    without,
)
from lauter.sources.parquet import write_parquet
from lauter.sources.schema_check import (
    SchemaMismatchError,
    align_to_schema,
    resolve_schema,
)
from lauter.sources.storage import Folder, ManagedFolder

LOAD_VERSION = "load_version"
WRITE_ID = "write_id"
RESERVED_COLUMNS = (WRITE_ID, LOAD_VERSION)
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SAVE_MODES = (None, "error", "errorifexists", "ignore", "append", "overwrite")


@dataclass(frozen=True)
class ExpirationResult:
    """Folders that no retained version references, split into deleted and left in place."""

    removed: list[str]
    reclaimable: list[str]


class VersionedTable:
    """A versioned table at `path`. Its partition columns are fixed at creation."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] | None = None
    ):
        self.spark = spark
        self.path = path
        self.data = Folder(spark, f"{path}/data")
        self.log = LoadLog(Folder(spark, f"{path}/log"))
        self._wanted_partitions = None if partition_by is None else list(partition_by)

    # Metadata (no data scan required)

    @property
    def head(self) -> Commit | None:
        """The latest commit, or None before the first write."""
        n_versions = self.log.n_versions()
        return self.log.record(n_versions - 1) if n_versions else None

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        head = self.head
        return head.partition_by if head else self._wanted_partitions or []

    def labels(self) -> set[str]:
        """Return the load labels that jobs use as idempotency keys. A rollback frees the label."""
        return {
            commit.label for commit in self.log.in_effect() if commit.label is not None
        }

    def contents(self, partitions: Iterable[str] | None = None) -> Contents:
        """Return the current partitions by load version, optionally filtered to `partitions`."""
        head = self.head
        snapshot = self.log.contents(head) if head else {}
        return (
            snapshot
            if partitions is None
            else _filter_partitions(snapshot, set(partitions))
        )

    def is_empty(self) -> bool:
        """Return whether the table currently has no rows."""
        return not self.contents()

    def partitions(self) -> list[str]:
        """Return the names of the partitions that currently contain rows."""
        return sorted(set().union(*self.contents().values()))

    def loads(self) -> list[Commit]:
        """Return the commits that loaded new rows, excluding those replaced or rolled back."""
        commits = self.log.in_effect()
        dropped = {
            version for c in commits if c.operation == REPAIR for version in c.dropped
        }
        load_commits = (
            commit for commit in commits if commit.operation in LOADING_OPERATIONS
        )
        return [commit for commit in load_commits if commit.version not in dropped]

    def labelled_contents(self, labels: Collection[str]) -> Contents:
        """Return the contents written by the loads with these labels, including their parts."""
        return {
            commit.version: commit.partition_names
            for commit in self.log.in_effect()
            if commit.label is not None
            if commit.label in labels or commit.label.partition(PART_MARK)[0] in labels
        }

    def stores_load(self, commit: Commit) -> bool:
        """Return whether the data files written by `commit` still exist."""
        return commit.write_id is not None and self.data.exists(get_load_folder(commit))

    # Reading

    def read(self, version: int = 0, stamped: bool = False) -> DataFrame:
        """Read the table as of `version`, which defaults to the first version.

        With `stamped`, include a `load_version` column with the version that wrote each row.
        """
        [commit] = self.log.readable(version)
        return self.scan(self.log.contents(commit), commit.schema, stamped)

    def latest(
        self, stamped: bool = False, or_empty: StructType | None = None
    ) -> DataFrame:
        """Read the latest version.

        If there is none, return an empty DataFrame with the schema `or_empty`, or raise if omitted.
        """
        if head := self.head:
            return self.scan(self.log.contents(head), head.schema, stamped)
        if or_empty is None:
            raise VersionError(f"The table {self.path} has never been written")
        return create_empty_df(self.spark, or_empty)

    def read_partitions(
        self,
        partitions: Collection[str],
        version: int | None = None,
        stamped: bool = False,
    ) -> DataFrame:
        """Read `partitions` as of `version` (default: latest). Others are pruned before listing."""
        [commit] = self.log.readable(self.head.version if version is None else version)
        return self.scan(
            _filter_partitions(self.log.contents(commit), set(partitions)),
            commit.schema,
            stamped,
        )

    def read_loads(self, versions: Collection[int]) -> DataFrame:
        """Read all rows added by `versions`, using the latest one's schema plus `load_version`."""
        requested = {
            version: self.log.record(version).partition_names for version in versions
        }
        # A load from an expired version stays readable while the current snapshot references it.
        self.log.readable(*without(requested, self.contents()))
        return self.scan(requested, self.log.record(max(versions)).schema, stamped=True)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        [load] = [commit for commit in self.log.in_effect() if commit.label == label]
        return self.scan({load.version: load.partition_names}, load.schema)

    def scan(
        self, contents: Contents, schema: StructType, stamped: bool = False
    ) -> DataFrame:
        """Read exactly the given loads and partitions."""
        folders = self._folders(contents)
        read_schema = (
            StructType(list(schema)).add(WRITE_ID, "string").add(LOAD_VERSION, "long")
        )
        reader = (
            self.spark.read.format("parquet")
            .schema(read_schema)
            .option("basePath", self.data.path)
        )
        df = (
            self.data.load(reader, folders)
            if folders
            else create_empty_df(self.spark, read_schema)
        )
        return df.selectExpr(
            *map(quoted, schema.names), *([LOAD_VERSION] if stamped else [])
        )

    def partition_name(self) -> Column:
        """Return an expression for a row's partition name as recorded in the log."""
        return F.expr(partition_name_sql(self.partition_by))

    def _folders(self, contents: Contents) -> list[str]:
        folders = []
        for version, names in sorted(contents.items()):
            load = self.log.record(version)
            if names and names == load.partition_names:
                folders.append(get_load_folder(load))
            else:
                folders += sorted(
                    f"{get_load_folder(load)}/{load.partitions[name]}" for name in names
                )
        return folders

    # Writing

    def write(
        self,
        df: DataFrame,
        mode: str | None = None,
        label: str | None = None,
        evolve: bool = False,
    ) -> int | None:
        """Write a new version with a Spark save mode and return its version number.

        By default, fail if the table exists. Skip the write and return None if the table
        exists and `mode` is "ignore", or if `label` is already committed.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"Unknown save mode {mode!r}")
        if label in self.labels() or (mode == "ignore" and self.head):
            return None
        if mode not in ("append", "overwrite") and self.head:
            raise FileExistsError(
                f"The table {self.path} exists; append to it or overwrite it"
            )
        return self.commit(self.stage(df, label, evolve), overwrite=mode == "overwrite")

    def append_each(
        self,
        df: DataFrame,
        split_by: Column | str,
        slices: Mapping[str, object],
        evolve: bool = False,
    ) -> list[int]:
        """Append one version for each slice that isn't committed yet. See `stage_each`."""
        committed = self.labels()
        pending = {
            label: value for label, value in slices.items() if label not in committed
        }
        return [
            self.commit(load) for load in self.stage_each(df, split_by, pending, evolve)
        ]

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        operation: str,
        label: str | None = None,
        cluster: bool = True,
    ) -> int | None:
        """Replace the named partitions with `df` in a single commit."""
        return self.rewrite(self.contents(partitions), df, operation, label, cluster)

    def rewrite(
        self,
        old_contents: Contents,
        df: DataFrame,
        operation: str,
        label: str | None = None,
        cluster: bool = True,
    ) -> int | None:
        """Replace `old_contents` with `df` in a single commit, leaving other files untouched."""
        if label in self.labels():
            return None
        return self.commit_in_place_of(
            old_contents, self.stage(df, label, cluster=cluster), operation
        )

    def drop_loads(self, versions: Iterable[int], operation: str) -> int:
        """Commit a new version without the rows added by `versions`. No data is copied."""
        dropped = {
            version: sorted(self.log.record(version).partitions) for version in versions
        }
        return self._derive(self.head, operation, dropped)

    def restore(self, version: int) -> int:
        """Restore an earlier version as a new commit. No data is copied."""
        [commit] = self.log.readable(version)
        return self._derive(commit, RESTORE, {})

    def stage(
        self,
        df: DataFrame,
        label: str | None = None,
        evolve: bool = False,
        cluster: bool = True,
    ) -> Commit:
        """Write the next version's data files, which stay invisible to readers until `commit`.

        Disable `cluster` to let the DataFrame's existing partitioning determine the file layout.
        """
        schema = self._schema_after(df.schema, evolve)
        version = self.log.n_versions()
        versioned_df = df.withColumn(LOAD_VERSION, F.lit(version))
        return self._write_loads(versioned_df, schema, {version: label}, cluster)[0]

    def stage_each(
        self,
        df: DataFrame,
        split_by: Column | str,
        slices: Mapping[str, object],
        evolve: bool = False,
    ) -> list[Commit]:
        """Stage multiple versions in a single pass over `df`.

        `slices` maps each version's label, in order, to the `split_by` value that selects its rows.
        Backfilling a year of extracts therefore takes one Spark job rather than one per day. Name
        a column `load_version` if it is only used to route rows and should not be stored.
        """
        if not slices:
            return []
        schema = self._schema_after(df.drop(LOAD_VERSION).schema, evolve)
        labels = dict(enumerate(slices, start=self.log.n_versions()))
        versions_by_value: dict[object, list[int]] = {}
        for version, label in labels.items():
            versions_by_value.setdefault(slices[label], []).append(version)
        version_map = F.map_from_arrays(
            F.lit(list(versions_by_value)), F.lit(list(versions_by_value.values()))
        )
        filtered_df = df.filter(column(split_by).isin(list(versions_by_value)))
        versioned_df = filtered_df.withColumn(
            LOAD_VERSION, F.explode_outer(version_map[column(split_by)])
        )
        return self._write_loads(versioned_df, schema, labels, cluster=True)

    def commit(
        self, load: Commit, overwrite: bool = False, operation: str | None = None
    ) -> int:
        """Commit a staged load, appending to the current rows or, with `overwrite`, replacing them.

        It supersedes any earlier load with the same label, including that load's parts.
        """
        if overwrite:
            load = replace(load, operation="overwrite", base=None)
        elif load.label and operation != PREPARE:
            superseded = self.labelled_contents([load.label])
            load = replace(
                load,
                dropped=load.dropped | {v: sorted(n) for v, n in superseded.items()},
            )
        now = datetime.now(UTC).isoformat()
        self.log.add(
            replace(load, operation=operation or load.operation, committed_at=now)
        )
        return load.version

    def commit_in_place_of(
        self, old_contents: Contents, load: Commit, operation: str
    ) -> int:
        """Replace `old_contents` with a staged load in a single commit."""
        if not without(self.contents(), old_contents):
            return self.commit(load, overwrite=True, operation=operation)
        dropped = {version: sorted(names) for version, names in old_contents.items()}
        return self.commit(replace(load, dropped=dropped), operation=operation)

    def commit_in_place_of_all(self, loads: Sequence[Commit]) -> int:
        """Atomically replace the entire table with the given staged loads."""
        prepared_versions = [self.commit(load, operation=PREPARE) for load in loads]
        last = loads[-1]
        rebuild = Commit(
            last.version + 1, REBUILD, None, last.schema_json, last.partition_by
        )
        return self.commit(replace(rebuild, adopted=prepared_versions))

    def _derive(
        self, base: Commit, operation: str, dropped: dict[int, list[str]]
    ) -> int:
        version = self.log.n_versions()
        derived = Commit(
            version, operation, base.version, base.schema_json, base.partition_by
        )
        return self.commit(replace(derived, dropped=dropped))

    def _schema_after(self, incoming: StructType, evolve: bool) -> StructType:
        if reserved := [
            name for name in incoming.names if name.lower() in RESERVED_COLUMNS
        ]:
            raise SchemaMismatchError(dict.fromkeys(reserved, "is a reserved name"))
        head = self.head
        if head is None:
            return incoming.toNullable()
        if self._wanted_partitions not in (None, head.partition_by):
            raise ValueError(f"{self.path} is partitioned by {head.partition_by}")
        return resolve_schema(head.schema, incoming.toNullable(), evolve)

    def _write_loads(
        self,
        versioned_df: DataFrame,
        schema: StructType,
        labels: dict[int, str | None],
        cluster: bool,
    ) -> list[Commit]:
        partition_by = self.partition_by
        folder = ManagedFolder(self.data, f"{WRITE_ID}=")
        write_parquet(
            align_to_schema(versioned_df, schema, LOAD_VERSION),
            folder.path,
            partition_by=[LOAD_VERSION, *partition_by],
            cluster=cluster and bool(partition_by),
        )

        written: dict[int, dict[str, str]] = {}
        for path in folder.find("*=*/*=*" if partition_by else "*=*"):
            load_folder, _, partition = path.partition("/")
            written.setdefault(int(folder_value(load_folder)), {})[
                folder_value(partition)
            ] = partition
        if not written:
            folder.remove()
        return [
            Commit(
                version=version,
                operation="append",
                base=version - 1 if version else None,
                schema_json=schema.json(),
                partition_by=partition_by,
                label=label,
                write_id=folder.token if version in written else None,
                partitions=written.get(version, {}),
            )
            for version, label in labels.items()
        ]

    # Retention and cleanup

    def expire(self, keep: int) -> ExpirationResult:
        """Expire all but the latest `keep` versions and delete data that is no longer referenced.

        Expired versions become unreadable. Only folders written by this process are deleted.
        Folders from earlier runs are returned as reclaimable, for an administrator to delete.
        """
        if keep < 1:
            raise ValueError("At least one version must be kept")
        self.log.retain_from(self.log.n_versions() - keep)
        result = ExpirationResult([], [])
        for folder in self._unneeded_folders():
            if self.data.remove_if_own(folder):
                result.removed.append(f"{self.data.path}/{folder}")
            else:
                result.reclaimable.append(f"{self.data.path}/{folder}")
        return result

    def _unneeded_folders(self) -> Iterator[str]:
        """Yield the folders that no retained version references.

        Loads staged by aborted jobs are included once they can no longer be committed.
        """
        retained = self.log.retained()
        referenced = combined(map(self.log.contents, self.log.commits(retained.start)))
        for folder in self.data.find(f"{WRITE_ID}=*/{LOAD_VERSION}=*"):
            version = int(folder.rpartition("=")[2])
            if version >= retained.stop:
                continue
            load = self.log.record(version)
            if folder == get_load_folder(load):
                unreferenced = without({version: load.partition_names}, referenced)
                yield from filter(self.data.exists, self._folders(unreferenced))
            else:
                yield folder


def _filter_partitions(contents: Contents, partitions: set[str]) -> Contents:
    return {
        version: matched
        for version, names in contents.items()
        if (matched := names & partitions)
    }


def get_load_folder(commit: Commit) -> str:
    """Return the folder written by `commit`, relative to the table's data folder."""
    return f"{WRITE_ID}={commit.write_id}/{LOAD_VERSION}={commit.version}"


def folder_value(name: str) -> str:
    """Parse the value from a `column=value` folder name, returning an empty string for null."""
    value = name.partition("=")[2]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)


def partition_name_sql(partition_by: Sequence[str]) -> str:
    """Return a SQL expression for a row's partition name as recorded in the log."""
    return (
        f"coalesce(CAST({quoted(partition_by[0])} AS STRING), '')"
        if partition_by
        else "''"
    )
