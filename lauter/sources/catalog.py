"""Catalog table registration. All tables are external, so dropping one keeps its data files."""

import hashlib
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from lauter.functions.names import quoted, sql_text
from lauter.sources.load_log import Commit
from lauter.sources.versioned import (
    LOAD_VERSION,
    WRITE_ID,
    VersionedTable,
    folder_value,
    get_load_folder,
    partition_name_sql,
)

PARTITIONS_PER_STATEMENT = 500
NO_GLOB_OPTIONS = {"__globPaths__": "false"}
LAYOUT_PROPERTY = "lauter.layout"
VERSIONS_PROPERTY = "lauter.versions"


def save_as_table(df: DataFrame, name: str, path: str, mode: str | None = None) -> None:
    """Write `df` as plain Parquet to `path` and register it as the table `name`."""
    df.write.saveAsTable(
        _quote_table_name(name), "parquet", mode, path=path, **NO_GLOB_OPTIONS
    )


class PublishedTable(VersionedTable):
    """A versioned table whose latest version is published as `name` after every commit.

    The catalog holds a partitioned external table, `NAME_loads`, over the committed loads, and a
    view, `NAME`, that selects the loads of the latest version. Replacing the view atomically
    switches readers to the next version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        partition_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.name = name
        self._loads_table = _quote_table_name(f"{name}_loads")

    def by_name(self) -> DataFrame:
        """Read the table through its catalog view."""
        return self.spark.table(_quote_table_name(self.name))

    def commit(
        self, load: Commit, overwrite: bool = False, operation: str | None = None
    ) -> int:
        """Commit a staged load and publish it to the catalog."""
        version = super().commit(load, overwrite, operation)
        self.publish()
        return version

    def publish(self) -> None:
        """Register missing loads and replace the view. Also recovers an interrupted commit."""
        head = self.head
        n_registered = self._registered_versions(head)
        if not n_registered:
            self._create_loads_table(head)
        for commit in self.log.commits(n_registered):
            self._add_partitions(commit)
        self.spark.sql(
            f"ALTER TABLE {self._loads_table} SET TBLPROPERTIES "
            f"('{LAYOUT_PROPERTY}' = '{self._layout(head)}', "
            f"'{VERSIONS_PROPERTY}' = '{head.version + 1}')"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_table_name(self.name)} AS "
            f"SELECT {', '.join(map(quoted, head.schema.names))} "
            f"FROM {self._loads_table} WHERE {self._row_filter(head)}"
        )

    def _row_filter(self, head: Commit) -> str:
        """Build a SQL predicate that selects a version's rows using only partition columns."""
        partition_expr = partition_name_sql(head.partition_by)
        full_loads, partial_cases = [], []
        for load, partition_names in sorted(self.log.contents(head).items()):
            if partition_names == self.log.record(load).partition_names:
                full_loads.append(load)
            else:
                in_list = ", ".join(map(sql_text, sorted(partition_names)))
                partial_cases.append(
                    f"WHEN {load} THEN {partition_expr} IN ({in_list})"
                )
        starts, ends = (
            sorted(set(full_loads) - {load + step for load in full_loads})
            for step in (1, -1)
        )
        ranges = [
            f"{LOAD_VERSION} BETWEEN {start} AND {end}"
            for start, end in zip(starts, ends)
        ]
        is_full_load = " OR ".join(ranges) or "false"
        return (
            f"CASE {LOAD_VERSION} {' '.join(partial_cases)} ELSE {is_full_load} END"
            if partial_cases
            else is_full_load
        )

    def _layout(self, head: Commit) -> str:
        """Hash the location and schema, as Spark would redact a plain value containing "url"."""
        return hashlib.sha256(
            f"{self.data.path} {head.schema_json}".encode()
        ).hexdigest()

    def _registered_versions(self, head: Commit) -> int:
        """Return the number of registered versions, or 0 if the location or schema differs."""
        if not self.spark.catalog.tableExists(self._loads_table):
            return 0
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._loads_table}").collect()
        )
        layout_matches = properties.get(LAYOUT_PROPERTY) == self._layout(head)
        return int(properties[VERSIONS_PROPERTY]) if layout_matches else 0

    def _create_loads_table(self, head: Commit) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(self._loads_table):
            # Dropping a non-external table would delete its data files.
            if catalog.getTable(self._loads_table).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"The name {self._loads_table} belongs to another table"
                )
            self.spark.sql(f"DROP TABLE {self._loads_table}")
        self.spark.sql(
            f"CREATE TABLE {self._loads_table} "
            f"({head.schema.toDDL()}, {WRITE_ID} STRING, {LOAD_VERSION} BIGINT) USING parquet "
            f"PARTITIONED BY ({', '.join(_partition_columns(head))}) "
            f"LOCATION {sql_text(self.data.path)}"
        )

    def _add_partitions(self, commit: Commit) -> None:
        if commit.write_id is None:
            return
        columns = _partition_columns(commit)
        folders = self.data.find(
            get_load_folder(commit) + "/*=*" * len(commit.partition_by)
        )
        for batch in batched(folders, PARTITIONS_PER_STATEMENT):
            clauses = " ".join(_partition_clause(columns, folder) for folder in batch)
            self.spark.sql(
                f"ALTER TABLE {self._loads_table} ADD IF NOT EXISTS {clauses}"
            )


def _partition_columns(commit: Commit) -> list[str]:
    return [WRITE_ID, LOAD_VERSION, *map(quoted, commit.partition_by)]


def _partition_clause(columns: Sequence[str], folder: str) -> str:
    values = [
        sql_text(text) if text else "NULL"
        for text in map(folder_value, folder.split("/"))
    ]
    return f"PARTITION ({', '.join(f'{c} = {v}' for c, v in zip(columns, values))})"


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
