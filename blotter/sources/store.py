"""Versioned Parquet tables with atomic multi-table commits: write new folders, then publish a single manifest.

    <root>/versions/00000007.json   manifest: each table's folders and the commit metadata
    <root>/data/00000007-<id>/      data folders added by this version
    <root>/staging/load-<id>/       staging tables of a running load

Published files are immutable, so readers always see a consistent snapshot and an interrupted run never
exposes partial writes. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.constraints import validate
from blotter.operators.reshape import union_all
from blotter.schema import Table, Tables
from blotter.sources import folders
from blotter.sources.parquet import write_tables

_LOG_SCHEMA = (
    "number int, label string, facts map<string, bigint>, rows_before map<string, bigint>, "
    "rows_staged map<string, bigint>, rows_after map<string, bigint>, progress map<string, bigint>"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A published snapshot. `facts` holds this commit's metadata; `progress` carries over to later versions."""

    number: int
    label: str
    schemas: dict[str, str]
    folders: dict[str, list[str]]
    rows_after: dict[str, int]
    rows_before: dict[str, int] = field(default_factory=dict)
    rows_staged: dict[str, int] = field(default_factory=dict)
    facts: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Return the version numbers in ascending order, or an empty list if there is no store at `root`."""
    names = folders.list_names(spark, f"{root}/versions")
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


class TableStore:
    """Versioned tables under `root`, created empty with their declared schemas if the store doesn't exist."""

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[Table]):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        schemas = {table.name: table.ddl for table in tables}
        version_numbers = list_versions(spark, self.root)
        if not version_numbers:
            self.save(
                Version(
                    0,
                    "create",
                    schemas,
                    {name: [] for name in schemas},
                    dict.fromkeys(schemas, 0),
                )
            )
            return
        self.latest = self.version(version_numbers[-1])
        if self.latest.schemas != schemas:
            raise ValueError(f"{self.root} holds other tables or columns than expected")

    def version(self, number: int) -> Version:
        return Version(
            **json.loads(
                folders.read_text(self.spark, f"{self.root}/versions/{number:08d}.json")
            )
        )

    def save(self, version: Version) -> None:
        manifest_json = json.dumps(asdict(version))
        folders.write_text_atomically(
            self.spark,
            f"{self.root}/versions",
            f"{version.number:08d}.json",
            manifest_json,
        )
        self.latest = version

    def log(self) -> DataFrame:
        """Return the commit log: one row per version with its label, metadata and per-table row counts."""
        return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/versions")

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a table as of `version`, defaulting to the latest."""
        return self.scan(table, (version or self.latest).folders[table.name])

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given paths."""
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def draft(self) -> Draft:
        return Draft(self)

    def leftovers(self) -> list[str]:
        """List the staging folders and unpublished data folders of interrupted or in-progress runs."""
        data_folders = folders.list_names(self.spark, f"{self.root}/data")
        unreferenced = [
            f"staging/{name}"
            for name in folders.list_names(self.spark, f"{self.root}/staging")
        ]
        for version_prefix, attempts in groupby(
            data_folders, lambda name: name.partition("-")[0]
        ):
            attempts = list(attempts)
            if version_prefix > f"{self.latest.number:08d}":
                unreferenced += [f"data/{name}" for name in attempts]
            elif len(attempts) > 1:
                published_paths = list(
                    chain(*self.version(int(version_prefix)).folders.values())
                )
                unreferenced += [
                    f"data/{name}"
                    for name in attempts
                    if not any(f"/{name}/" in path for path in published_paths)
                ]
        return [f"{self.root}/{name}" for name in unreferenced]

    def clear_leftovers(self) -> list[str]:
        """Delete the `leftovers` created by this process and return the rest.

        Those from other processes are never read. They are logged for manual cleanup once their process has exited.
        """
        remaining = [
            path
            for path in self.leftovers()
            if not folders.remove_if_owned(self.spark, path)
        ]
        for path in remaining:
            logger.warning(
                "%s was left by another process; it is unused and can be deleted", path
            )
        return remaining


class Draft:
    """An open transaction for the next version. Tables may be written concurrently, but each only once."""

    def __init__(self, store: TableStore):
        self.store = store
        self.base = store.latest
        self.progress = dict(self.base.progress)
        self._rows_staged: dict[str, int] = {}
        self._folders = dict(self.base.folders)
        self._sizes = dict(self.base.rows_after)
        self._gains: list[DataFrame] = []
        self._home = folders.create_unique_folder(
            store.spark, f"{store.root}/data", f"{self.base.number + 1:08d}"
        )
        self._staging: str | None = None

    def stage(self, tables: Tables) -> Tables:
        """Write staging tables concurrently. They are dropped on publish and kept for inspection after a failure."""
        self._staging = folders.create_unique_folder(
            self.store.spark, f"{self.store.root}/staging", "load"
        )
        return write_tables(self.store.spark, tables, self._staging)

    def validate(self, staged_tables: Tables, known: Tables | None = None) -> None:
        """Validate the staging tables and record their row counts for the log. Foreign keys may also reference `known`."""
        self._rows_staged = validate(staged_tables, known)

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this draft's unpublished changes."""
        return self.store.scan(table, self._folders[table.name])

    def adopt(self, table: Table, paths: Sequence[str]) -> None:
        """Add existing Parquet paths to the table."""
        self._folders[table.name] = [*self._folders[table.name], *paths]
        self._count_later(table, paths, 1)

    def _count_later(
        self, table: Table, paths: Sequence[str], delta_per_row: int
    ) -> None:
        if paths:
            self._gains.append(
                self.store.scan(table, paths).select(
                    F.lit(table.name), F.lit(delta_per_row)
                )
            )

    def empty(self, table: Table) -> None:
        self._folders[table.name] = []
        self._sizes[table.name] = 0

    def append(self, table: Table, df: DataFrame) -> None:
        path = f"{self._home}/{table.name}"
        table.conform(df).write.parquet(path)
        self.adopt(table, [path])

    def replace(self, table: Table, df: DataFrame) -> None:
        self.empty(table)
        self.append(table, df)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partition_column: str,
        old_paths: Sequence[str] = (),
    ) -> None:
        """Replace `old_paths` with `df`, partitioned by the extra `partition_column`. Other partitions aren't read."""
        path = f"{self._home}/{table.name}"
        replaced_paths = set(old_paths)
        # Unlike repartition, rebalance splits skewed partitions that are too large for one task.
        df.select(*table.columns, partition_column).hint(
            "rebalance", partition_column
        ).write.partitionBy(partition_column).parquet(path)
        self._folders[table.name] = [
            folder
            for folder in self._folders[table.name]
            if folder not in replaced_paths
        ]
        self._count_later(table, old_paths, -1)
        self.adopt(
            table,
            [
                f"{path}/{name}"
                for name in folders.list_names(self.store.spark, path)
                if name.startswith(partition_column)
            ],
        )

    def publish(
        self,
        label: str,
        facts: Mapping[str, int] | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> Version:
        """Commit all changes atomically and drop the staging tables. Fails if a concurrent writer published first."""
        row_count_deltas = (
            dict(
                union_all(self._gains).toDF("name", "n").groupBy("name").sum().collect()
            )
            if self._gains
            else {}
        )
        version = Version(
            number=self.base.number + 1,
            label=label,
            schemas=self.base.schemas,
            folders=self._folders,
            rows_after={
                name: n_rows + row_count_deltas.get(name, 0)
                for name, n_rows in self._sizes.items()
            },
            rows_before=self.base.rows_after,
            rows_staged=self._rows_staged,
            facts=dict(facts or {}),
            progress={**self.progress, **(progress or {})},
        )
        self.store.save(version)
        if self._staging:
            folders.remove_if_owned(self.store.spark, self._staging)
        logger.info(
            "published version %d of %s: %s", version.number, self.store.root, label
        )
        return version
