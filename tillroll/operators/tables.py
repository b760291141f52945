"""Typed Parquet tables in the session catalog, replaced atomically.

Parquet has no transaction log, so a table is a catalog entry pointing at one directory of files
(a *version*).  Every write produces a new version directory and then moves the catalog entry to it
with `ALTER TABLE ... SET LOCATION`.  A write that fails half-way leaves only an orphan directory;
readers keep seeing the previous version.  The price is a full rewrite per write and a single
writer per table.  Old versions are kept (nothing is deleted) so earlier states stay readable.

NOT NULL and type checks run inside the write's own plan (`raise_error`), so a violating row aborts
the write and the table is left unchanged, without an extra pass over the data.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL_PROPERTY = "tillroll.not_null"
ROWS_PER_FILE = 5_000_000


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a local master with no setting, a fresh temporary folder is made and set as the checkpoint
    directory; on a cluster the setting is required, because a machine-local folder is not shared
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Column_:
    name: str
    type: str
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's layer (database suffix), name, typed columns and comment."""

    layer: str
    name: str
    columns: tuple[Column_, ...]
    comment: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def spec(layer: str, name: str, columns: str, comment: str | None = None) -> TableSpec:
    """Build a TableSpec from `"a int NOT NULL, b string"`."""
    cols = []
    for part in re.split(r",(?![^()]*\))", columns):
        words = part.split()
        nullable = not (len(words) >= 4 and words[-2].upper() == "NOT" and words[-1].upper() == "NULL")
        cols.append(Column_(words[0], words[1], nullable))
    return TableSpec(layer, name, tuple(cols), comment)


def enforce_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select the table's columns in order, cast to its types; a null in a NOT NULL column raises
    when the plan runs, which aborts the write that consumes it."""
    out = []
    for c in table.columns:
        value = F.col(c.name).cast(c.type)
        if not c.nullable:
            value = F.when(value.isNull(), F.raise_error(F.lit(
                f"NOT NULL violated: {table.layer}.{table.name}.{c.name} is null"
            ))).otherwise(value)
        out.append(value.alias(c.name))
    return df.select(*out)


@dataclass
class Workspace:
    """Where a pipeline's tables live: databases `<catalog>_<layer>` under `root`.

    The catalog prefix and root are parameters, so several pipelines (or test runs) can share one
    session without touching each other's tables.
    """

    spark: SparkSession
    root: str
    catalog: str = "tillroll"
    _made: set = field(default_factory=set)

    @classmethod
    def from_session(cls, spark: SparkSession, catalog: str = "tillroll", run: str | None = None) -> Workspace:
        """A workspace under the session's shared folder; `run` names a fresh sub-folder and
        catalog prefix of its own."""
        root = storage_root(spark) + "/tillroll"
        if run:
            tag = f"{run}_{uuid.uuid4().hex[:8]}"
            root = f"{root}/{tag}"
            catalog = f"{catalog}_{tag}"
        return cls(spark, root, catalog)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def database(self, layer: str) -> str:
        name = f"{self.catalog}_{layer}"
        if name not in self._made:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.path(layer)}'")
            self._made.add(name)
        return name

    def name(self, table: TableSpec | str, layer: str | None = None) -> str:
        if isinstance(table, TableSpec):
            return f"`{self.database(table.layer)}`.`{table.name}`"
        return f"`{self.database(layer)}`.`{table}`"

    def location(self, table: TableSpec) -> str:
        return self.path(table.layer, table.name)

    def exists(self, table: TableSpec) -> bool:
        return self.spark.catalog.tableExists(table.name, self.database(table.layer))

    def create_table(self, table: TableSpec) -> str:
        """Create the table if it does not exist (idempotent); returns its qualified name."""
        name = self.name(table)
        props = {NOT_NULL_PROPERTY: ",".join(table.not_null)}
        if table.comment:
            props["comment"] = table.comment
        props_sql = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl()}) USING parquet "
            f"LOCATION '{self.location(table)}/v0' TBLPROPERTIES ({props_sql})"
        )
        return name

    def new_version_path(self, table: TableSpec) -> str:
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        return f"{self.location(table)}/v{stamp}"

    def replace(
        self,
        table: TableSpec,
        df: DataFrame,
        cluster_by: str | None = None,
        files: int | None = None,
    ) -> DataFrame:
        """Write `df` as the table's new version and switch the table to it.

        `cluster_by` lays rows out in ranges of that column (sorted within files) so Parquet
        min/max statistics let date filters skip whole files.  As finding the ranges reads the rows an
        extra time, they are stored before.  `files` sets how many files; by default one for each
        `ROWS_PER_FILE` rows.
        """
        name = self.create_table(table)
        data = enforce_schema(df, table)
        if cluster_by is not None:
            unsorted = self.new_version_path(table) + "-unsorted"
            data.write.parquet(unsorted)
            data = self.spark.read.schema(data.schema).parquet(unsorted)
            files = files or -(-data.count() // ROWS_PER_FILE) or 1
            data = data.repartitionByRange(files, F.col(cluster_by)).sortWithinPartitions(cluster_by)
        target = self.new_version_path(table)
        data.write.mode("errorifexists").parquet(target)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
        self.spark.sql(f"REFRESH TABLE {name}")
        if table.comment:
            self.spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(table.comment)}'")
        return self.spark.table(name)

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.table(self.name(table))

    def add_columns(self, table_name: str, columns: Sequence[tuple[str, str]]) -> None:
        """Widen a table; rows written before read null in the new columns."""
        if columns:
            cols = ", ".join(f"`{n}` {t}" for n, t in columns)
            self.spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({cols})")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def raise_if(condition: Column, message: str, value: Column) -> Column:
    """`value`, or a runtime error for rows where `condition` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
