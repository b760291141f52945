"""Bronze loaders: landed files streamed into append-only tables.

* `load_csv_evolving` / `load_json_evolving`: every field kept as text, the stored schema widened
  when files bring new columns or keys, the target table widened to match (older rows read
  null).  They run through `foreachBatch`; each micro-batch overwrites its own partition of the
  table (`_batch_id`), so a replayed batch replaces what it wrote instead of appending twice.
* `load_csv_rescued` / `load_json_lines_rescued`: a declared schema, misfit values kept in
  `_rescued_data`.  CSV files run through `foreachBatch` as above; JSON lines through a plain
  `writeStream.toTable`, whose file sink commits exactly once per batch.

All loaders use `trigger(availableNow=True)`: drain what is there, then stop; the checkpoint makes
a rerun take only files it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.tables import Workspace
from tillroll.sources.customer_json import array_elements, readable_array
from tillroll.sources.rescue import PARSERS, RESCUED, rescue_frame
from tillroll.streaming.files import SOURCE, SURPLUS, CsvGroup, by_header, file_stream, line_stream, read_csv_group
from tillroll.streaming.schema_store import SchemaStore

BATCH = "_batch_id"
BACKLOG = 10_000  # files a micro-batch where a load needn't take them one by one


@dataclass
class LoadPaths:
    """Where a loader keeps its stream checkpoint and stored schema."""

    checkpoint: str
    schema_location: str

    @classmethod
    def under(cls, root: str) -> LoadPaths:
        return cls(f"{root}/_checkpoint", f"{root}/_schema")


FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available_now(df: DataFrame, checkpoint: str, batch_fn=None, table: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a stream that drains the available input and stops; waits for it.

    On a local disk Spark's default way to write checkpoints starts several processes for each file,
    which takes longer than a small micro-batch; the plain file system calls do the same without.
    Spark looks up a micro-batch's files in a task each, which takes longer than to read small ones;
    here a few tasks a core share them.
    """
    spark = df.sparkSession
    settings = {LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism)}
    if checkpoint.startswith(("/", "file:")):
        settings[FILE_MANAGER] = PLAIN_FILE_MANAGER
    chosen = spark.conf.getAll
    settings = {k: v for k, v in settings.items() if k not in chosen}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        w = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        if batch_fn is not None:
            q = w.foreachBatch(batch_fn).start()
        else:
            q = w.toTable(table) if table else w.format("parquet").start(path)
        q.awaitTermination()
    finally:
        for k in settings:
            spark.conf.unset(k)
    return q


class PartitionedAppendTable:
    """A catalog table partitioned by micro-batch id.

    A micro-batch writes only its own partition folder (overwriting a previous attempt of the
    same batch); the catalog learns about new partitions once per run (`publish`), so a
    micro-batch costs one write job and no catalog round trips.
    """

    def __init__(self, ws: Workspace, layer: str, name: str, fixed: list[tuple[str, str]]):
        self.ws = ws
        self.name = ws.name(name, layer)
        self.location = ws.path(layer, name)
        self.fixed = fixed
        self._columns: list[str] | None = None

    def exists(self) -> bool:
        return self.ws.spark.catalog.tableExists(self.name)

    def ensure(self, data_columns: list[str]) -> None:
        """Create the table if missing; otherwise add data columns it lacks (older rows read null)."""
        if self._columns is None and self.exists():
            self._columns = [c for c in self.ws.spark.table(self.name).columns if c != BATCH]
        if self._columns is None:
            cols = [f"`{c}` string" for c in data_columns] + [f"`{n}` {t}" for n, t in self.fixed]
            self.ws.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(cols + [f'{BATCH} bigint'])}) "
                f"USING parquet PARTITIONED BY ({BATCH}) LOCATION '{self.location}'"
            )
            self._columns = [*data_columns, *[n for n, _ in self.fixed]]
            return
        added = [c for c in data_columns if c not in self._columns]
        if added:
            self.ws.add_columns(self.name, [(c, "string") for c in added])
            self._columns += added

    def write(self, rows: DataFrame, batch_id: int) -> None:
        part = f"{self.location}/{BATCH}={batch_id}"
        present = {c.lower() for c in rows.columns}
        columns = [F.col(f"`{c}`").alias(c) if c.lower() in present else F.lit(None).cast("string").alias(c)
                   for c in self._columns]
        rows.select(*columns).write.mode("overwrite").parquet(part)

    def publish(self) -> None:
        """Tells the catalog of partition folders that it lacks; known partitions stay where it has them."""
        if self.exists():
            spark = self.ws.spark
            known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
            folders = spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{BATCH}=*")
            found = folders.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(folders)
            names = [f.getPath().getName() for f in found or []]
            new = " ".join(f"PARTITION ({name})" for name in names if name not in known)
            if new:
                spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {new}")
            spark.sql(f"REFRESH TABLE {self.name}")

    def read(self) -> DataFrame:
        return self.ws.spark.table(self.name)


ELEMENT = "_element"  # the element's compact JSON, which keeps each value's JSON type


@dataclass
class EvolvingLoad:
    table: PartitionedAppendTable
    store: SchemaStore
    unreadable: PartitionedAppendTable | None = None
    audit_column: str = "ingestion_timestamp"

    def read(self) -> DataFrame:
        """The bronze rows: stored columns in first-seen order, then the audit stamp."""
        return self.table.read().select(*[F.col(f"`{c}`") for c in self.store.names], self.audit_column)

    def batch_log(self) -> DataFrame:
        """Per micro-batch and landed file: data lines loaded."""
        return (self.table.read().groupBy(F.col(BATCH).alias("batch_id"), F.col(SOURCE).alias("path"))
                .agg(F.count(F.lit(1)).alias("line_count")))


def load_csv_evolving(
    ws: Workspace,
    landing: str,
    table: str = "orders",
    layer: str = "bronze",
    paths: LoadPaths | None = None,
    files_per_batch: int = 1,
    glob: str = "*.csv",
    audit_column: str = "ingestion_timestamp",
) -> EvolvingLoad:
    """Stream the CSV files under `landing` into `<layer>.<table>`, every field as text.

    A line with more fields than its header is also kept whole, in the table's `_surplus_line`.  The
    types that the values fit are observed once a run, after the files are loaded.
    """
    spark = ws.spark
    paths = paths or LoadPaths.under(ws.path("_loads", layer, table))
    target = PartitionedAppendTable(ws, layer, table, [(audit_column, "timestamp"), (SOURCE, "string"), (SURPLUS, "string")])
    store = SchemaStore(spark, paths.schema_location)
    if store.names:
        target.ensure(store.names)

    def process(batch: DataFrame, batch_id: int) -> None:
        groups = by_header(batch)
        if not groups:
            return
        store.add_names(name for g in groups for name in g.names)
        target.ensure(store.names)
        target.write(_union(read_csv_group(spark, g) for g in groups).withColumn(audit_column, F.current_timestamp()), batch_id)

    run_available_now(line_stream(spark, landing, glob, files_per_batch), paths.checkpoint, process)
    target.publish()
    if store.names:
        store.narrow_types(target.read(), BATCH)
    return EvolvingLoad(target, store, audit_column=audit_column)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def load_json_evolving(
    ws: Workspace,
    landing: str,
    table: str = "customers",
    layer: str = "bronze",
    paths: LoadPaths | None = None,
    files_per_batch: int = 1,
    glob: str = "*.json",
    audit_column: str = "ingestion_timestamp",
) -> EvolvingLoad:
    """Stream multi-line JSON files (each an array of objects) into `<layer>.<table>`.

    Columns are the union of keys seen, in first-seen order; values are the JSON values' text.
    A file that is not a readable array of objects loads no rows and is listed in
    `<table>_unreadable`, without stopping the load.
    """
    spark = ws.spark
    paths = paths or LoadPaths.under(ws.path("_loads", layer, table))
    target = PartitionedAppendTable(ws, layer, table, [(audit_column, "timestamp"), (SOURCE, "string"),
                                                       (ELEMENT, "string")])
    store = SchemaStore(spark, paths.schema_location)
    bad = PartitionedAppendTable(ws, layer, f"{table}_unreadable",
                                 [("path", "string"), ("modified", "timestamp"), ("chars", "int")])
    bad.ensure([])
    if store.names:
        target.ensure(store.names)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            records = F.from_json("content", "array<map<string,string>>")
            keys = F.array_distinct(F.flatten(F.transform(records, F.map_keys)))
            heads = batch.select("path", "modified", keys.alias("k")).collect()
            seen = []
            for r in sorted(heads, key=lambda r: (r["modified"], r["path"])):
                seen += [n for n in (r["k"] or []) if n not in seen]
            store.add_names(seen)
            target.ensure(store.names)
            rows = (batch.where(readable_array("content"))
                    .select("path", array_elements("content").alias("element"), records.alias("fields"))
                    .select("path", F.inline(F.arrays_zip("element", "fields"))))
            out = rows.select(*[F.col("fields")[c].alias(c) for c in store.names],
                              F.current_timestamp().alias(audit_column), F.col("path").alias(SOURCE),
                              F.to_json("element").alias(ELEMENT))
            target.write(out, batch_id)
            unreadable = batch.where(~readable_array("content")).select(
                "path", "modified", F.char_length("content").cast("int").alias("chars"))
            bad.write(unreadable, batch_id)
        finally:
            batch.unpersist()

    run_available_now(file_stream(spark, landing, glob, files_per_batch), paths.checkpoint, process)
    target.publish()
    bad.publish()
    return EvolvingLoad(target, store, bad, audit_column=audit_column)


# ---------------------------------------------------------------------------- rescued data

def _rescued(known: Mapping[str, Column], unknown_entries: Column, schema: Mapping[str, str]) -> list[Column]:
    """Typed columns plus `_rescued_data` from known texts and an array of unknown (name, value)."""
    typed, misfits = [], []
    for name, type_name in schema.items():
        text = known[name]
        value = PARSERS[type_name](text)
        typed.append(value.alias(name))
        misfits.append(F.struct(F.lit(name).alias("name"),
                                F.when(text.isNotNull() & value.isNull(), text).alias("value")))
    entries = F.concat(F.array(*misfits), unknown_entries)
    entries = F.array_sort(F.filter(entries, lambda x: x["value"].isNotNull()))
    as_map = F.map_from_entries(entries)
    return [*typed, F.when(F.size(entries) > 0, F.to_json(as_map)).alias(RESCUED)]


def _rescued_maps(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    m = F.col("m")
    known = {name: m[name] for name in schema}
    names = F.array(*[F.lit(n) for n in schema])
    unknown = F.transform(
        F.filter(F.map_entries(m), lambda x: ~F.array_contains(names, x["key"])),
        lambda x: F.struct(x["key"].alias("name"), x["value"].alias("value")),
    )
    return lines.select(*_rescued(known, unknown, schema))


def rescued_json_lines(lines: DataFrame, schema: Mapping[str, str], text: str = "value") -> DataFrame:
    """Typed, rescued rows of a DataFrame of JSON-lines text, one object per line."""
    values = F.from_json(F.col(text), "map<string,string>")
    parsed = lines.where(F.trim(F.col(text)) != "").select(values.alias("m"))
    return _rescued_maps(parsed, schema)


def _declared_table(ws: Workspace, layer: str, table: str, schema: Mapping[str, str]) -> str:
    name = ws.name(table, layer)
    cols = ", ".join(f"`{c}` {t}" for c, t in schema.items())
    ws.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{RESCUED}` string) USING parquet "
                 f"LOCATION '{ws.path(layer, table)}'")
    return name


def _store_declared(spark: SparkSession, location: str, schema: Mapping[str, str]) -> None:
    SchemaStore(spark, location).add_names(schema)


def load_csv_rescued(
    ws: Workspace,
    landing: str,
    schema: Mapping[str, str],
    table: str,
    layer: str = "bronze_rescued",
    paths: LoadPaths | None = None,
    files_per_batch: int = BACKLOG,
    glob: str = "*.csv",
) -> DataFrame:
    """Stream CSV files into a typed table with rescued data; returns the table.

    A line with more fields than its header is rescued whole, as `_surplus_line`.
    """
    spark = ws.spark
    paths = paths or LoadPaths.under(ws.path("_loads", layer, table))
    target = PartitionedAppendTable(ws, layer, table, [*schema.items(), (RESCUED, "string")])
    target.ensure([])
    _store_declared(spark, paths.schema_location, schema)

    def typed(group: CsvGroup) -> DataFrame:
        return rescue_frame(read_csv_group(spark, group).drop(SOURCE), schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        groups = by_header(batch)
        if groups:
            target.write(_union(typed(g) for g in groups), batch_id)

    run_available_now(line_stream(spark, landing, glob, files_per_batch), paths.checkpoint, process)
    target.publish()
    return target.read().select(*schema, RESCUED)


def load_json_lines_rescued(
    ws: Workspace,
    landing: str,
    file_name: str,
    schema: Mapping[str, str],
    table: str,
    layer: str = "bronze_rescued",
    paths: LoadPaths | None = None,
) -> DataFrame:
    """Stream one named JSON-lines file (other files in the folder ignored) into a typed
    streaming table with rescued data; returns the table."""
    paths = paths or LoadPaths.under(ws.path("_loads", layer, table))
    name = _declared_table(ws, layer, table, schema)
    _store_declared(ws.spark, paths.schema_location, schema)
    lines = ws.spark.readStream.option("pathGlobFilter", file_name).text(landing)
    run_available_now(rescued_json_lines(lines, schema), paths.checkpoint, table=name)
    ws.spark.sql(f"REFRESH TABLE {name}")
    return ws.spark.table(name)
