"""The layer tables of one store, as Parquet folders.

A ``Lake`` has a writable ``root`` and an optional read-only ``base`` folder
holding tables as they were found (``<base>/<name>.parquet``).  Append-only
tables (bronze, quarantine, run events) read as the union of the base rows and
every batch appended under the root.  Replaced tables (silver and the rollups)
read from the root once they have been rebuilt, else from the base.

Layout columns, left out of query results:

* appended tables are partitioned by ``batch``: replaying a batch overwrites
  its own partition, so a retried write never adds a second copy;
* bronze spot quotes are also partitioned by ``collected_date`` (UTC), so a refresh
  of some days reads only the quotes of these days;
* silver and rollups are partitioned by ``event_date`` (UTC day of the event
  time), so a refresh rewrites only the days it touched;
* bronze history rows also keep the first and last event time of their points
  (``first_event``, ``last_event``) so refreshes prune on event time.

A replacement never touches the rows it replaces.  Each one is a new version in a folder of its own under
``<root>/<name>.versions``; when it is written, one more row in ``complete`` beside it makes it
the version that is read.  So a replacement that breaks off changes nothing, and a reader has one
whole version.  Folders that ``complete`` does not name last are no longer read by new
queries; how long to keep them is up to the storage's retention rules.

Apart from that the root has the same layout as any store folder (``<root>/<name>.parquet``), so
every query can be run on what the jobs have written.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteforge.functions.time import utc_date
from quoteforge.schemas import LAYERS, TABLES

APPEND_ONLY = ("raw_realtime", "raw_historical", "quarantine", "run_events", "positive_price_quarantine")
BASE_TABLES = ("raw_realtime", "raw_historical", "quarantine", "pipeline_logs")
REPLACED = ("silver_prices", "prices_aggregated_2h", "prices_aggregated_4h", "prices_aggregated_daily")
EVENT_DATE = "event_date"
BATCH = "batch"
COLLECTED_DATE = "collected_date"
VERSION = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])
# Rejections that stand only until the missing currency of the request lands.
OPEN_QUARANTINE = "open_quarantine"


def batch_label(batch: str) -> str:
    """Partition value of a batch; prefixed so partition discovery keeps it a string."""
    return f"b-{batch}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in REPLACED:
        return Lake(spark, folder).table(name)
    if name in TABLES:
        return spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].names)
    return spark.read.parquet(path)


class Lake:
    def __init__(self, spark: SparkSession, root: str | None, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = base.rstrip("/") if base else None
        if self.base == self.root:
            self.base = None

    # paths -----------------------------------------------------------------
    def path(self, name: str) -> str | None:
        """Where the rows of a table lie under the root: for a replaced table, its last complete version."""
        return self._located(self.root, name)

    def base_path(self, name: str) -> str | None:
        return self._located(self.base, name)

    def _last_version(self, folder: str, name: str) -> tuple[int, str] | None:
        complete = self._try_read(f"{folder}/{name}.versions/complete", VERSION)
        last = complete.agg(F.max(F.struct(*VERSION.names)).alias("last")).first().last if complete is not None else None
        return None if last is None else (last.number, last.folder)

    def _located(self, folder: str | None, name: str) -> str | None:
        if folder is None:
            return None
        last = self._last_version(folder, name) if name in REPLACED else None
        return f"{folder}/{name}.versions/{last[1]}" if last else f"{folder}/{name}.parquet"

    def _try_read(self, path: str | None, schema=None) -> DataFrame | None:
        if path is None:
            return None
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    # reads -----------------------------------------------------------------
    def read(self, name: str, layout: bool = False) -> DataFrame | None:
        """Read a table; None when it exists nowhere.

        With ``layout=True`` the rows written under the root keep their layout
        columns (for partition pruning); base rows get them as nulls.
        """
        columns = [f.name for f in TABLES[name].fields] if name in TABLES else None
        written = self._try_read(self.path(name), None if layout else TABLES.get(name))
        found = self._try_read(self.base_path(name), TABLES.get(name))
        if name in REPLACED and written is not None:
            found = None
        still_open = self._try_read(self.path(OPEN_QUARANTINE), TABLES[name]) if name == "quarantine" else None
        parts = [df for df in (found, written, still_open) if df is not None]
        if not parts:
            return None
        if columns is None:
            out = parts[0]
            for df in parts[1:]:
                out = out.unionByName(df, allowMissingColumns=True)
            return out
        if not layout:
            parts = [df.select(*columns) for df in parts]
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out

    def table(self, name: str) -> DataFrame:
        """Read a table, or an empty frame with its schema when it exists nowhere."""
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], TABLES[name])
        return df

    def table_before(self, name: str, batch: str | None, schema: T.StructType | None = None) -> DataFrame:
        """An append-only table without the rows of batch ``batch`` (nor its sub-batches).

        A job judging what is new compares against this, so a replayed batch
        sees the same stored rows as its first attempt and rewrites the same output.
        Without a batch, all final rows are returned.
        """
        schema = schema or TABLES[name]
        columns = schema.names
        base = self._try_read(self.base_path(name), schema)
        written = self._try_read(self.path(name), T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())]))
        parts = []
        if base is not None:
            parts.append(base.select(*columns))
        if written is not None:
            if batch is not None:
                label = batch_label(batch)
                written = written.filter(~(F.col(BATCH) == F.lit(label)) & ~F.col(BATCH).startswith(f"{label}-"))
            parts.append(written.select(*columns))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def read_base(self, name: str) -> DataFrame | None:
        """The rows of a table as found in the read-only base folder (None when absent)."""
        found = self._try_read(self.base_path(name), TABLES.get(name))
        if found is None or name not in TABLES:
            return found
        return found.select(*[f.name for f in TABLES[name].fields])

    def read_batch(self, name: str, batch: str) -> DataFrame | None:
        """The rows one batch appended to a table (None when it wrote nothing)."""
        written = self._try_read(self.path(name))
        if written is None:
            return None
        columns = [f.name for f in TABLES[name].fields] if name in TABLES else [c for c in written.columns if c != BATCH]
        return written.filter(F.col(BATCH) == F.lit(batch_label(batch))).select(*columns)

    def exists(self, name: str) -> bool:
        return self._try_read(self.path(name)) is not None

    # writes ----------------------------------------------------------------
    def append(self, name: str, df: DataFrame, batch: str) -> None:
        """Append rows as batch ``batch``; writing the same batch again replaces it."""
        rows, layout = df.withColumn(BATCH, F.lit(batch_label(batch))), [BATCH]
        if name == "raw_realtime":
            rows = rows.withColumn(COLLECTED_DATE, utc_date("collected_at")).hint("rebalance", COLLECTED_DATE)
            layout = [BATCH, COLLECTED_DATE]
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*layout).parquet(self.path(name))

    def replace_open_quarantine(self, df: DataFrame) -> None:
        """Replace the rejections that may still be lifted."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(OPEN_QUARANTINE))

    @staticmethod
    def by_time(df: DataFrame, time_col: str) -> DataFrame:
        """Rebalance on the event day before a date-partitioned write.

        Each day goes to about one writer task instead of every task writing a
        file into every day; adaptive execution splits a hot day over several
        tasks and merges small ones, so no task holds an unbounded share.
        The day comes first in the order, so the write needs no sort of its own.
        """
        dated = df.withColumn(EVENT_DATE, utc_date(time_col))
        return dated.hint("rebalance", EVENT_DATE).sortWithinPartitions(EVENT_DATE, time_col)

    def replace(self, name: str, df: DataFrame, time_col: str) -> None:
        """Fully replace a table by a new version, partitioned by the UTC date of ``time_col``.

        Rows that have their ``event_date`` already were read from files by day and are written as they lie, without a shuffle.
        """
        number = (self._last_version(self.root, name) or (0, ""))[0] + 1
        folder = f"{number}-{uuid.uuid4().hex[:12]}"
        rows = df.sortWithinPartitions(EVENT_DATE, time_col) if EVENT_DATE in df.columns else self.by_time(df, time_col)
        rows.write.partitionBy(EVENT_DATE).parquet(f"{self.root}/{name}.versions/{folder}")
        switch = self.spark.createDataFrame([(number, folder)], VERSION).coalesce(1)
        switch.write.mode("append").parquet(f"{self.root}/{name}.versions/complete")

    def replace_days(self, name: str, df: DataFrame, time_col: str) -> None:
        """Rewrite only the event days present in ``df``; other days keep their rows."""
        (
            self.by_time(df, time_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EVENT_DATE)
            .parquet(self.path(name))
        )

    def newest(self, name: str, wanted: Column, limit: int) -> DataFrame:
        """A replaced table from the day on that completes ``limit`` newest rows for which ``wanted`` holds.

        It looks at the newest day, then at twice as many days each time, and reads no other.
        A table that is not stored by day is returned whole.
        """
        table = self.table(name)
        days = sorted({day for file in table.inputFiles() for day in re.findall(rf"/{EVENT_DATE}=([0-9-]+)/", file)}, reverse=True)
        by_day = self.read(name, layout=True).select(*table.columns, EVENT_DATE) if days else table
        span = 1
        while span < len(days):
            recent = by_day.filter(F.col(EVENT_DATE) >= F.lit(days[span - 1]).cast("date"))
            if recent.filter(wanted).limit(limit).count() == limit:
                return recent.select(*table.columns)
            span *= 2
        return table

    def write_stage(self, name: str, df: DataFrame, *folders: str) -> DataFrame:
        """Write an intermediate result and read it back, cutting the lineage.  ``folders`` are the columns it is partitioned by.

        Jobs stage what they decided before acting on it, so the decision is
        not recomputed against tables the job itself has since changed, and a
        lost executor recomputes from the written files.
        """
        path = f"{self.root}/_stage/{name}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path)
        return self.spark.read.parquet(path)

    def stage_once(self, name: str, build, *folders: str) -> DataFrame:
        """A staged result computed on first use and read back afterwards.

        For results over the read-only base folder, which never changes for
        this store: ``build()`` returns the DataFrame to stage.
        """
        found = self._try_read(f"{self.root}/_stage/{name}")
        if found is not None:
            return found
        return self.write_stage(name, build(), *folders)


def init_layers(lake: Lake) -> list[str]:
    """Create each base table that does not exist yet, without rows; returns their names.

    The new tables have their layout columns, so reading works the same before
    and after the first write.  Tables that exist keep their rows.  Silver and the rollups
    are made by the first rebuild; until then they read as empty.
    """
    created = []
    for name in BASE_TABLES:
        schema = TABLES[name]
        if lake.exists(name) or lake.read_base(name) is not None:
            continue
        layout = [T.StructField(BATCH, T.StringType())] if name in APPEND_ONLY else []
        if name == "raw_realtime":
            layout.append(T.StructField(COLLECTED_DATE, T.DateType()))
        if name == "raw_historical":
            layout = [T.StructField("first_event", T.TimestampType()), T.StructField("last_event", T.TimestampType()), *layout]
        lake.spark.createDataFrame([], T.StructType([*schema.fields, *layout])).write.parquet(lake.path(name))
        created.append(name)
    return created


def register_layers(lake: Lake, prefix: str = "") -> None:
    """Create the four layers as schemas of the catalog, and name the store's tables in them.

    ``spark.table("bronze.raw_realtime")`` then reads what the store holds at that moment.  Silver and
    the rollups are named once they have rows, and each name means one version, so call this again
    after a rebuild.  Otherwise repeating it changes nothing.  For another store it makes the
    names mean that store, unless it gets a ``prefix`` of its own.
    """
    for layer in dict.fromkeys(LAYERS.values()):
        lake.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}`")
    for name, layer in LAYERS.items():
        if lake.exists(name):
            columns = ", ".join(TABLES[name].names)
            lake.spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{layer}`.{name} AS SELECT {columns} FROM parquet.`{lake.path(name)}`")


def base_tables(lake: Lake, created: list[str]) -> DataFrame:
    """The base tables of a store: layer, whether ``init_layers`` ``created`` them, rows and columns."""
    out = None
    for name in BASE_TABLES:
        table = lake.table(name)
        row = table.agg(F.count("*").alias("table_rows")).select(
            F.lit(LAYERS[name]).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(name in created).alias("created"),
            "table_rows",
            F.array(*map(F.lit, table.columns)).alias("column_names"),
        )
        out = row if out is None else out.unionByName(row)
    return out
