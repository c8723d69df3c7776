"""Append-only Parquet tables whose loads commit through a load log.

Each append writes its rows into a folder of its own, and only after that
write has finished is a row added to the store's load log naming the
folder.  Readers read exactly the folders the log names, so

* an append that stops part-way leaves no visible rows (its folder is never
  named), and a retry simply writes a new folder;
* a build can ask which (table, batch) loads already committed and skip
  them on restart;
* emptying a table ("recreate") is a log entry, after which the table reads
  as empty with its declared schema until the next append.

The log is a folder of small JSON files, one per load, written and read
on the driver through the Hadoop file system: metadata, not data.  Upkeep
(see ``operators/upkeep.py``) sums them up in one file and stores a table's
loads as partitions by age, bucketed by key; readers then read one file and
whatever was loaded since.
"""

from __future__ import annotations

import dataclasses
import json
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.session import empty_frame, join_path

APPEND = "append"
RECREATE = "recreate"
#: After upkeep: one stored partition, and the batches that had been loaded by then.
PARTITION = "partition"
LOADED = "loaded"
#: Folder of a table's partitions.
PARTITIONS = "partitions"
#: How stored Parquet files are compressed: message texts and times take far less room than with Spark's default.
#: Text files keep Spark's default, since not every Hadoop installation can write this codec.
COMPRESSION = "zstd"

_catalog = threading.Lock()


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def written_rows(spark: SparkSession, path: str, file_format: str = "parquet") -> int:
    """Rows in a folder just written; Parquet answers a count from its file footers."""
    return spark.read.format(file_format).load(path).count()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small metadata file through the Hadoop file system (no Spark job)."""
    hadoop_path, fs = _file_system(spark, path)
    out = fs.create(hadoop_path, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def small_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the JSON files directly in ``folder`` (none if it does not exist)."""
    hadoop_path, fs = _file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isFile()]
    return sorted(n for n in names if n.endswith(".json"))


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of one small metadata file."""
    hadoop_path, fs = _file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_small_files(spark: SparkSession, folder: str) -> list[str]:
    """The text of every JSON file directly in ``folder`` (none if it does not exist)."""
    return [read_small_file(spark, join_path(folder, name)) for name in small_file_names(spark, folder)]


@dataclass(frozen=True)
class LogEntry:
    """One load, one emptied table, or (after upkeep) one stored partition or the batches loaded so far.

    ``tier`` and ``version`` place a partition in the table's layout;
    ``batches`` gives the rows that each earlier batch had added.
    """

    seq: int
    table_name: str
    action: str
    batch_key: str | None
    path: str | None
    rows: int | None
    tier: str | None = None
    version: str | None = None
    batches: dict[str, int] | None = None


@dataclass(frozen=True)
class Layout:
    """How a table is stored after upkeep: spread over ``buckets`` by ``key``, in the order of ``order`` and then the key within each."""

    key: str
    order: str
    buckets: int


def write_bucketed(df: DataFrame, layout: Layout, path: str, partition_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Stores ``df`` at ``path``, spread over buckets by its key and sorted within each.

    Rows are dealt to as many tasks as there are buckets; a bucket with a
    hot key is split over several tasks, which write a file each.  Rows that
    are ``dealt`` by the key already are written where they are.  Spark
    writes buckets only for catalog tables, so a table stands in the catalog
    while the files are written.
    """
    name = f"written_{uuid.uuid4().hex}"
    spread = df if dealt else df.hint("rebalance", layout.buckets, layout.key)
    writer = spread.write.format("parquet").bucketBy(layout.buckets, layout.key).sortBy(layout.order, layout.key).option("path", path).option("compression", COMPRESSION)
    try:
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, layout: Layout) -> DataFrame:
    """The versions and tiers below ``path`` as one table that Spark knows to be bucketed.

    The catalog holds the table only until its files are listed.
    """
    name, setting = f"read_{uuid.uuid4().hex}", "spark.sql.hive.manageFilesourcePartitions"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    with _catalog:
        before = spark.conf.get(setting)
        spark.conf.set(setting, "false")  # list the partitions now, not from the catalog later
        try:
            spark.sql(
                f"CREATE TABLE {name} ({columns}, version STRING, tier DATE) USING parquet PARTITIONED BY (version, tier) "
                f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.order}`, `{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION '{path}'"
            )
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.conf.set(setting, before)


class TableStore:
    """A folder of append-only tables sharing one load log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = join_path(self.root, "_load_log")
        self._entries: list[LogEntry] | None = None
        self._layouts: dict[str, Layout] = {}
        self._landing: dict[str, Layout] = {}
        self._summed_up = -1
        self._lock = threading.Lock()
        self._made: set[str] = set()

    # ---- the log -------------------------------------------------------
    def entries(self) -> list[LogEntry]:
        """The log: its latest summary and the entries after it.  Files that a stop cut short were never committed."""
        if self._entries is None:
            names = small_file_names(self.spark, self.log_path)
            found: list[LogEntry] = []
            for name in reversed([n for n in names if n.startswith("summary-")]):
                record = self._record(name)
                if record is not None:
                    found = [LogEntry(**e) for e in record["entries"]]
                    self._layouts = {table: Layout(**layout) for table, layout in record["layouts"].items()}
                    self._summed_up = record["seq"]
                    break
            for name in names:
                if name.startswith("entry-") and int(name.split("-")[1]) > self._summed_up and (record := self._record(name)) is not None:
                    found.append(LogEntry(**record))
            self._entries = sorted(found, key=lambda e: e.seq)
        return self._entries

    def _record(self, name: str) -> dict | None:
        try:
            return json.loads(read_small_file(self.spark, join_path(self.log_path, name)))
        except json.JSONDecodeError:
            return None

    def _write_record(self, kind: str, seq: int, record: dict) -> None:
        path = join_path(self.log_path, f"{kind}-{seq:012d}-{uuid.uuid4().hex}.json")
        self._made.add(path)
        write_small_file(self.spark, path, json.dumps(record))

    def _next_seq(self) -> int:
        """The number after all entries and summaries, also where a summary left no entry."""
        return max([self._summed_up, *(e.seq for e in self.entries()[-1:])]) + 1

    def _commit(
        self, table: str, action: str, batch_key: str | None, path: str | None, rows: int | None, tier: str | None = None, version: str | None = None
    ) -> LogEntry:
        """Adds one entry to the log as a small file of its own; concurrent loads never share a file."""
        with self._lock:
            seq = self._next_seq()
            entry = LogEntry(seq, table, action, batch_key, path, rows, tier, version)
            self._write_record("entry", seq, dataclasses.asdict(entry))
            self._entries = self.entries() + [entry]
            return entry

    def replace_log(self, tables: dict[str, list[LogEntry]], layouts: dict[str, Layout]) -> list[str]:
        """Puts new entries in the place of all live ones of ``tables``, in one step, and clears away what nothing names any more.

        Readers see the log before or after, never between.  Files and
        folders are deleted only if this store object wrote them; the paths
        of others that are no longer used are returned, for the storage's
        own clean-up.
        """
        with self._lock:
            before = self.entries()
            names = dict.fromkeys(e.table_name for e in before)
            kept = {name: tables[name] if name in tables else self.live_entries(name) for name in names}
            seq = self._next_seq()
            flat = [dataclasses.replace(e, seq=seq + i) for i, e in enumerate(e for own in kept.values() for e in own)]
            last = flat[-1].seq if flat else seq
            self._layouts = {**self._layouts, **layouts}
            old_files = [join_path(self.log_path, name) for name in small_file_names(self.spark, self.log_path)]
            record = {"seq": last, "entries": [dataclasses.asdict(e) for e in flat], "layouts": {t: dataclasses.asdict(x) for t, x in self._layouts.items()}}
            self._write_record("summary", last, record)
            self._entries, self._summed_up = flat, last
            used = {e.path for e in flat}
            unused = [e.path for e in before if e.path and e.path not in used] + old_files
            return [path for path in dict.fromkeys(unused) if not self._remove(path)]

    def land_in_layout(self, layouts: dict[str, Layout]) -> None:
        """From now on this object's loads of these tables are stored in their layout at once, so upkeep need not write them again.

        Meant for tables that hold no partitions in another layout.
        """
        self.replace_log({}, layouts)
        self._landing |= layouts

    def withdraw(self, table: str, batch_key: str) -> None:
        """Takes back what this batch has added to the table."""
        live = self.live_entries(table)
        kept = [e for e in live if e.batch_key != batch_key]
        if len(kept) < len(live):
            self.replace_log({table: kept}, {})

    def new_folder(self, *parts: str) -> str:
        """A path below the store's root for a folder that this object is about to write."""
        path = join_path(self.root, *parts)
        self._made.add(path)
        return path

    def _remove(self, path: str) -> bool:
        """Deletes a file or folder that this object wrote; leaves any other alone and says so."""
        if not any(path == made or path.startswith(made + "/") for made in self._made):
            return False
        hadoop_path, fs = _file_system(self.spark, path)
        return bool(fs.delete(hadoop_path, True)) or not fs.exists(hadoop_path)

    def live_entries(self, table: str) -> list[LogEntry]:
        """The loads and partitions of a table since it was last recreated."""
        live: list[LogEntry] = []
        for e in self.entries():
            if e.table_name != table:
                continue
            if e.action == RECREATE:
                live = []
            else:
                live.append(e)
        return live

    def committed(self, table: str, batch_key: str) -> LogEntry | None:
        """The committed append of this batch to this table, if any."""
        for e in self.live_entries(table):
            if e.batch_key == batch_key:
                return e
            if e.batches and batch_key in e.batches:
                return dataclasses.replace(e, batch_key=batch_key, path=None, rows=e.batches[batch_key])
        return None

    def latest_before(self, table: str, batch_key: str) -> LogEntry | None:
        """The most recent committed append of ``table`` made by another batch."""
        earlier = [e for e in self.live_entries(table) if e.action == APPEND and e.batch_key != batch_key]
        return earlier[-1] if earlier else None

    # ---- tables --------------------------------------------------------
    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's committed rows with the declared schema (empty when nothing is committed)."""
        return self.read_entries(table, [e for e in self.live_entries(table) if e.path and e.rows], schema)

    def read_entries(self, table: str, entries: list[LogEntry], schema: T.StructType) -> DataFrame:
        """The rows of some of a table's loads and partitions.

        Partitions are read as one bucketed table, so that a join on its key
        needs no shuffle of them.
        """
        paths = [e.path for e in entries if e.version is None]
        partitions = [e for e in entries if e.version is not None]
        frames = [self.spark.read.schema(schema).parquet(*paths)] if paths else []
        if partitions:
            frames.append(self._read_partitions(table, partitions, schema))
        return reduce(DataFrame.unionByName, frames) if frames else empty_frame(self.spark, schema)

    def layout(self, table: str) -> Layout | None:
        """How upkeep has stored the table, if it has."""
        self.entries()
        return self._layouts.get(table)

    def _read_partitions(self, table: str, partitions: list[LogEntry], schema: T.StructType) -> DataFrame:
        by_version: dict[str, list[str]] = {}
        for e in partitions:
            by_version.setdefault(str(e.version), []).append(str(e.tier))
        live = reduce(lambda a, b: a | b, [(F.col("version") == v) & F.col("tier").cast("string").isin(tiers) for v, tiers in by_version.items()])
        laid_out = read_bucketed(self.spark, join_path(self.root, table, PARTITIONS), schema, self.layout(table))
        return laid_out.where(live).select(*schema.fieldNames())

    def write_partitions(self, table: str, rows: DataFrame, layout: Layout, dealt: bool = False) -> list[LogEntry]:
        """Stores ``rows``, which have a date column ``tier``, as a new version of their partitions; the log doesn't name them yet."""
        version = uuid.uuid4().hex
        folder = self.new_folder(table, PARTITIONS, f"version={version}")
        write_bucketed(rows, layout, folder, ["tier"], dealt)
        sizes = self.spark.read.schema("tier date").parquet(folder).groupBy(F.col("tier").cast("string").alias("tier")).count().collect()
        return [LogEntry(0, table, PARTITION, None, join_path(folder, f"tier={r.tier}"), r["count"], r.tier, version) for r in sorted(sizes)]

    def read_entry(self, entry: LogEntry | None, schema: T.StructType) -> DataFrame:
        """The rows of one committed append (empty for ``None`` or an empty append)."""
        if entry is None or not entry.path or not entry.rows:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(entry.path)

    def append(self, table: str, rows: DataFrame, batch_key: str | None = None, file_format: str = "parquet", dealt: bool = False) -> int:
        """Writes ``rows`` to a new folder and commits it; returns the number of rows written.

        A load that lands in its table's layout becomes the partition of its date; all its rows have one load time.
        ``dealt`` says that rows of one distribution key are in one task already, so they need not move for it.
        """
        if table in self._landing:
            layout = self._landing[table]
            stored = self.write_partitions(table, rows.withColumn("tier", F.to_date(layout.order)), layout, dealt)
            if len(stored) > 1:
                raise ValueError(f"{table}: one load has rows of {len(stored)} dates")
            for e in stored:
                return int(self._commit(table, APPEND, batch_key, e.path, e.rows, e.tier, e.version).rows or 0)
            self._commit(table, APPEND, batch_key, None, 0)
            return 0
        path = self.new_folder(table, f"load-{uuid.uuid4().hex}")
        writer = rows.write.mode("errorifexists").format(file_format)
        (writer.option("compression", COMPRESSION) if file_format == "parquet" else writer).save(path)
        written = written_rows(self.spark, path, file_format)
        self._commit(table, APPEND, batch_key, path, written)
        return written

    def append_once(self, table: str, rows: DataFrame, batch_key: str | None, file_format: str = "parquet") -> int:
        """Appends unless this batch already did, so a load of several tables can be repeated after a stop.

        Without a batch key every call is a new load.
        """
        done = None if batch_key is None else self.committed(table, batch_key)
        return self.append(table, rows, batch_key, file_format) if done is None else int(done.rows or 0)

    def recreate(self, table: str) -> None:
        """Empties the table: earlier loads stay on disk but are no longer read."""
        self._commit(table, RECREATE, None, None, None)

    def row_count(self, table: str) -> int:
        return sum(e.rows or 0 for e in self.live_entries(table) if e.path)
