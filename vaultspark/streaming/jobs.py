"""Structured Streaming jobs over delivered rows.

Sources are Parquet folders read as file streams (new files become new
micro-batches).  Progress lives in each query's checkpoint folder, so a
stopped job restarts where it left off.  Sinks are exactly-once:

* plain appends use Spark's file sink, whose commit log never repeats a
  micro-batch;
* loads that need custom logic run in ``foreachBatch`` and write each
  micro-batch into its own folder named by batch id, replacing that
  folder if the batch is replayed after a stop, so a replay never
  duplicates rows;
* aggregations kept current (late rows included) run in update mode and
  append every micro-batch's changed rows to a changelog; the current
  value of a key is its row from the latest batch.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.keys import hash_key
from vaultspark.functions.timeutil import micros_to_ntz, ntz_micros
from vaultspark.model import HUBS, LINKS
from vaultspark.operators.store import TableStore, path_exists, read_small_file, read_small_files, small_file_names, write_small_file
from vaultspark.operators.upkeep import latest_only
from vaultspark.operators.vault import Batch
from vaultspark.plans.build import build_vault
from vaultspark.plans.staging_jobs import stage_delivery
from vaultspark.session import empty_frame, join_path
from vaultspark.sources.delimited import accepted_rows, classify_lines, lines_of_kind, refused_rows
from vaultspark.sources.schemas import GROUP_LOG, STAGING_SPECS

BATCH_COL = "_batch"

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet", files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``folder`` (or one file) matching ``pattern`` as a stream, new files forming new micro-batches.

    A micro-batch takes at most ``files_per_trigger`` files, or files of about ``bytes_per_trigger`` together, but not both.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(writer) -> None:
    """Starts a stream writer, processes everything available now, and waits for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---- sinks -----------------------------------------------------------------
def batch_folder(sink: str, batch_id: int) -> str:
    return join_path(sink, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Writes one micro-batch's rows into its own folder, replacing it on replay."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all batch folders of a sink (or of the batches before ``before``), without the batch column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    if not path_exists(spark, sink):
        return empty_frame(spark, schema)
    rows = spark.read.schema(full).parquet(sink)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    return rows.drop(BATCH_COL)


def changelog_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows to a changelog."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, sink, batch_id)

    return write


def current_values(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current row of every key of a changelog: its row from the latest micro-batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    log = spark.read.schema(full).parquet(sink)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---- jobs ------------------------------------------------------------------
def dedupe_messages(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Delivers each message id once; seen ids are kept in the query's state across restarts."""
    unique = stream.dropDuplicates(["message_id"])
    run_until_caught_up(unique.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))


HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType(), True),
        T.StructField("window_start", T.TimestampNTZType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("adds", T.LongType(), True),
        T.StructField("leaves", T.LongType(), True),
    ]
)


def hourly_event_counts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Keeps hourly event counts per group current, late rows counted in their own hour however late."""
    rows = stream.where(F.col("group_id").isNotNull() & F.col("datetime").isNotNull())
    counts = rows.groupBy("group_id", F.window("datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "add").alias("adds"),
        F.count_if(F.col("event") == "leave").alias("leaves"),
    )
    out = counts.select("group_id", F.col("w.start").alias("window_start"), "events", "adds", "leaves")
    run_until_caught_up(out.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(sink)))


WATERMARKED_COUNTS_SCHEMA = HOURLY_COUNTS_SCHEMA


def watermarked_hourly_counts(stream: DataFrame, sink: str, checkpoint: str, delay: str = "1 day") -> None:
    """Hourly counts per group emitted once per hour after the watermark passes; rows later than ``delay`` are dropped.

    Watermarks need an instant, so the wall-clock event time is read as that
    same wall-clock time in UTC; hours stay aligned to the wall clock
    whatever the session time zone.
    """
    rows = stream.where(F.col("group_id").isNotNull() & F.col("datetime").isNotNull()).withColumn(
        "_event_time", F.timestamp_micros(ntz_micros("datetime"))
    )
    counts = (
        rows.withWatermark("_event_time", delay)
        .groupBy("group_id", F.window("_event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event") == "add").alias("adds"),
            F.count_if(F.col("event") == "leave").alias("leaves"),
        )
    )
    start = micros_to_ntz(F.unix_micros(F.col("w.start"))).alias("window_start")
    out = counts.select("group_id", start, "events", "adds", "leaves")
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))


DAILY_SENDERS_SCHEMA = T.StructType([T.StructField("day", T.DateType(), True), T.StructField("approx_senders", T.DoubleType(), True)])


def daily_distinct_senders(stream: DataFrame, sink: str, checkpoint: str, rsd: float = 0.01) -> None:
    """Keeps an approximate distinct-sender count per day current (a HyperLogLog++ sketch in the state)."""
    rows = stream.where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
    per_day = rows.groupBy(F.to_date("message_ts").alias("day")).agg(F.approx_count_distinct("message_from", rsd).cast("double").alias("approx_senders"))
    run_until_caught_up(per_day.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(sink)))


STAGED_LOG_SCHEMA = GROUP_LOG.table_schema
REASONS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def stage_event_lines(stream: DataFrame, accepted_sink: str, reasons_sink: str, checkpoint: str) -> None:
    """Validates streamed group_log lines into staging with generated ids; refused lines go to the reasons sink.

    Each micro-batch's ids start above the ids of every earlier batch: after
    writing its rows a batch records the next free id in a small mark file,
    and the following batch starts from the highest mark of the batches
    before it.  A replayed batch reads the same marks and gets the same ids,
    and no batch rereads earlier rows.
    """
    lines = lines_of_kind(stream, GROUP_LOG)
    marks = join_path(checkpoint, "_next_ids")

    def next_free_id(spark: SparkSession, batch_id: int) -> int:
        earlier = [json.loads(t) for t in read_small_files(spark, marks)]
        earlier = [m["next_id"] for m in earlier if m["batch"] < batch_id]
        return max(earlier, default=0)

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_lines(batch, GROUP_LOG).persist()
        try:
            first_id = next_free_id(spark, batch_id)
            accepted = accepted_rows(classified, GROUP_LOG)
            with_id = accepted.select((F.monotonically_increasing_id() + F.lit(first_id)).alias("id"), *accepted.columns)
            write_batch(with_id, accepted_sink, batch_id)
            write_batch(refused_rows(classified), reasons_sink, batch_id)
            top = spark.read.parquet(batch_folder(accepted_sink, batch_id)).agg(F.max("id")).first()[0]
            mark = join_path(marks, f"batch-{batch_id}-{uuid.uuid4().hex}.json")
            write_small_file(spark, mark, json.dumps({"batch": batch_id, "next_id": first_id if top is None else int(top) + 1}))
        finally:
            classified.unpersist()

    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))


LINK_SCHEMA = T.StructType(
    [
        T.StructField("hk_l_user_group_activity", T.LongType(), False),
        T.StructField("hk_user_id", T.LongType(), False),
        T.StructField("hk_group_id", T.LongType(), False),
    ]
)


def maintain_activity_link(stream: DataFrame, users_hub: DataFrame, groups_hub: DataFrame, sink: str, checkpoint: str) -> None:
    """Inserts each streamed (known user, known group) pair's link key once, across batches and restarts."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull()).select("user_id", "group_id").distinct()
        known = pairs.join(users_hub.select(F.col("user_id")), "user_id", "left_semi").join(
            groups_hub.select(F.col("group_id")), "group_id", "left_semi"
        )
        keyed = known.select(hash_key("user_id").alias("hk_user_id"), hash_key("group_id").alias("hk_group_id"))
        links = keyed.select(hash_key("hk_user_id", "hk_group_id").alias("hk_l_user_group_activity"), "hk_user_id", "hk_group_id")
        stored = read_batches(spark, sink, LINK_SCHEMA, before=batch_id).select("hk_l_user_group_activity")
        write_batch(links.join(stored, "hk_l_user_group_activity", "left_anti"), sink, batch_id)

    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))


#: The vault tables that a stream keeps current: hubs first, then links.
STREAMED_TABLES = (*(h.table for h in HUBS), *(link.table for link in LINKS))
#: Micro-batches after which the load logs are summed up, so that a restart reads few files.
BATCHES_PER_SUMMARY = 50


def _load_time(spark: SparkSession, folder: str, batch_id: int) -> dt.datetime:
    """When a micro-batch was first tried; the same for every later try."""
    tries = [json.loads(read_small_file(spark, join_path(folder, n))) for n in small_file_names(spark, folder) if n.startswith(f"batch-{batch_id}-")]
    if not tries:
        tries = [dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0).isoformat()]
        write_small_file(spark, join_path(folder, f"batch-{batch_id}-{uuid.uuid4().hex}.json"), json.dumps(tries[0]))
    return dt.datetime.fromisoformat(min(tries))


def load_vault(stream: DataFrame, staging: TableStore, vault: TableStore, checkpoint: str) -> None:
    """Stages streamed lines of any delivered file and keeps the vault's hubs and links current with them.

    Every micro-batch is one batch of both stores, named by its number: each
    table commits it once, so a stopped batch goes on with the tables that
    miss it.  Link rows whose user or group is unknown wait in the link's
    set-aside table, and every batch looks them up again; the order of the
    lines and their split into batches make no difference to the keys stored.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"stream-{batch_id}"
        time = _load_time(spark, join_path(checkpoint, "_load_times"), batch_id)
        staged = stage_delivery(staging, batch, batch_key=name)
        if failed := [f"{r.table}: {r.error}" for r in staged if r.error]:
            raise RuntimeError(f"micro-batch {batch_id} was not staged: {'; '.join(failed)}")
        rows = {s.table: staging.read_entry(staging.committed(s.table, name), s.table_schema).select(*s.field_names) for s in STAGING_SPECS}
        build_vault(vault, rows, Batch(load_dt=time, load_src=name), STREAMED_TABLES)
        if batch_id % BATCHES_PER_SUMMARY == BATCHES_PER_SUMMARY - 1:
            staging.replace_log({}, {})
            vault.replace_log({f"{link.table}_set_aside": latest_only(vault, f"{link.table}_set_aside") for link in LINKS}, {})

    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))
