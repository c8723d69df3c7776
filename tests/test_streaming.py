"""Streaming jobs fed in several micro-batches with a restart, against batch answers.

Each test writes a table as several files into a fresh folder, in two
deliveries: the job runs after the first, stops, and resumes from its
checkpoint after the second.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_helpers import data_dir
from vaultspark.plans import streams
from vaultspark.plans.build import build_vault, read_vault
from vaultspark.plans.vault_jobs import link_user_group_activity, new_store
from vaultspark.session import new_workspace
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG
from vaultspark.sources.tables import read_all_staging, read_landing_lines, read_staging
from vaultspark.streaming import jobs


def _deliver_in_two(spark, df, root, parts=6):
    """Splits ``df`` into ``parts`` deliveries (one folder each): returns (stream path, first half, second half)."""
    src = os.path.join(root, "incoming")
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))

    def deliver(lo, hi):
        for p in range(lo, hi):
            tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(src, f"part-{p}"))

    return os.path.join(src, "part-*"), (lambda: deliver(0, parts // 2)), (lambda: deliver(parts // 2, parts))


def test_dedupe_delivers_each_message_once(spark):
    root = new_workspace(spark, "t_stream_dedupe")
    dialogs = read_staging(spark, data_dir("odd"), DIALOGS)
    src, first, second = _deliver_in_two(spark, dialogs, root)
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    first()
    jobs.dedupe_messages(jobs.file_stream(spark, src, DIALOGS.schema, "*.parquet", 1), sink, ck)
    second()
    jobs.dedupe_messages(jobs.file_stream(spark, src, DIALOGS.schema, "*.parquet", 1), sink, ck)
    out = spark.read.schema(DIALOGS.schema).parquet(sink)
    assert out.count() == dialogs.select("message_id").distinct().count()
    assert out.select("message_id").distinct().count() == out.count()
    assert out.subtract(dialogs).count() == 0


def test_hourly_counts_equal_batch_counts(spark):
    root = new_workspace(spark, "t_stream_hourly")
    log = read_staging(spark, data_dir("odd"), GROUP_LOG)
    src, first, second = _deliver_in_two(spark, log, root)
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    for deliver in (first, second):
        deliver()
        jobs.hourly_event_counts(jobs.file_stream(spark, src, GROUP_LOG.schema, "*.parquet", 1), sink, ck)
    got = jobs.current_values(spark, sink, jobs.HOURLY_COUNTS_SCHEMA, ["group_id", "window_start"])
    expected = (
        log.where(F.col("group_id").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("group_id", F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event") == "add").alias("adds"),
            F.count_if(F.col("event") == "leave").alias("leaves"),
        )
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(got.columns)).count() == 0


def test_streamed_staging_accepts_each_line_once(spark):
    root = new_workspace(spark, "t_stream_stage")
    lines = read_landing_lines(spark, data_dir("odd"))
    src, first, second = _deliver_in_two(spark, lines, root)
    accepted, reasons, ck = (os.path.join(root, p) for p in ("acc", "rej", "ck"))
    for deliver in (first, second):
        deliver()
        jobs.stage_event_lines(jobs.file_stream(spark, src, jobs.LANDING_SCHEMA, "*.parquet", 1), accepted, reasons, ck)
    got = jobs.read_batches(spark, accepted, jobs.STAGED_LOG_SCHEMA)
    batch = streams.stream_stage_group_log(spark, data_dir("odd"))
    assert got.count() == batch.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.drop("id").exceptAll(batch.drop("id")).count() == 0


def test_streamed_link_equals_batch_link(spark):
    root = new_workspace(spark, "t_stream_link")
    folder = data_dir("odd")
    store = new_store(spark, "t_hubs")
    build_vault(store, read_all_staging(spark, folder), tables=("h_users", "h_groups"))
    hubs = read_vault(store, ("h_users", "h_groups"))
    src, first, second = _deliver_in_two(spark, read_staging(spark, folder, GROUP_LOG), root)
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    for deliver in (first, second):
        deliver()
        stream = jobs.file_stream(spark, src, GROUP_LOG.schema, "*.parquet", 1)
        jobs.maintain_activity_link(stream, hubs["h_users"], hubs["h_groups"], sink, ck)
    got = jobs.read_batches(spark, sink, jobs.LINK_SCHEMA)
    expected = link_user_group_activity(spark, folder).select(*jobs.LINK_SCHEMA.fieldNames())
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_streams_read_a_table_stored_as_a_folder_of_part_files(spark, tmp_path):
    from vaultspark.plans import streams
    from vaultspark.sources.tables import read_table

    folder = str(tmp_path / "tables")
    for table in ("users", "chat_groups", "dialogs", "group_log", "landing_lines"):
        read_table(spark, data_dir("odd"), table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for job in (streams.stream_group_event_counts_hourly, streams.stream_link_user_group_activity):
        whole, parts = (job(spark, where).drop("load_dt") for where in (data_dir("odd"), folder))
        assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    assert streams.stream_dialogs_dedupe(spark, folder).count() == streams.stream_dialogs_dedupe(spark, data_dir("odd")).count() > 0
