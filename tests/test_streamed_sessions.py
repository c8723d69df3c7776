"""Streamed sessions against plain replays and the batch sessionization, in several deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from table_helpers import data_dir
from vaultspark.operators.ranking import sessions as batch_sessions
from vaultspark.plans import streams
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import accepted_rows, classify_lines, lines_of_kind
from vaultspark.sources.schemas import DIALOGS
from vaultspark.sources.tables import read_staging, read_table
from vaultspark.streaming.jobs import file_stream
from vaultspark.streaming.sessions import current_sessions, sessionize_senders

GAP = dt.timedelta(minutes=30)


def _replayed(messages):
    """Sessions by the plain rule: one pass over each sender's messages in time order."""
    earliest = {}
    for sender, message, at in messages:
        if sender is not None and at is not None:
            earliest[sender, message] = min(at, earliest.get((sender, message), at))
    found, last = [], None
    for sender, at in sorted((s, t) for (s, _), t in earliest.items()):
        if last is None or last[0] != sender or at - last[2] > GAP:
            last = [sender, at, at, 0]
            found.append(last)
        last[2], last[3] = at, last[3] + 1
    return sorted(map(tuple, found))


def test_late_and_repeated_messages_at_the_very_gap(spark):
    """Times lie at multiples of the gap, give or take a microsecond, before 1970 too; ids repeat at other times."""
    rng = random.Random(7)
    start = dt.datetime(1969, 12, 31, 22)
    at = lambda: start + GAP * rng.randrange(12) + dt.timedelta(microseconds=rng.randrange(-1, 2))
    messages = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(60)]), rng.choice([None, *(at() for _ in range(9))])) for _ in range(160)]
    root = new_workspace(spark, "t_sessions")
    arriving = os.path.join(root, "incoming")
    for part in range(4):
        rows = spark.createDataFrame(messages[part * 40 : part * 40 + 40], "message_from bigint, message_id bigint, message_ts timestamp_ntz")
        rows.repartition(2).write.mode("append").parquet(arriving)
        sessionize_senders(file_stream(spark, arriving, rows.schema, files_per_trigger=1), os.path.join(root, "state"))
        got = sorted(map(tuple, current_sessions(spark, os.path.join(root, "state")).collect()))
        assert got == _replayed(messages[: part * 40 + 40])


def test_stored_and_delivered_messages_equal_the_batch_rule(spark):
    folder = data_dir("odd")
    columns = ["message_from", "message_id", "message_ts"]
    every = read_staging(spark, folder, DIALOGS).select(columns)
    for name in ("landing_lines", "redelivery_lines"):
        lines = lines_of_kind(read_table(spark, folder, name), DIALOGS)
        every = every.unionByName(accepted_rows(classify_lines(lines, DIALOGS), DIALOGS).select(columns))
    firsts = every.where("message_from IS NOT NULL AND message_ts IS NOT NULL").groupBy("message_from", "message_id").agg(F.min("message_ts").alias("message_ts"))
    expected = batch_sessions(firsts, "message_from", "message_ts", "message_id", 1800)
    got = streams.stream_user_sessions_exact_gap(spark, folder)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_sessions_of_another_gap_from_the_same_messages(spark):
    """Nothing is stored per slot of time, so any gap can be read, and a sender's quiet years cost nothing."""
    start = dt.datetime(2001, 1, 1)
    messages = [(1, i, start + dt.timedelta(minutes=m)) for i, m in enumerate((0, 1, 3, 20, 45, 5_000_000))]
    root = new_workspace(spark, "t_gaps")
    rows = spark.createDataFrame(messages, "message_from bigint, message_id bigint, message_ts timestamp_ntz")
    rows.write.parquet(os.path.join(root, "incoming"))
    sessionize_senders(file_stream(spark, os.path.join(root, "incoming"), rows.schema), os.path.join(root, "state"))
    for gap_seconds, sizes in ((60, [2, 1, 1, 1, 1]), (120, [3, 1, 1, 1]), (1800, [5, 1])):
        found = current_sessions(spark, os.path.join(root, "state"), gap_seconds).orderBy("session_start")
        assert [r.messages for r in found.collect()] == sizes
