"""Senders' message sessions kept current from a stream, late messages included.

A message counts once per sender, at its earliest time.  Earliest times merge
by their minimum, so each micro-batch only notes those of its own messages,
whatever came before it: it costs the same however long the history, and the
order in which messages arrive makes no difference.

Sessions are chained when they are read.  Time is cut into slots as long as
the gap that ends a session: messages of one slot always share a session, and
messages of slots that don't touch never do.  A sender's sessions therefore
follow from the first and last message of each slot, and a sender has few
slots however many messages they send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.timeutil import micros_to_ntz, ntz_micros
from vaultspark.session import join_path
from vaultspark.streaming.jobs import read_batches, run_until_caught_up, write_batch

SESSION_GAP_SECONDS = 30 * 60

_EARLIEST = T.StructType([T.StructField(name, T.LongType()) for name in ("message_from", "message_id", "first_at")])


def _earliest(messages: DataFrame) -> DataFrame:
    return messages.groupBy("message_from", "message_id").agg(F.min("first_at").alias("first_at"))


def sessionize_senders(stream: DataFrame, root: str) -> None:
    """Brings the messages noted below ``root`` up to date with everything the stream has available.

    ``stream`` has ``message_from``, ``message_id`` and ``message_ts``;
    messages without a sender or time are ignored.  The query's checkpoint
    lies below ``root`` too, so a stopped job goes on where it was.
    """
    sent = stream.where("message_from IS NOT NULL AND message_ts IS NOT NULL").select("message_from", "message_id", ntz_micros("message_ts").alias("first_at"))

    def note(batch: DataFrame, batch_id: int) -> None:
        write_batch(_earliest(batch), join_path(root, "earliest"), batch_id)

    run_until_caught_up(sent.writeStream.option("checkpointLocation", join_path(root, "checkpoint")).foreachBatch(note))


def current_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(message_from, session_start, session_end, messages)``: every sender's sessions as of the last run."""
    gap = gap_seconds * 1_000_000
    slot = (F.col("first_at") - F.pmod("first_at", F.lit(gap))).alias("slot")
    slots = (
        _earliest(read_batches(spark, join_path(root, "earliest"), _EARLIEST))
        .groupBy("message_from", slot)
        .agg(F.min("first_at").alias("first_at"), F.max("first_at").alias("last_at"), F.count(F.lit(1)).alias("messages"))
    )
    in_time = Window.partitionBy("message_from").orderBy("slot")
    pause = F.col("first_at") - F.lag("last_at").over(in_time)
    opened = slots.withColumn("opens", F.coalesce((pause > gap).cast("int"), F.lit(1)))
    chained = opened.withColumn("session", F.sum("opens").over(in_time))
    found = chained.groupBy("message_from", "session").agg(F.min("first_at").alias("start"), F.max("last_at").alias("end"), F.sum("messages").alias("messages"))
    return found.select("message_from", micros_to_ntz("start").alias("session_start"), micros_to_ntz("end").alias("session_end"), "messages")
