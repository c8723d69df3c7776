"""Membership and messaging analytics over the typed staging tables.

Every job is a DataFrame plan over the whole tables.  Aggregations keyed by
a possibly hot value (a big group, a bot sender) are always done in two
levels, (group, user) first and group second, so map-side partial
aggregation absorbs the hot key before any shuffle by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.functions.numeric import half_up_percent_sql, ratio_percent
from vaultspark.functions.timeutil import ntz_micros
from vaultspark.operators.layout import deal_by
from vaultspark.operators.ranking import lower_median, sessions
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, USERS
from vaultspark.sources.tables import read_staging

ADD = "add"
LEAVE = "leave"
SESSION_GAP_SECONDS = 30 * 60
REPLY_WINDOW_SECONDS = 24 * 3600
#: Distinct events that one task keeps in memory on average, at most.
EVENTS_PER_TASK = 3_000_000


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir, GROUP_LOG)


def _dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir, DIALOGS)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir, USERS)


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir, GROUPS)


# ---- membership -----------------------------------------------------------
def dedupe_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated membership events collapsed, with ``n`` input rows per distinct event."""
    log = deal_by(_log(spark, data_dir), EVENTS_PER_TASK, *GROUP_LOG.field_names)
    return log.groupBy(*GROUP_LOG.field_names).agg(F.count(F.lit(1)).alias("n"))


def group_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: added users, those who left strictly after their first add, and the churn percentage."""
    log = _log(spark, data_dir).where(F.col("group_id").isNotNull() & F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    per_pair = log.groupBy("group_id", "user_id").agg(
        F.min(F.when(F.col("event") == ADD, F.col("datetime"))).alias("_first_add"),
        F.max(F.when(F.col("event") == LEAVE, F.col("datetime"))).alias("_last_leave"),
    )
    added = per_pair.where(F.col("_first_add").isNotNull())
    per_group = added.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("added"),
        F.count_if(F.col("_last_leave") > F.col("_first_add")).alias("left_users"),
    )
    return per_group.select("group_id", "added", "left_users", ratio_percent("left_users", "added").alias("churn_pct"))


def current_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members now, replaying add and leave events in time order (a leave wins a tie)."""
    log = _log(spark, data_dir).where(
        F.col("event").isin(ADD, LEAVE) & F.col("group_id").isNotNull() & F.col("user_id").isNotNull() & F.col("datetime").isNotNull()
    )
    latest = F.max(F.struct(F.col("datetime"), (F.col("event") == LEAVE).alias("is_leave")))
    per_pair = log.groupBy("group_id", "user_id").agg(latest.alias("_latest"), F.max((F.col("event") == ADD).cast("int")).alias("_added"))
    return per_pair.groupBy("group_id").agg(
        F.count_if(~F.col("_latest.is_leave")).alias("members"),
        F.count_if(F.col("_added") == 1).alias("ever_added"),
    )


def group_daily_net_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and day: adds, leaves, net change, and the running net change up to that day."""
    log = _log(spark, data_dir).where(F.col("event").isin(ADD, LEAVE) & F.col("group_id").isNotNull() & F.col("datetime").isNotNull())
    distinct_rows = log.distinct()
    per_day = distinct_rows.groupBy("group_id", F.to_date("datetime").alias("day")).agg(
        F.count_if(F.col("event") == ADD).alias("adds"), F.count_if(F.col("event") == LEAVE).alias("leaves")
    )
    running = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    with_net = per_day.withColumn("net", F.col("adds") - F.col("leaves"))
    return with_net.select("group_id", "day", "adds", "leaves", "net", F.sum("net").over(running).alias("running_net"))


def inviter_leaderboard(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users who brought the most distinct people into groups by invitation."""
    log = _log(spark, data_dir).where((F.col("event") == ADD) & F.col("user_id_from").isNotNull() & F.col("user_id").isNotNull())
    invites = log.select(F.col("user_id_from").alias("inviter_id"), "group_id", "user_id").distinct()
    per_user = invites.groupBy("inviter_id", "user_id").agg(F.count(F.lit(1)).alias("_pairs"))
    per_inviter = per_user.groupBy("inviter_id").agg(
        F.count(F.lit(1)).alias("invited_users"), F.sum("_pairs").cast("bigint").alias("invitations")
    )
    top = per_inviter.orderBy(F.desc("invited_users"), F.asc("inviter_id")).limit(k)
    order = Window.orderBy(F.desc("invited_users"), F.asc("inviter_id"))
    return top.select("inviter_id", "invited_users", "invitations", F.row_number().over(order).cast("int").alias("rank"))


# ---- conversion variants --------------------------------------------------
def _known_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (group, user) pairs of known users with an exact add event in a known group."""
    users = _users(spark, data_dir).select(F.col("id").alias("user_id")).distinct()
    groups = _groups(spark, data_dir).select(F.col("id").alias("group_id")).distinct()
    adds = _log(spark, data_dir).where(F.col("event") == ADD).select("group_id", "user_id").distinct()
    return adds.join(users.hint("shuffle_hash"), "user_id", "left_semi").join(groups, "group_id", "left_semi")


def group_true_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users added to a group who posted in that same group, at any time."""
    added = _known_added(spark, data_dir)
    posters = (
        _dialogs(spark, data_dir)
        .where(F.col("message_group").isNotNull() & F.col("message_from").isNotNull())
        .select(F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"))
        .distinct()
        .withColumn("_posted", F.lit(True))
    )
    flagged = added.join(posters, ["group_id", "user_id"], "left")
    per_group = flagged.groupBy("group_id").agg(F.count(F.lit(1)).alias("added"), F.count_if(F.col("_posted")).alias("posted"))
    return per_group.select("group_id", "added", "posted", ratio_percent("posted", "added").alias("share_pct"))


def conversion_by_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion measure summed over private, public and unknown-privacy groups."""
    users = _users(spark, data_dir).select(F.col("id").alias("user_id")).distinct()
    groups = _groups(spark, data_dir)
    privacy = groups.groupBy(F.col("id").alias("group_id")).agg(
        F.count_if(F.col("is_private")).alias("_t"), F.count_if(~F.col("is_private")).alias("_f")
    )
    klass = (
        F.when((F.col("_t") > 0) & (F.col("_f") == 0), F.lit("private"))
        .when((F.col("_f") > 0) & (F.col("_t") == 0), F.lit("public"))
        .otherwise(F.lit("unknown"))
    )
    classes = privacy.select("group_id", klass.alias("privacy"))
    added = _known_added(spark, data_dir).groupBy("group_id").agg(F.count(F.lit(1)).alias("added"))
    senders = _dialogs(spark, data_dir).select(F.col("message_from").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    active = _log(spark, data_dir).select("group_id", "user_id").where(F.col("group_id").isNotNull()).distinct()
    writers = (
        active.join(users.join(senders, "user_id", "left_semi").hint("shuffle_hash"), "user_id", "left_semi")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("writers"))
    )
    per_group = added.join(classes, "group_id").join(writers, "group_id", "left")
    per_class = per_group.groupBy("privacy").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("added").cast("bigint").alias("added"),
        F.coalesce(F.sum("writers"), F.lit(0)).cast("bigint").alias("writers"),
    )
    return per_class.select("privacy", "groups", "added", "writers", ratio_percent("writers", "added").alias("conversion_pct"))


def time_to_first_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: added users, those who posted there after their first add, and the median delay in hours."""
    adds = (
        _log(spark, data_dir)
        .where((F.col("event") == ADD) & F.col("group_id").isNotNull() & F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("group_id", "user_id")
        .agg(F.min("datetime").alias("_first_add"))
    )
    posts = (
        _dialogs(spark, data_dir)
        .where(F.col("message_group").isNotNull() & F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
        .select(F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"), "message_ts")
    )
    first_post = (
        posts.join(adds, ["group_id", "user_id"])
        .where(F.col("message_ts") >= F.col("_first_add"))
        .groupBy("group_id", "user_id")
        .agg(F.min("message_ts").alias("_first_post"), F.first("_first_add").alias("_first_add"))
    )
    delays = first_post.select(
        "group_id", ((ntz_micros("_first_post") - ntz_micros("_first_add")) / F.lit(3_600_000_000.0)).alias("_hours")
    )
    medians = lower_median(delays, ["group_id"], "_hours").select("group_id", F.col("_hours").alias("median_hours"), F.col("_n").alias("posted_users"))
    added = adds.groupBy("group_id").agg(F.count(F.lit(1)).alias("added_users"))
    return added.join(medians, "group_id", "left").select(
        "group_id", "added_users", F.coalesce(F.col("posted_users"), F.lit(0)).cast("bigint").alias("posted_users"), "median_hours"
    )


# ---- messages -------------------------------------------------------------
def _first_send(dialogs: DataFrame) -> DataFrame:
    """One row per (sender, message id) at its earliest time."""
    return (
        dialogs.where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
        .groupBy("message_from", "message_id")
        .agg(F.min("message_ts").alias("message_ts"))
    )


def user_message_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each sender's messages split into sessions at gaps longer than ``gap_seconds``."""
    firsts = _first_send(_dialogs(spark, data_dir))
    found = sessions(firsts, "message_from", "message_ts", "message_id", gap_seconds)
    return found.select("message_from", "session_start", "session_end", F.col("items").alias("messages"))


def weekly_rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: distinct senders that day and over the seven days ending that day."""
    active = (
        _dialogs(spark, data_dir)
        .where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
        .select("message_from", F.to_date("message_ts").alias("day"))
        .distinct()
    )
    span = active.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    daily = active.groupBy("day").agg(F.count(F.lit(1)).alias("daily_senders"))
    covered = active.select("message_from", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"))
    weekly = covered.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("weekly_senders"))
    return calendar.join(daily, "day", "left").join(weekly, "day", "left").select(
        "day",
        F.coalesce(F.col("daily_senders"), F.lit(0)).cast("bigint").alias("daily_senders"),
        F.coalesce(F.col("weekly_senders"), F.lit(0)).cast("bigint").alias("weekly_senders"),
    )


def dm_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender of direct messages: messages sent, those replied within a day, and the median reply delay.

    The reply to a message from A to B is the earliest direct message from B
    to A strictly after it.  Conversations are split by day, and each day
    also sees the next day's messages, so a hot conversation is spread over
    many tasks and every reply within 24 hours is still found.
    """
    dms = (
        _dialogs(spark, data_dir)
        .where(
            F.col("message_group").isNull()
            & F.col("message_from").isNotNull()
            & F.col("message_to").isNotNull()
            & F.col("message_ts").isNotNull()
            & (F.col("message_from") != F.col("message_to"))
        )
        .groupBy("message_id")
        .agg(F.min(F.struct("message_ts", "message_from", "message_to")).alias("_m"))
        .select("message_id", "_m.message_ts", "_m.message_from", "_m.message_to")
    )
    lo = F.least("message_from", "message_to")
    hi = F.greatest("message_from", "message_to")
    base = dms.select("message_id", "message_from", ntz_micros("message_ts").alias("_t"), lo.alias("_lo"), hi.alias("_hi"), F.to_date("message_ts").alias("_day"))
    own = base.withColumn("_bucket", F.col("_day")).withColumn("_copy", F.lit(False))
    ahead = base.withColumn("_bucket", F.date_sub("_day", 1)).withColumn("_copy", F.lit(True))
    rows = own.unionByName(ahead)
    later = Window.partitionBy("_lo", "_hi", "_bucket").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    next_from_lo = F.min(F.when(F.col("message_from") == F.col("_lo"), F.col("_t"))).over(later)
    next_from_hi = F.min(F.when(F.col("message_from") == F.col("_hi"), F.col("_t"))).over(later)
    replies = rows.select(
        "message_id",
        "message_from",
        "_copy",
        F.when(F.col("message_from") == F.col("_lo"), next_from_hi).otherwise(next_from_lo).alias("_reply"),
        "_t",
    ).where(~F.col("_copy"))
    delay_s = F.floor((F.col("_reply") - F.col("_t")) / F.lit(1_000_000))
    answered = F.col("_reply").isNotNull() & ((F.col("_reply") - F.col("_t")) <= REPLY_WINDOW_SECONDS * 1_000_000)
    scored = replies.select("message_from", F.when(answered, delay_s).alias("_delay"))
    counts = scored.groupBy("message_from").agg(F.count(F.lit(1)).alias("sent"), F.count("_delay").alias("replied"))
    medians = lower_median(scored, ["message_from"], "_delay").select("message_from", F.col("_delay").cast("bigint").alias("median_reply_seconds"))
    return counts.join(medians, "message_from", "left").select("message_from", "sent", "replied", "median_reply_seconds")


def message_length_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group (direct messages as one row with NULL group): count, mean and max length, empty messages."""
    rows = _dialogs(spark, data_dir).where(F.col("message").isNotNull()).distinct()
    length = F.length("message")
    return rows.groupBy(F.col("message_group").alias("group_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(length).cast("double").alias("avg_chars"),
        F.max(length).cast("int").alias("max_chars"),
        F.count_if(length == 0).alias("empty_messages"),
    )


def group_monthly_activity_rank(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Each month's most active groups by distinct messages posted; equal counts share a rank."""
    posted = (
        _dialogs(spark, data_dir)
        .where(F.col("message_group").isNotNull() & F.col("message_ts").isNotNull())
        .select(F.trunc("message_ts", "month").alias("month"), F.col("message_group").alias("group_id"), "message_id")
        .distinct()
    )
    counts = posted.groupBy("month", "group_id").agg(F.count(F.lit(1)).alias("messages"))
    ranked = counts.withColumn("rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("messages"))).cast("int"))
    return ranked.where(F.col("rank") <= top)


def admin_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per administrator: groups run, those they posted in, and distinct messages they sent into them."""
    admins = (
        _groups(spark, data_dir)
        .where(F.col("admin_id").isNotNull())
        .select(F.col("admin_id"), F.col("id").alias("group_id"))
        .distinct()
    )
    own_posts = (
        _dialogs(spark, data_dir)
        .where(F.col("message_from").isNotNull() & F.col("message_group").isNotNull())
        .select(F.col("message_from").alias("admin_id"), F.col("message_group").alias("group_id"), "message_id")
        .distinct()
        .join(admins, ["admin_id", "group_id"], "left_semi")
    )
    groups_posted = own_posts.select("admin_id", "group_id").distinct().groupBy("admin_id").agg(F.count(F.lit(1)).alias("groups_posted"))
    messages = own_posts.select("admin_id", "message_id").distinct().groupBy("admin_id").agg(
        F.count(F.lit(1)).alias("messages_in_own_groups")
    )
    per_admin = admins.groupBy("admin_id").agg(F.count(F.lit(1)).alias("groups_admined"))
    return per_admin.join(groups_posted, "admin_id", "left").join(messages, "admin_id", "left").select(
        "admin_id",
        "groups_admined",
        F.coalesce(F.col("groups_posted"), F.lit(0)).cast("bigint").alias("groups_posted"),
        F.coalesce(F.col("messages_in_own_groups"), F.lit(0)).cast("bigint").alias("messages_in_own_groups"),
    )


# ---- comparison queries (DuckDB over the typed tables) --------------------
def _pct(num: str, den: str) -> str:
    return half_up_percent_sql(num, den)


DEDUPE_GROUP_LOG_SQL = "SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS n FROM group_log GROUP BY ALL"

GROUP_CHURN_SQL = f"""
WITH p AS (
  SELECT group_id, user_id, min(datetime) FILTER (WHERE event = 'add') AS fa, max(datetime) FILTER (WHERE event = 'leave') AS ll
  FROM group_log WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
), g AS (
  SELECT group_id, count(*) AS added, count(*) FILTER (WHERE ll > fa) AS left_users FROM p WHERE fa IS NOT NULL GROUP BY group_id
)
SELECT group_id, added, left_users, {_pct('left_users', 'added')} AS churn_pct FROM g
"""

CURRENT_GROUP_MEMBERS_SQL = """
WITH e AS (
  SELECT * FROM group_log
  WHERE event IN ('add', 'leave') AND group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL
), p AS (
  SELECT group_id, user_id, max(datetime) AS t, bool_or(event = 'add') AS ever FROM e GROUP BY ALL
), s AS (
  SELECT p.group_id, p.user_id, p.ever, bool_or(e.event = 'leave') AS leave_last
  FROM p JOIN e ON e.group_id = p.group_id AND e.user_id = p.user_id AND e.datetime = p.t GROUP BY ALL
)
SELECT group_id, count(*) FILTER (WHERE NOT leave_last) AS members, count(*) FILTER (WHERE ever) AS ever_added
FROM s GROUP BY group_id
"""

GROUP_DAILY_NET_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM group_log WHERE event IN ('add', 'leave') AND group_id IS NOT NULL AND datetime IS NOT NULL),
c AS (
  SELECT group_id, CAST(datetime AS DATE) AS day, count(*) FILTER (WHERE event = 'add') AS adds,
         count(*) FILTER (WHERE event = 'leave') AS leaves
  FROM d GROUP BY ALL
)
SELECT group_id, day, adds, leaves, adds - leaves AS net,
       CAST(sum(adds - leaves) OVER (PARTITION BY group_id ORDER BY day) AS BIGINT) AS running_net
FROM c
"""

INVITER_LEADERBOARD_SQL = """
WITH inv AS (
  SELECT DISTINCT user_id_from, group_id, user_id FROM group_log
  WHERE event = 'add' AND user_id_from IS NOT NULL AND user_id IS NOT NULL
), a AS (
  SELECT user_id_from AS inviter_id, count(DISTINCT user_id) AS invited_users, count(*) AS invitations FROM inv GROUP BY 1
)
SELECT inviter_id, invited_users, invitations,
       CAST(row_number() OVER (ORDER BY invited_users DESC, inviter_id) AS INTEGER) AS rank
FROM a ORDER BY invited_users DESC, inviter_id LIMIT 100
"""

_KNOWN_ADDED = """
added AS (
  SELECT DISTINCT group_id, user_id FROM group_log
  WHERE event = 'add' AND user_id IN (SELECT id FROM users) AND group_id IN (SELECT id FROM chat_groups)
)"""

GROUP_TRUE_CONVERSION_SQL = f"""
WITH {_KNOWN_ADDED},
posters AS (
  SELECT DISTINCT message_group AS group_id, message_from AS user_id FROM dialogs
  WHERE message_group IS NOT NULL AND message_from IS NOT NULL
), c AS (
  SELECT a.group_id, count(*) AS added, count(p.user_id) AS posted
  FROM added a LEFT JOIN posters p ON a.group_id = p.group_id AND a.user_id = p.user_id GROUP BY 1
)
SELECT group_id, added, posted, {_pct('posted', 'added')} AS share_pct FROM c
"""

CONVERSION_BY_PRIVACY_SQL = f"""
WITH {_KNOWN_ADDED},
cls AS (
  SELECT id AS group_id,
         CASE WHEN count(*) FILTER (WHERE is_private) > 0 AND count(*) FILTER (WHERE NOT is_private) = 0 THEN 'private'
              WHEN count(*) FILTER (WHERE NOT is_private) > 0 AND count(*) FILTER (WHERE is_private) = 0 THEN 'public'
              ELSE 'unknown' END AS privacy
  FROM chat_groups GROUP BY id
), added_n AS (SELECT group_id, count(*) AS added FROM added GROUP BY 1),
writers AS (
  SELECT group_id, count(DISTINCT user_id) AS writers FROM group_log
  WHERE user_id IN (SELECT id FROM users) AND user_id IN (SELECT message_from FROM dialogs WHERE message_from IS NOT NULL)
  GROUP BY 1
), g AS (
  SELECT c.privacy, a.added, coalesce(w.writers, 0) AS writers
  FROM added_n a JOIN cls c USING (group_id) LEFT JOIN writers w USING (group_id)
)
SELECT privacy, count(*) AS groups, CAST(sum(added) AS BIGINT) AS added, CAST(sum(writers) AS BIGINT) AS writers,
       {_pct('sum(writers)', 'sum(added)')} AS conversion_pct
FROM g GROUP BY privacy
"""

TIME_TO_FIRST_POST_SQL = """
WITH a AS (
  SELECT group_id, user_id, min(datetime) AS fa FROM group_log
  WHERE event = 'add' AND group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
), p AS (
  SELECT a.group_id, a.user_id, a.fa, min(d.message_ts) AS fp
  FROM a JOIN dialogs d ON d.message_group = a.group_id AND d.message_from = a.user_id AND d.message_ts >= a.fa
  GROUP BY ALL
), h AS (
  SELECT group_id, (epoch_us(fp) - epoch_us(fa)) / 3600000000.0 AS hours,
         row_number() OVER (PARTITION BY group_id ORDER BY (epoch_us(fp) - epoch_us(fa))) AS rn,
         count(*) OVER (PARTITION BY group_id) AS n
  FROM p
), m AS (SELECT group_id, any_value(n) AS n, any_value(hours) FILTER (WHERE rn = ceil(n / 2.0)) AS med FROM h GROUP BY 1)
SELECT a.group_id, count(*) AS added_users, coalesce(any_value(m.n), 0) AS posted_users, any_value(m.med) AS median_hours
FROM a LEFT JOIN m USING (group_id) GROUP BY a.group_id
"""

USER_MESSAGE_SESSIONS_SQL = """
WITH f AS (
  SELECT message_from, message_id, min(message_ts) AS ts FROM dialogs
  WHERE message_from IS NOT NULL AND message_ts IS NOT NULL GROUP BY ALL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM f WINDOW w AS (PARTITION BY message_from ORDER BY ts, message_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY message_from ORDER BY ts, message_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT message_from, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages FROM s GROUP BY message_from, sid
"""

WEEKLY_ROLLING_ACTIVE_SENDERS_SQL = """
WITH a AS (
  SELECT DISTINCT message_from, CAST(message_ts AS DATE) AS day FROM dialogs
  WHERE message_from IS NOT NULL AND message_ts IS NOT NULL
), cal AS (
  SELECT CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM a
)
SELECT cal.day,
       (SELECT count(*) FROM a WHERE a.day = cal.day) AS daily_senders,
       (SELECT count(DISTINCT message_from) FROM a WHERE a.day BETWEEN cal.day - 6 AND cal.day) AS weekly_senders
FROM cal
"""

DM_REPLY_LATENCY_SQL = """
WITH r AS (
  SELECT message_id, message_ts, message_from, message_to,
         row_number() OVER (PARTITION BY message_id ORDER BY message_ts, message_from, message_to) AS rn
  FROM dialogs
  WHERE message_group IS NULL AND message_from IS NOT NULL AND message_to IS NOT NULL AND message_ts IS NOT NULL
    AND message_from <> message_to
), m AS (SELECT message_id, message_ts AS t, message_from, message_to FROM r WHERE rn = 1),
x AS (
  SELECT m.message_id, m.message_from, m.t,
         (SELECT min(o.t) FROM m o WHERE o.message_from = m.message_to AND o.message_to = m.message_from AND o.t > m.t) AS reply
  FROM m
), d AS (
  SELECT message_from,
         CASE WHEN reply IS NOT NULL AND epoch_us(reply) - epoch_us(t) <= 86400000000
              THEN (epoch_us(reply) - epoch_us(t)) // 1000000 END AS delay
  FROM x
), ranked AS (
  SELECT message_from, delay, row_number() OVER (PARTITION BY message_from ORDER BY delay) AS rn,
         count(delay) OVER (PARTITION BY message_from) AS n
  FROM d WHERE delay IS NOT NULL
)
SELECT d.message_from, count(*) AS sent, count(d.delay) AS replied,
       (SELECT CAST(any_value(delay) AS BIGINT) FROM ranked k WHERE k.message_from = d.message_from AND k.rn = ceil(k.n / 2.0))
         AS median_reply_seconds
FROM d GROUP BY d.message_from
"""

MESSAGE_LENGTH_STATS_BY_GROUP_SQL = """
SELECT message_group AS group_id, count(*) AS messages, avg(length(message))::DOUBLE AS avg_chars,
       max(length(message))::INTEGER AS max_chars, count(*) FILTER (WHERE length(message) = 0) AS empty_messages
FROM (SELECT DISTINCT * FROM dialogs WHERE message IS NOT NULL) GROUP BY message_group
"""

GROUP_MONTHLY_ACTIVITY_RANK_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', message_ts) AS DATE) AS month, message_group AS group_id, count(DISTINCT message_id) AS messages
  FROM dialogs WHERE message_group IS NOT NULL AND message_ts IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY messages DESC) AS INTEGER) AS rank FROM p)
SELECT month, group_id, messages, rank FROM r WHERE rank <= 3
"""

ADMIN_ACTIVITY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT admin_id, id AS group_id FROM chat_groups WHERE admin_id IS NOT NULL),
p AS (
  SELECT DISTINCT d.message_from AS admin_id, d.message_group AS group_id, d.message_id
  FROM dialogs d JOIN a ON d.message_from = a.admin_id AND d.message_group = a.group_id
)
SELECT a.admin_id, a.n AS groups_admined, coalesce(g.n, 0) AS groups_posted, coalesce(m.n, 0) AS messages_in_own_groups
FROM (SELECT admin_id, count(*) AS n FROM a GROUP BY 1) a
LEFT JOIN (SELECT admin_id, count(DISTINCT group_id) AS n FROM p GROUP BY 1) g USING (admin_id)
LEFT JOIN (SELECT admin_id, count(DISTINCT message_id) AS n FROM p GROUP BY 1) m USING (admin_id)
"""
