"""User and group profiles: current attributes, changes, cohorts, words and wide exports.

"Latest line" rules pick, per id, the delivered line with the greatest
registration time (NULL lowest) and break ties by the attributes named in
each job.  They are computed as a ``max`` over a struct of sort keys, an
aggregate with map-side partial aggregation, not a sort of each id's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.functions.keys import hash_key, hash_key_sql
from vaultspark.functions.text import WORD_PATTERN, nfc_lower, trimmed_lower, words
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, USERS
from vaultspark.sources.tables import read_staging

ADD = "add"

#: Age bands, lower and upper age included; other ages and NULL are 'unknown'.
AGE_BANDS = (
    ("under 18", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-120", 65, 120),
)


def _key(c: str) -> list[Column]:
    """Sort keys that put NULL below every value of ``c``."""
    return [F.col(c).isNotNull().alias(f"_{c}_set"), F.col(c).alias(c)]


def latest_line(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """Per ``key``, the values of ``keep`` on the line greatest by ``order`` (NULLs lowest, in order)."""
    sort_struct = F.struct(*[k for c in order for k in _key(c)], *[F.col(c).alias(f"_keep_{c}") for c in keep])
    best = df.groupBy(key).agg(F.max(sort_struct).alias("_best"))
    return best.select(key, *[F.col(f"_best._keep_{c}").alias(c) for c in keep])


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for name, lo, hi in AGE_BANDS:
        expr = expr.when(age.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("unknown"))


def country_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per normalized country and age band, each id counted once by its latest line."""
    users = read_staging(spark, data_dir, USERS).withColumn("country_norm", trimmed_lower(F.col("country")))
    current = latest_line(users, "id", ["registration_dt", "country_norm", "age"], ["country_norm", "age"])
    return current.groupBy(F.col("country_norm").alias("country"), age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("users")
    )


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose delivered profile differs between lines, and which attributes changed."""
    users = read_staging(spark, data_dir, USERS)
    versions = users.select("id", "chat_name", "country", "age").distinct()
    changed = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct(F.struct("chat_name")) > 1).alias("name_changed"),
        (F.count_distinct(F.struct("country")) > 1).alias("country_changed"),
        (F.count_distinct(F.struct("age")) > 1).alias("age_changed"),
    )
    return changed.where(F.col("versions") >= 2)


def message_sender_country_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its sender's country as delivered at or before the message time.

    An as-of join: each message meets only its sender's few profile lines
    (a small fan-out per message, never all pairs of a group), and the
    applicable line is picked per message id by an aggregate.
    """
    dialogs = read_staging(spark, data_dir, DIALOGS).where(F.col("message_ts").isNotNull())
    earliest = F.min(F.struct("message_ts", F.col("message_from").isNull().alias("_unsent"), "message_from"))
    first = dialogs.groupBy("message_id").agg(earliest.alias("_m")).where(~F.col("_m._unsent"))
    messages = first.select("message_id", "_m.message_from", "_m.message_ts")
    profiles = (
        read_staging(spark, data_dir, USERS)
        .where(F.col("registration_dt").isNotNull())
        .select(F.col("id").alias("message_from"), "registration_dt", "country")
        .distinct()
    )
    in_time = (F.col("m.message_from") == F.col("p.message_from")) & (F.col("registration_dt") <= F.col("message_ts"))
    candidates = messages.alias("m").join(profiles.alias("p"), in_time, "left").select("m.*", "registration_dt", "country")
    pick = F.max(F.struct(F.col("registration_dt").isNotNull(), F.col("registration_dt"), F.col("country").isNotNull(), F.col("country")))
    best = candidates.groupBy("message_id", "message_from", "message_ts").agg(pick.alias("_p"))
    return best.select("message_id", "message_from", "message_ts", F.col("_p.country").alias("country"))


def top_words_per_group(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Each group's most frequent words (NFC, lower-cased), ties by word in code-point order."""
    rows = read_staging(spark, data_dir, DIALOGS).where(F.col("message_group").isNotNull() & F.col("message").isNotNull()).distinct()
    tokens = rows.select(F.col("message_group").alias("group_id"), F.explode(words(nfc_lower(F.col("message")))).alias("word"))
    counts = tokens.groupBy("group_id", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy(F.desc("n"), F.asc("word")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of registration cohorts: users sending messages, by months since the cohort month."""
    users = read_staging(spark, data_dir, USERS)
    registered = users.groupBy(F.col("id").alias("user_id")).agg(F.min("registration_dt").alias("_reg")).where(F.col("_reg").isNotNull())
    cohorts = registered.select("user_id", F.trunc("_reg", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        read_staging(spark, data_dir, DIALOGS)
        .where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
        .select(F.col("message_from").alias("user_id"), F.trunc("message_ts", "month").alias("_month"))
        .distinct()
    )
    months = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    per_cell = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return per_cell.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("share")
    )


def user_dimension_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per user: keys, first registration, latest profile and activity counts."""
    users = read_staging(spark, data_dir, USERS)
    first = users.groupBy(F.col("id").alias("user_id")).agg(F.min("registration_dt").alias("registration_dt"))
    latest = latest_line(users, "id", ["registration_dt", "chat_name", "country", "age"], ["chat_name", "country", "age"])
    latest = latest.withColumnRenamed("id", "user_id")
    sent = (
        read_staging(spark, data_dir, DIALOGS)
        .where(F.col("message_from").isNotNull())
        .select(F.col("message_from").alias("user_id"), "message_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("messages_sent"))
    )
    group_ids = read_staging(spark, data_dir, GROUPS).select(F.col("id").alias("group_id")).distinct()
    joined = (
        read_staging(spark, data_dir, GROUP_LOG)
        .where((F.col("event") == ADD) & F.col("user_id").isNotNull())
        .select("user_id", "group_id")
        .distinct()
        .join(group_ids, "group_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("groups_joined"))
    )
    admined = (
        read_staging(spark, data_dir, GROUPS)
        .where(F.col("admin_id").isNotNull())
        .select(F.col("admin_id").alias("user_id"), "id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("groups_admined"))
    )
    out = first.join(latest, "user_id").join(sent, "user_id", "left").join(joined, "user_id", "left").join(admined, "user_id", "left")
    return out.select(
        "user_id",
        hash_key("user_id").alias("hk_user_id"),
        "registration_dt",
        "chat_name",
        "country",
        "age",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages_sent", "groups_joined", "groups_admined")],
    )


def group_dimension_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per group: keys, registration, name, privacy, admins, members and messages."""
    groups = read_staging(spark, data_dir, GROUPS)
    user_ids = read_staging(spark, data_dir, USERS).select(F.col("id").alias("user_id")).distinct()
    base = groups.groupBy(F.col("id").alias("group_id")).agg(
        F.min("registration_dt").alias("registration_dt"),
        F.max("group_name").alias("group_name"),
        F.max("is_private").alias("is_private"),
    )
    admins = (
        groups.where(F.col("admin_id").isNotNull())
        .select(F.col("id").alias("group_id"), F.col("admin_id").alias("user_id"))
        .distinct()
        .join(user_ids, "user_id", "left_semi")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("admins"))
    )
    members = (
        read_staging(spark, data_dir, GROUP_LOG)
        .where(F.col("event") == ADD)
        .select("group_id", "user_id")
        .distinct()
        .join(user_ids.hint("shuffle_hash"), "user_id", "left_semi")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    messages = (
        read_staging(spark, data_dir, DIALOGS)
        .where(F.col("message_group").isNotNull())
        .select(F.col("message_group").alias("group_id"), "message_id")
        .distinct()
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    out = base.join(admins, "group_id", "left").join(members, "group_id", "left").join(messages, "group_id", "left")
    return out.select(
        "group_id",
        hash_key("group_id").alias("hk_group_id"),
        "registration_dt",
        "group_name",
        "is_private",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("admins", "members", "messages")],
    )


# ---- comparison queries (DuckDB over the typed tables) --------------------
_BANDS = " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi in AGE_BANDS)

COUNTRY_AGE_PROFILE_SQL = f"""
WITH u AS (
  SELECT id, registration_dt, age,
         CASE WHEN regexp_replace(country, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
              ELSE lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) END AS c
  FROM users
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY registration_dt DESC NULLS LAST, c DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM u
)
SELECT c AS country, CASE WHEN age IS NULL THEN 'unknown' {_BANDS} ELSE 'unknown' END AS age_band, count(*) AS users
FROM r WHERE rn = 1 GROUP BY ALL
"""

USER_PROFILE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT id, chat_name, country, age FROM users)
SELECT id, count(*) AS versions,
       count(DISTINCT coalesce(chat_name, chr(0) || 'null')) > 1 AS name_changed,
       count(DISTINCT coalesce(country, chr(0) || 'null')) > 1 AS country_changed,
       count(DISTINCT coalesce(CAST(age AS VARCHAR), 'null')) > 1 AS age_changed
FROM v GROUP BY id HAVING count(*) >= 2
"""

MESSAGE_SENDER_COUNTRY_ASOF_SQL = """
WITH r AS (
  SELECT message_id, message_ts, message_from,
         row_number() OVER (PARTITION BY message_id ORDER BY message_ts, message_from NULLS LAST) AS rn
  FROM dialogs WHERE message_ts IS NOT NULL
), m AS (SELECT message_id, message_from, message_ts FROM r WHERE rn = 1 AND message_from IS NOT NULL),
c AS (
  SELECT m.message_id, u.country,
         row_number() OVER (PARTITION BY m.message_id ORDER BY u.registration_dt DESC, u.country DESC NULLS LAST) AS rn
  FROM m JOIN users u ON u.id = m.message_from AND u.registration_dt IS NOT NULL AND u.registration_dt <= m.message_ts
)
SELECT m.message_id, m.message_from, m.message_ts, c.country FROM m LEFT JOIN c ON c.message_id = m.message_id AND c.rn = 1
"""

TOP_WORDS_PER_GROUP_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dialogs WHERE message_group IS NOT NULL AND message IS NOT NULL),
w AS (SELECT message_group AS group_id, unnest(regexp_extract_all(lower(nfc_normalize(message)), '{WORD_PATTERN}')) AS word FROM d),
n AS (SELECT group_id, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY group_id ORDER BY n DESC, word) AS INTEGER) AS rank FROM n)
SELECT group_id, word, n, rank FROM r WHERE rank <= 5
"""

USER_COHORT_RETENTION_SQL = """
WITH reg AS (SELECT id AS user_id, min(registration_dt) AS r FROM users GROUP BY id HAVING min(registration_dt) IS NOT NULL),
c AS (SELECT user_id, CAST(date_trunc('month', r) AS DATE) AS cohort_month FROM reg),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT DISTINCT message_from AS user_id, CAST(date_trunc('month', message_ts) AS DATE) AS m FROM dialogs
  WHERE message_from IS NOT NULL AND message_ts IS NOT NULL
), x AS (
  SELECT c.cohort_month,
         CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS active_users
  FROM a JOIN c USING (user_id) GROUP BY ALL
)
SELECT x.cohort_month, x.months_since, s.cohort_size, x.active_users, x.active_users / s.cohort_size AS share
FROM x JOIN s USING (cohort_month)
"""

USER_DIMENSION_EXPORT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY registration_dt DESC NULLS LAST, chat_name DESC NULLS LAST,
                                   country DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM users
), f AS (SELECT id, min(registration_dt) AS registration_dt FROM users GROUP BY id)
SELECT f.id AS user_id, {hash_key_sql('f.id')} AS hk_user_id, f.registration_dt, r.chat_name, r.country, r.age,
       (SELECT count(DISTINCT message_id) FROM dialogs d WHERE d.message_from = f.id) AS messages_sent,
       (SELECT count(DISTINCT group_id) FROM group_log g WHERE g.user_id = f.id AND g.event = 'add'
          AND g.group_id IN (SELECT id FROM chat_groups)) AS groups_joined,
       (SELECT count(DISTINCT c.id) FROM chat_groups c WHERE c.admin_id = f.id) AS groups_admined
FROM f JOIN r ON r.id = f.id AND r.rn = 1
"""

GROUP_DIMENSION_EXPORT_SQL = f"""
WITH b AS (
  SELECT id AS group_id, min(registration_dt) AS registration_dt, max(group_name) AS group_name, bool_or(is_private) AS is_private
  FROM chat_groups GROUP BY id
)
SELECT b.group_id, {hash_key_sql('b.group_id')} AS hk_group_id, b.registration_dt, b.group_name, b.is_private,
       (SELECT count(DISTINCT admin_id) FROM chat_groups c WHERE c.id = b.group_id AND c.admin_id IN (SELECT id FROM users)) AS admins,
       (SELECT count(DISTINCT user_id) FROM group_log g WHERE g.group_id = b.group_id AND g.event = 'add'
          AND g.user_id IN (SELECT id FROM users)) AS members,
       (SELECT count(DISTINCT message_id) FROM dialogs d WHERE d.message_group = b.group_id) AS messages
FROM b
"""
