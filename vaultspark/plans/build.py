"""Building the social-network vault from staging, in memory or into a store.

``vault_frames`` returns the fourteen tables of one batch as lazy
DataFrames (nothing written): the reports use it, so a report over a fresh
vault is one Catalyst plan from the staging scans.

``build_vault`` runs the fourteen loads into a ``TableStore`` in dependency
order (hubs, links, satellites).  Each load commits on its own through the
store's load log, so a build that stopped part-way is finished by running
it again with the same batch: committed loads are skipped and an
interrupted load left no rows behind.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.keys import hash_key
from vaultspark.model import (
    H_GROUPS,
    HUB_SATELLITES,
    HUBS,
    L_ADMINS,
    L_USER_GROUP_ACTIVITY,
    LINKS,
    LOAD_ORDER,
    S_AUTH_HISTORY_SCHEMA,
    TABLES,
)
from vaultspark.operators.store import TableStore
from vaultspark.session import empty_frame
from vaultspark.operators.vault import (
    ERROR,
    Batch,
    HubSatelliteSpec,
    HubSpec,
    LinkSpec,
    link_orphans,
    link_pairs,
    load_hub,
    load_hub_satellite,
    load_link,
    look_up,
)

_HUBS = {h.table: h for h in HUBS}
_LINKS = {link.table: link for link in LINKS}
_HUB_SATS = {s.table: s for s in HUB_SATELLITES}


class OrphanKeyError(RuntimeError):
    """A link end declared ``on_orphan='error'`` met a NULL or unknown business key."""


def sat_admins_rows(l_admins: DataFrame, h_groups: DataFrame, batch: Batch) -> DataFrame:
    """One row per admin link: flagged admin since the group's registration time."""
    groups = h_groups.select(H_GROUPS.hash_key, F.col(H_GROUPS.time_col).alias("admin_from"))
    rows = l_admins.select(F.col(L_ADMINS.hash_key).alias("hk_admin_id"), "hk_group_id").join(groups, "hk_group_id", "left")
    return batch.stamp(rows.select("hk_admin_id", F.lit(True).alias("is_admin"), "admin_from"))


def keyed_events(group_log: DataFrame) -> DataFrame:
    """Membership events of pairs with a user and a group, keyed by their link key."""
    events = group_log.where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull())
    link_key = hash_key(hash_key(F.col("user_id").cast("bigint")), hash_key(F.col("group_id").cast("bigint")))
    return events.select(
        link_key.alias(L_USER_GROUP_ACTIVITY.hash_key),
        F.col("user_id_from").cast("bigint").alias("user_id_from"),
        F.col("event").cast("string").alias("event"),
        F.col("datetime").cast("timestamp_ntz").alias("event_dt"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """``events`` without repeats, dealt by link key: a join with the link then moves none of them again."""
    return events.repartition(L_USER_GROUP_ACTIVITY.hash_key).distinct()


def sat_auth_history_rows(group_log: DataFrame, l_uga: DataFrame, batch: Batch) -> DataFrame:
    """Distinct membership events of the batch whose (user, group) pair is linked."""
    link_key = L_USER_GROUP_ACTIVITY.hash_key
    linked = distinct_events(keyed_events(group_log)).join(l_uga.select(link_key), link_key, "left_semi")
    return batch.stamp(linked)


def _empty(spark, table: str) -> DataFrame:
    return empty_frame(spark, TABLES[table].schema)


def vault_frames(staging: dict[str, DataFrame], batch: Batch = Batch(), stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The rows one batch adds to each vault table, as lazy DataFrames.

    ``stored`` gives tables already held; missing ones count as empty.
    Links look keys up in the stored hubs plus this batch's new hub rows.
    """
    spark = next(iter(staging.values())).sparkSession
    stored = dict(stored or {})

    def held(name: str) -> DataFrame:
        return stored[name] if name in stored else _empty(spark, name)

    out: dict[str, DataFrame] = {}
    hubs_now: dict[str, DataFrame] = {}
    for hub in HUBS:
        out[hub.table] = load_hub(staging[hub.source], hub, held(hub.table), batch)
        hubs_now[hub.table] = held(hub.table).unionByName(out[hub.table]) if hub.table in stored else out[hub.table]
    links_now: dict[str, DataFrame] = {}
    for link in LINKS:
        pairs = link_pairs(staging[link.source], link, hubs_now)
        out[link.table] = load_link(pairs, link, held(link.table), batch)
        links_now[link.table] = held(link.table).unionByName(out[link.table]) if link.table in stored else out[link.table]
    out["s_admins"] = sat_admins_rows(links_now["l_admins"], hubs_now["h_groups"], batch)
    for sat in HUB_SATELLITES:
        out[sat.table] = load_hub_satellite(staging[sat.source], sat, hubs_now[sat.hub.table], batch)
    out["s_auth_history"] = sat_auth_history_rows(staging["group_log"], links_now["l_user_group_activity"], batch)
    return {name: out[name] for name in LOAD_ORDER}


#: Digests of users erased from the vault, who must not come back with a later load.
ERASED_USERS = "erased_users"
ERASED_SCHEMA = T.StructType([T.StructField("digest", T.StringType(), False)])


def erased_digest(user_id: str) -> Column:
    """What the vault keeps of an erased user's id, to know it again; no other table holds it."""
    return F.sha2(F.concat(F.lit("erased user "), F.col(user_id).cast("string")), 256)


def without_erased(store: TableStore, staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staging rows as if erased users had never sent them; without erasures, the rows as they are."""
    if not store.row_count(ERASED_USERS):
        return staging
    erased = store.read(ERASED_USERS, ERASED_SCHEMA).distinct().withColumn("_erased", F.lit(True))

    def cleared(rows: DataFrame, column: str, spread_by: str, emptied: tuple[str, ...] = ()) -> DataFrame:
        marked = look_up(rows.withColumn("digest", erased_digest(column)), "digest", erased, spread_by)
        kept = marked if emptied else marked.where(F.col("_erased").isNull())
        return kept.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in emptied else F.col(c) for c in rows.columns])

    return staging | {
        "users": cleared(staging["users"], "id", "id"),
        "chat_groups": cleared(staging["chat_groups"], "admin_id", "id", ("admin_id",)),
        "dialogs": cleared(cleared(staging["dialogs"], "message_to", "message_id", ("message_to",)), "message_from", "message_id", ("message_from", "message")),
        "group_log": cleared(cleared(staging["group_log"], "user_id", "group_id"), "user_id_from", "user_id", ("user_id_from",)),
    }


def link_spec(table: str) -> LinkSpec:
    return _LINKS[table]


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_added: int
    set_aside: int
    skipped: bool


#: Pending events of ``s_auth_history`` whose (user, group) pair is not linked yet.
PENDING_EVENTS_SCHEMA = T.StructType([f for f in S_AUTH_HISTORY_SCHEMA.fields if f.name not in ("load_dt", "load_src")])


def _retry_pairs(store: TableStore, link: LinkSpec, batch: Batch) -> DataFrame:
    """Set-aside pairs of earlier batches whose keys are both present, to look up again."""
    aside = store.read_entry(store.latest_before(f"{link.table}_set_aside", batch.key), link.orphan_schema)
    ends = [e.source_col for e in link.ends]
    return aside.where(F.col(ends[0]).isNotNull() & F.col(ends[1]).isNotNull()).select(*ends)


def _load_link(store: TableStore, link: LinkSpec, staging: dict[str, DataFrame], batch: Batch) -> tuple[int, int]:
    """One link load; pairs set aside earlier are looked up again, so late-arriving parents resolve them.

    The set-aside table holds, per batch, every pair still unresolved after
    that batch.  Both outputs of a batch are computed from the batch's
    staging and the set-aside of the batch before, so either may be
    re-run after a stop without changing the result.
    """
    name = link.table
    ends = [e.source_col for e in link.ends]
    source = staging[link.source].select(*[F.col(c).cast("bigint").alias(c) for c in ends]).unionByName(_retry_pairs(store, link, batch))
    hubs = {e.hub.table: store.read(e.hub.table, e.hub.schema) for e in link.ends}
    pairs = link_pairs(source, link, hubs).persist()
    try:
        aside_table = f"{name}_set_aside"
        aside_done = store.committed(aside_table, batch.key)
        if aside_done is None:
            orphans = link_orphans(pairs, link, batch)
            if any(e.on_orphan == ERROR for e in link.ends) and not orphans.isEmpty():
                raise OrphanKeyError(f"{name}: NULL or unknown business keys in the batch")
            set_aside = store.append(aside_table, orphans, batch.key)
        else:
            set_aside = int(aside_done.rows or 0)
        rows = load_link(pairs, link, store.read(name, link.schema), batch)
        return store.append(name, rows, batch.key), set_aside
    finally:
        pairs.unpersist()


def _load_auth_history(store: TableStore, staging: dict[str, DataFrame], batch: Batch) -> tuple[int, int]:
    """Distinct linked events of the batch plus earlier events whose pair has been linked since."""
    link_key = L_USER_GROUP_ACTIVITY.hash_key
    pending_table = "s_auth_history_set_aside"
    earlier = store.read_entry(store.latest_before(pending_table, batch.key), PENDING_EVENTS_SCHEMA)
    links = store.read("l_user_group_activity", L_USER_GROUP_ACTIVITY.schema).select(link_key)
    events = distinct_events(keyed_events(staging["group_log"]).unionByName(earlier))
    flagged = events.join(links.withColumn("_linked", F.lit(True)), link_key, "left").persist()
    try:
        done = store.committed(pending_table, batch.key)
        if done is None:
            waiting = store.append(pending_table, flagged.where(F.col("_linked").isNull()).drop("_linked"), batch.key)
        else:
            waiting = int(done.rows or 0)
        rows = batch.stamp(flagged.where(F.col("_linked").isNotNull()).drop("_linked"))
        return store.append("s_auth_history", rows, batch.key, dealt=True), waiting
    finally:
        flagged.unpersist()


def _load_one(store: TableStore, name: str, staging: dict[str, DataFrame], batch: Batch) -> tuple[int, int]:
    """Runs one table load against the store's current tables; returns (rows added, rows set aside)."""
    if name in _HUBS:
        hub: HubSpec = _HUBS[name]
        rows = load_hub(staging[hub.source], hub, store.read(name, hub.schema), batch)
        return store.append(name, rows, batch.key), 0
    if name in _LINKS:
        return _load_link(store, _LINKS[name], staging, batch)
    if name in _HUB_SATS:
        sat: HubSatelliteSpec = _HUB_SATS[name]
        rows = load_hub_satellite(staging[sat.source], sat, store.read(sat.hub.table, sat.hub.schema), batch)
        return store.append(name, rows, batch.key), 0
    if name == "s_admins":
        rows = sat_admins_rows(store.read("l_admins", L_ADMINS.schema), store.read("h_groups", H_GROUPS.schema), batch)
        return store.append(name, rows, batch.key), 0
    if name == "s_auth_history":
        return _load_auth_history(store, staging, batch)
    raise KeyError(name)


#: Loads that only depend on the levels before them, in load order.
LOAD_LEVELS = (LOAD_ORDER[:3], LOAD_ORDER[3:7], LOAD_ORDER[7:])


def build_vault(
    store: TableStore,
    staging: dict[str, DataFrame],
    batch: Batch = Batch(),
    tables: Iterable[str] = LOAD_ORDER,
    rebuild: bool = False,
    parallel: bool = True,
) -> list[LoadResult]:
    """Runs the loads of ``tables`` into ``store``: hubs, then links, then satellites.

    Loads of one level do not read each other, so with ``parallel`` they run
    as concurrent Spark jobs sharing the cluster.  ``rebuild=True`` first
    empties every vault table and what was set aside (staging is never touched).  A load already
    committed for this batch is skipped, which is what makes re-running a
    stopped build finish it.  Users erased from the vault stay out.
    """
    wanted = set(tables)
    staging = without_erased(store, staging)
    if rebuild:
        for name in LOAD_ORDER:
            store.recreate(name)
            store.recreate(f"{name}_set_aside")
    done: dict[str, LoadResult] = {}
    for level in LOAD_LEVELS:
        todo = []
        for name in level:
            if name not in wanted:
                continue
            committed = store.committed(name, batch.key)
            if committed is not None:
                done[name] = LoadResult(name, int(committed.rows or 0), 0, True)
            else:
                todo.append(name)

        def run(name: str) -> LoadResult:
            added, set_aside = _load_one(store, name, staging, batch)
            return LoadResult(name, added, set_aside, False)

        if parallel and len(todo) > 1:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                for result in pool.map(run, todo):
                    done[result.table_name] = result
        else:
            for name in todo:
                done[name] = run(name)
    return [done[name] for name in LOAD_ORDER if name in done]


def read_vault(store: TableStore, tables: Iterable[str] = LOAD_ORDER) -> dict[str, DataFrame]:
    """The stored vault tables with their declared schemas."""
    return {name: store.read(name, TABLES[name].schema) for name in tables}
