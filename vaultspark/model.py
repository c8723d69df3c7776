"""The social-network vault: 3 hubs, 4 links and 7 satellites over 4 staging tables.

Hash order of each link is part of its definition (it decides the key
values) and differs from the stored column order for three of the links.
"""

from __future__ import annotations

from pyspark.sql import types as T

from vaultspark.operators.vault import (
    LINEAGE_FIELDS,
    SKIP,
    HubSatelliteSpec,
    HubSpec,
    LinkEnd,
    LinkSpec,
    TableSpec,
)

H_USERS = HubSpec("h_users", "hk_user_id", "user_id", "registration_dt", "users", "id", "registration_dt")
H_GROUPS = HubSpec("h_groups", "hk_group_id", "group_id", "registration_dt", "chat_groups", "id", "registration_dt")
H_DIALOGS = HubSpec("h_dialogs", "hk_message_id", "message_id", "message_ts", "dialogs", "message_id", "message_ts")
HUBS = (H_USERS, H_GROUPS, H_DIALOGS)

L_USER_MESSAGE = LinkSpec(
    table="l_user_message",
    hash_key="hk_l_user_message",
    ends=(LinkEnd(H_DIALOGS, "message_id"), LinkEnd(H_USERS, "message_from")),
    key_columns=("hk_user_id", "hk_message_id"),
    source="dialogs",
    distribute_by="hk_user_id",
)
L_GROUPS_DIALOGS = LinkSpec(
    table="l_groups_dialogs",
    hash_key="hk_l_groups_dialogs",
    ends=(LinkEnd(H_GROUPS, "message_group", on_orphan=SKIP), LinkEnd(H_DIALOGS, "message_id")),
    key_columns=("hk_message_id", "hk_group_id"),
    source="dialogs",
)
L_ADMINS = LinkSpec(
    table="l_admins",
    hash_key="hk_l_admin_id",
    ends=(LinkEnd(H_GROUPS, "id"), LinkEnd(H_USERS, "admin_id")),
    key_columns=("hk_user_id", "hk_group_id"),
    source="chat_groups",
)
L_USER_GROUP_ACTIVITY = LinkSpec(
    table="l_user_group_activity",
    hash_key="hk_l_user_group_activity",
    ends=(LinkEnd(H_USERS, "user_id"), LinkEnd(H_GROUPS, "group_id")),
    key_columns=("hk_user_id", "hk_group_id"),
    source="group_log",
)
LINKS = (L_USER_MESSAGE, L_GROUPS_DIALOGS, L_ADMINS, L_USER_GROUP_ACTIVITY)

S_USER_SOCDEM = HubSatelliteSpec("s_user_socdem", H_USERS, "users", (("country", T.StringType()), ("age", T.LongType())))
S_USER_CHATINFO = HubSatelliteSpec("s_user_chatinfo", H_USERS, "users", (("chat_name", T.StringType()),))
S_GROUP_NAME = HubSatelliteSpec("s_group_name", H_GROUPS, "chat_groups", (("group_name", T.StringType()),))
S_GROUP_PRIVATE_STATUS = HubSatelliteSpec(
    "s_group_private_status", H_GROUPS, "chat_groups", (("is_private", T.BooleanType()),)
)
S_DIALOG_INFO = HubSatelliteSpec(
    "s_dialog_info",
    H_DIALOGS,
    "dialogs",
    (("message", T.StringType()), ("message_from", T.LongType()), ("message_to", T.LongType())),
)
HUB_SATELLITES = (S_USER_SOCDEM, S_USER_CHATINFO, S_GROUP_NAME, S_GROUP_PRIVATE_STATUS, S_DIALOG_INFO)

S_ADMINS_SCHEMA = T.StructType(
    [
        T.StructField("hk_admin_id", T.LongType(), False),
        T.StructField("is_admin", T.BooleanType(), True),
        T.StructField("admin_from", T.TimestampNTZType(), True),
        *LINEAGE_FIELDS,
    ]
)
S_AUTH_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("hk_l_user_group_activity", T.LongType(), False),
        T.StructField("user_id_from", T.LongType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("event_dt", T.TimestampNTZType(), True),
        *LINEAGE_FIELDS,
    ]
)

#: Load order of the fourteen tables: hubs, then links, then satellites.
LOAD_ORDER = (
    "h_users",
    "h_groups",
    "h_dialogs",
    "l_user_message",
    "l_groups_dialogs",
    "l_admins",
    "l_user_group_activity",
    "s_admins",
    "s_user_socdem",
    "s_user_chatinfo",
    "s_group_name",
    "s_group_private_status",
    "s_dialog_info",
    "s_auth_history",
)


def _tables() -> dict[str, TableSpec]:
    specs: dict[str, TableSpec] = {}
    for h in HUBS:
        specs[h.table] = TableSpec(h.table, h.schema, h.hash_key, h.hash_key)
    for link in LINKS:
        refs = tuple((c, hub.table, hub.hash_key) for c, hub in ((e.hub.hash_key, e.hub) for e in link.ends))
        specs[link.table] = TableSpec(link.table, link.schema, link.distribute_by or link.hash_key, link.hash_key, refs)
    specs["s_admins"] = TableSpec("s_admins", S_ADMINS_SCHEMA, "hk_admin_id", None, (("hk_admin_id", "l_admins", "hk_l_admin_id"),))
    for s in HUB_SATELLITES:
        specs[s.table] = TableSpec(s.table, s.schema, s.parent_key, None, ((s.parent_key, s.hub.table, s.hub.hash_key),))
    specs["s_auth_history"] = TableSpec(
        "s_auth_history",
        S_AUTH_HISTORY_SCHEMA,
        "hk_l_user_group_activity",
        None,
        (("hk_l_user_group_activity", "l_user_group_activity", "hk_l_user_group_activity"),),
    )
    return {name: specs[name] for name in LOAD_ORDER}


#: Every vault table by name, in load order.
TABLES: dict[str, TableSpec] = _tables()
