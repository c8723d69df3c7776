"""Refused lines that have one reading are loaded; the others stay refused, and none is lost."""

from __future__ import annotations

from table_helpers import data_dir
from vaultspark.operators.store import TableStore
from vaultspark.plans.recovery import REASONS_SCHEMA, recover_refused
from vaultspark.plans.staging_jobs import stage_delivery
from vaultspark.session import new_workspace
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, STAGING_SPECS, USERS
from vaultspark.sources.tables import read_landing_lines

#: Made-up lines with deliberate faults, and the fields they should be read as (None: still refused).
LINES = {
    "users": [
        ("1,Ann, the first,2022-07-01 10:00:00,Chile,30", ["1", "Ann, the first", "2022-07-01 10:00:00", "Chile", "30"]),
        (" 2 ,Bo,2022-07-01 10:00:00 ,Peru,31\r", ["2", "Bo", "2022-07-01 10:00:00", "Peru", "31"]),
        ("3,,,,,,,4", ["3", ",,,", None, None, "4"]),
        ("4,Cy,2022-07-01,Peru,31", None), ("5,Di", None), ("", None), ("id,chat_name,registration_dt,country,age", None), ("6,Ed,2022-07-01 10:00:00,Peru,3\r\r", None),
        (f"7,{'x,' * 101},,,1", None),
    ],
    "dialogs": [("9,2022-07-01 10:00:00,1,2,well, yes, no,", ["9", "2022-07-01 10:00:00", "1", "2", "well, yes, no", None]), ("9,2022-07-01 10:00:00,1,2, a ,\t5", None)],
    "group_log": [("1,2,,add,x,2022-07-01 10:00:00", None), ("1, 2,,add ,2022-07-01 10:00:00", ["1", "2", None, "add ", "2022-07-01 10:00:00"])],
}


def test_each_line_is_read_from_both_ends(spark):
    rows = [(f"landing/{kind}_0.csv", n, line) for kind, lines in LINES.items() for n, (line, _) in enumerate(lines)]
    sound = [("landing/users_0.csv", 100, "8,Fay,2022-07-01 10:00:00,Peru,40")]
    store = TableStore(spark, new_workspace(spark, "t_recovery"))
    stage_delivery(store, spark.createDataFrame(rows + sound, "file_path string, line_no bigint, line string"), batch_key="d1")
    for spec in (USERS, DIALOGS, GROUP_LOG):
        expected = {n: fields for n, (_, fields) in enumerate(LINES[spec.file_prefix])}
        got = recover_refused(store, spec).collect()
        assert {r.line_no: r.fields for r in got} == expected and all(r.recovered == (r.fields is not None) for r in got)
        again = recover_refused(store, spec)
        assert {r.line_no for r in again.collect()} == {n for n, fields in expected.items() if fields is None}
    assert {r.id: r.chat_name for r in store.read("users", USERS.table_schema).collect()} == {1: "Ann, the first", 2: "Bo", 3: ",,,", 8: "Fay"}


def test_accepted_recovered_and_refused_add_up(spark):
    store, lines = TableStore(spark, new_workspace(spark, "t_recovery")), read_landing_lines(spark, data_dir("odd"))
    stage_delivery(store, lines)
    recovered = sum(recover_refused(store, spec).where("recovered").count() for spec in STAGING_SPECS)
    stored = sum(store.read(s.table, s.table_schema).count() + store.read(f"{s.table}_reasons", REASONS_SCHEMA).count() for s in STAGING_SPECS)
    assert recovered > 0 and stored == lines.count()
