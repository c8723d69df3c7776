"""Typing delivered lines: each refusal rule on a hand-made groups file."""

from __future__ import annotations

from vaultspark.sources.delimited import classify_lines
from vaultspark.sources.schemas import GROUPS


def test_dirty_groups_file(spark):
    # Made-up lines, one per rule, in the groups layout.
    lines = [
        "id,admin_id,group_name,registration_dt,is_private",
        "1,1,ok,2020-01-01 00:00:00.123456,t",
        "2,,,,",
        "3,1,short",
        '4,1,"a,b",2020-01-01 00:00:00,false',
        ",1,noid,2020-01-01 00:00:00,false",
        "6,1,late,2020-13-01 00:00:00,false",
        "7,1,flag,2020-01-01 00:00:00,maybe",
        "8,1," + "x" * 101 + ",2020-01-01 00:00:00,false",
        "9,1,cr,2020-01-01 00:00:00,true\r",
        "",
    ]
    df = spark.createDataFrame([("groups_x.csv", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string")
    got = {r.line_no: (r.reason, r.column_name) for r in classify_lines(df, GROUPS).collect()}
    assert got == {
        1: ("bad_type", "id"),
        2: (None, None),
        3: (None, None),
        4: ("field_count", None),
        5: ("field_count", None),
        6: ("null_required", "id"),
        7: ("bad_type", "registration_dt"),
        8: ("bad_type", "is_private"),
        9: ("too_long", "group_name"),
        10: ("bad_type", "is_private"),
        11: ("field_count", None),
    }
    accepted = {r.line_no: r for r in classify_lines(df, GROUPS).where("reason IS NULL").collect()}
    assert accepted[2].is_private is True and str(accepted[2].registration_dt).endswith(".123456")
    assert accepted[3].admin_id is None and accepted[3].group_name is None and accepted[3].is_private is None
