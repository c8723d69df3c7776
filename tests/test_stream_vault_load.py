"""A streamed vault equals one build over all lines, whatever their order and split, stops included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir
from vaultspark.plans import build as build_module
from vaultspark.plans.build import build_vault, read_vault
from vaultspark.plans.vault_jobs import new_store
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import accepted_rows, classify_lines, lines_of_kind
from vaultspark.sources.schemas import STAGING_SPECS
from vaultspark.sources.tables import read_all_staging, read_table
from vaultspark.streaming import jobs


def test_any_order_split_and_stop_gives_the_vault_of_one_build(spark, monkeypatch):
    typed = read_all_staging(spark, data_dir("sf0.001"))
    typed["users"] = typed["users"].where("id % 3 <> 0")  # many links wait for their user
    late = typed["users"].sparkSession.read.parquet(data_dir("sf0.001") + "/users.parquet").where("id % 3 = 0")
    late = late.select(F.lit("landing/users_late.csv").alias("file_path"), F.col("id").alias("line_no"), F.concat_ws(",", "id", F.lit("late,,,")).alias("line"))
    lines = read_table(spark, data_dir("sf0.001"), "landing_lines").unionByName(read_table(spark, data_dir("sf0.001"), "redelivery_lines")).unionByName(late)

    whole, everything = new_store(spark, "t_whole"), {}
    for spec in STAGING_SPECS:
        accepted = accepted_rows(classify_lines(lines_of_kind(lines, spec), spec), spec)
        everything[spec.table] = typed[spec.table].select(*spec.field_names).unionByName(accepted)
    build_vault(whole, everything, tables=jobs.STREAMED_TABLES)

    vault, staging, folder = new_store(spark, "t_streamed"), new_store(spark, "t_staged"), new_workspace(spark, "t_lines")
    build_vault(vault, typed, tables=jobs.STREAMED_TABLES)
    mixed = lines.withColumn("part", F.abs(F.xxhash64("line")) % 3).persist()
    load_one = build_module._load_one

    def stops(store, name, *rest):
        if name == "l_admins":
            raise OSError("stopped for the test")
        return load_one(store, name, *rest)

    monkeypatch.setattr(jobs, "BATCHES_PER_SUMMARY", 2)
    for part in (2, 0, 1):
        mixed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        stream = jobs.file_stream(spark, folder, jobs.LANDING_SCHEMA, files_per_trigger=1)
        if part == 0:
            monkeypatch.setattr(build_module, "_load_one", stops)
            with pytest.raises(Exception, match="stopped for the test"):
                jobs.load_vault(stream, staging, vault, folder + "_checkpoint")
            monkeypatch.setattr(build_module, "_load_one", load_one)
        jobs.load_vault(stream, staging, vault, folder + "_checkpoint")
    streamed, built = read_vault(vault, jobs.STREAMED_TABLES), read_vault(whole, jobs.STREAMED_TABLES)
    for name in jobs.STREAMED_TABLES:
        key = built[name].columns[0]
        keys = [r[0] for r in streamed[name].select(key).collect()]
        assert len(keys) == len(set(keys)) and set(keys) == {r[0] for r in built[name].select(key).collect()}, name
    staged = sum(staging.row_count(s.table) + staging.row_count(f"{s.table}_reasons") for s in STAGING_SPECS)
    assert staged == lines.count()
