"""Physical-plan properties of every batch job: join strategies, Python stages, pruning."""

import inspect

import pytest

from compare import data_dir
from docweave.plans import changes, documents, index, quality
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_broadcast_without_statistics(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(documents.backfill_documents(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin [person_id" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(changes.changed_persons(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,updated_at:timestamp_ntz>" in plan
    plan = _plan(quality.duplicate_titles(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,title:string>" in plan
