"""How much the current applications table moves and sorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.schema import FEED_SCHEMA
from riskloom.session import run_dir
from riskloom.sources import feed
from riskloom.sources.keyed_store import KeyedStore


def records(spark, *values):
    """Feed records of ``(applicant_id, hour received, employment_status, state_code, actual_outcome)``."""
    start = dt.datetime(2024, 1, 1)
    given = [{"applicant_id": i, "applied_at": start, "received_at": start + dt.timedelta(hours=hour),
              "employment_status": job, "state_code": state, "actual_outcome": outcome}
             for i, hour, job, state, outcome in values]
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.fieldNames()) for r in given], FEED_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_records_are_found_without_sorting(spark):
    rows = records(spark, (1, 0, "employed", "S01", "ongoing"), (1, 5, " Self-Employed", "s50 ", "REPAID"),
                   (2, 0, "unemployed", "S07", "defaulted"), (2, 1, None, "S51", "unknown"))
    current = feed.current_applications(rows).drop("applicant_note")
    assert "Sort" not in plan(current)
    found = current.orderBy("applicant_id").select("employment_status", "state_code", "actual_outcome").collect()
    assert [tuple(r) for r in found] == [("self_employed", "S50", "repaid"), (None, None, None)]


def test_a_compacted_store_is_read_without_a_shuffle(spark):
    """Two records of applicant 1 in one batch, and a later batch: one row per applicant remains."""
    store = KeyedStore(spark, run_dir(spark, "store"), ["applicant_id"], "received_at", FEED_SCHEMA)
    first = records(spark, (1, 0, "employed", "S01", "ongoing"), (1, 5, "unemployed", "S02", "repaid"),
                    (2, 0, "employed", "S03", "ongoing"))
    store.merge_all(first.withColumn("batch", F.lit("a")))
    states = lambda: {r.applicant_id: r.state_code for r in store.read().collect()}
    assert store.read().count() == 2 and states() == {1: "S02", 2: "S03"}
    store.compact()
    assert "Exchange" not in plan(store.read())
    assert store.read().count() == 2 and states() == {1: "S02", 2: "S03"}
    store.merge_all(records(spark, (2, 9, "employed", "S04", "repaid")).withColumn("batch", F.lit("b")))
    assert store.read().count() == 2 and states() == {1: "S02", 2: "S04"}
