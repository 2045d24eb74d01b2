"""Whole jobs: split invariants, the upsert store, streaming and CSV parsing."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from riskloom.operators import splits
from riskloom.plans import ingest, prepare, streams
from riskloom.plans.context import LoanData
from riskloom.schema import FEED_COLUMNS
from riskloom.sources import csv_uploads, feed
from tests.conftest import data_dir


def test_split_sizes_exact_and_partition_free(spark):
    data = LoanData(spark, data_dir("sf0.001"))
    a = splits.canonical_split(data.current)
    b = splits.canonical_split(data.current.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = data.current.count()
    assert a.filter("split = 'test'").count() == math.ceil(0.2 * n)
    f0 = splits.stratified_folds(data.current)
    f3 = splits.stratified_folds(data.current.repartition(5))
    assert f0.exceptAll(f3).count() == 0
    per = f0.groupBy("defaulted", "fold").agg(F.count("*").alias("c")).groupBy("defaulted") \
        .agg((F.max("c") - F.min("c")).alias("d")).collect()
    assert all(r["d"] <= 1 for r in per)


def _as_set(df):
    return df.select(*FEED_COLUMNS)


def test_upsert_equals_current_and_is_idempotent(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="riskloom-upsert-")
    first = ingest.upsert_applications(spark, folder, store_root=root)
    want = feed.load_current(spark, folder)
    assert _as_set(first).exceptAll(_as_set(want)).count() == 0
    assert _as_set(want).exceptAll(_as_set(first)).count() == 0
    again = ingest.upsert_applications(spark, folder, store_root=root)
    assert _as_set(again).exceptAll(_as_set(first)).count() == 0


def test_stream_in_many_files_equals_batch(spark):
    folder = data_dir("odd")
    src = tempfile.mkdtemp(prefix="riskloom-feed-")
    raw = feed.feed_from_dir(spark, folder)
    # Later records in earlier files: corrections arrive before what they correct.
    raw.withColumn("_part", F.pmod(F.hash("applicant_id", "received_at"), F.lit(6))) \
        .repartition(6, "_part").drop("_part").write.mode("overwrite").parquet(src)
    root = tempfile.mkdtemp(prefix="riskloom-stream-")
    out = streams.feed_streams.stream_current(spark, src, root, max_files_per_trigger=1)
    want = feed.load_current(spark, folder)
    assert _as_set(out).exceptAll(_as_set(want)).count() == 0
    assert _as_set(want).exceptAll(_as_set(out)).count() == 0
    rates = streams.feed_streams.stream_default_rates(spark, src, tempfile.mkdtemp(prefix="riskloom-rates-"),
                                                      max_files_per_trigger=1)
    from riskloom.operators import profile
    batch = profile.default_rate_by(want, "employment_status")
    assert rates.exceptAll(batch).count() == 0 and batch.exceptAll(rates).count() == 0


def test_csv_parsing_rules(spark):
    header = "applicant_id,loan_amount,bank_has_overdrafts,employment_status,applicant_note\r"
    # Lines made up for the test: quoting, a carriage return, a blank line and bad values.
    lines = [
        (1, header),
        (2, '7,100.5,True,Self-Employed ,"said ""hi"", twice"\r'),
        (3, ""),
        (4, '8,"1,000",False,employed,x'),
        (5, "9,12,yes,employed,x"),
        (6, "10,12,False,employed"),
        (7, "11,NaN,False,contractor,"),
    ]
    df = spark.createDataFrame([("uploads/2025-03-04/a.csv", n, t) for n, t in lines],
                               "file_name string, line_no int, line string")
    parsed = csv_uploads.parse_uploads(df)
    good = {r["line_no"]: r for r in csv_uploads.accepted(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in csv_uploads.rejected(parsed).collect()}
    assert set(good) == {2, 7} and set(bad) == {4, 5, 6}
    assert good[2]["applicant_note"] == 'said "hi", twice' and good[2]["employment_status"] == "self_employed"
    assert good[2]["loan_amount"] == 100.5 and str(good[2]["upload_date"]) == "2025-03-04"
    assert good[7]["loan_amount"] is None and good[7]["employment_status"] is None
    assert bad[6] == "field_count" and bad[5] == "bad_bank_has_overdrafts" and bad[4] == "bad_loan_amount"


def test_csv_split_runs_once_per_line_after_filters(spark):
    lines = csv_uploads.read_lines(spark, data_dir("sf0.001"))
    parsed = csv_uploads.parse_uploads(lines)
    for part in (csv_uploads.accepted(parsed), csv_uploads.rejected(parsed)):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        # Once for the header lines and once for the data lines.
        assert plan.count(f"{csv_uploads._BORDER}, -1)") == 2


def test_export_round_trip_keeps_infinities(spark):
    out = tempfile.mkdtemp(prefix="riskloom-export-")
    back = prepare.export_survival_features(spark, data_dir("odd"), output=os.path.join(out, "csv"))
    table = prepare.survival_feature_table(LoanData(spark, data_dir("odd")))
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
