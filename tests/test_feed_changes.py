"""Column pruning, resumed upserts and CSV input."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.plans import eda, ingest, prepare
from riskloom.plans.context import LoanData
from riskloom.sources import csv_uploads, feed
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_outcome_counts_read_three_columns(spark):
    plan = eda.outcome_counts(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    columns = re.search(r"ReadSchema: struct<([^>]*)>", plan)[1].split(",")
    assert {c.split(":")[0] for c in columns} == {"applicant_id", "actual_outcome", "received_at"}


def test_upsert_resumes_within_a_day(spark, tmp_path):
    whole = spark.read.parquet(f"{data_dir()}/loan_applications.parquet")
    store = str(tmp_path / "store")
    for name, part in (("part", whole.where("received_at < '2025-06-15 12:00:00'")), ("all", whole)):
        part.write.parquet(str(tmp_path / name / "loan_applications.parquet"))
        got = ingest.upsert_applications(spark, str(tmp_path / name), store)
        assert rows(got) == rows(prepare.load_applications(spark, str(tmp_path / name)))


def test_csv_lines_with_many_quotes_and_odd_line_ends(spark):
    # Made-up lines that a regular expression would choke on.
    lines = [('1,"a,b",c', ["1", "a,b", "c"]), ('"' + '""' * 10_000 + '",x', ['"' * 10_000, "x"]),
             ('"one two ""q""",', ["one two \"q\"", ""]), ('a"b,', ['a"b', ""]), ('""', [""])]
    got = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string").orderBy("i")
    assert [r[0] for r in got.select(csv_uploads._split_fields(F.col("line"))).collect()] == [want for _, want in lines]


def test_csv_files_with_a_header(spark, tmp_path):
    records = feed.feed_from_dir(spark, data_dir())
    records.select(*reversed(records.columns)).write.csv(
        str(tmp_path / "csv"), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    want = prepare.load_applications(spark, data_dir()).withColumn("applicant_note", F.expr("nullif(applicant_note, '')"))
    assert rows(prepare.load_applications_csv(spark, str(tmp_path / "csv"))) == rows(want)


def test_auc_keeps_groups_without_scores(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 0, 1.0), ("b", 1, None), (None, 0, 1.0)], "g string, y int, risk double")
    got = {r.g: (r.p, r.q, r.auc) for r in metrics.roc_auc(df, "y", "risk", ["g"]).collect()}
    assert got == {"a": (1, 1, 1.0), "b": (0, 0, None), None: (0, 1, None)}


def test_jobs_read_only_the_columns_they_need(spark):
    plan = LoanData(spark, data_dir(), columns=["applicant_id", "loan_amount"]).current._jdf.queryExecution().executedPlan().toString()
    columns = re.search(r"ReadSchema: struct<([^>]*)>", plan)[1].split(",")
    assert {c.split(":")[0] for c in columns} == {"applicant_id", "loan_amount", "received_at"}
