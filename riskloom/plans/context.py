"""Shared inputs of the jobs, built lazily once per job run.

Frames reused by several steps of one job (the current applications, the
holdout split, the frozen models' scores) are persisted with
MEMORY_AND_DISK: a lost executor recomputes its blocks from lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_default
from riskloom.operators import decisions, features, splits, trees
from riskloom.schema import FEATURES, FEED_COLUMNS
from riskloom.session import stored
from riskloom.sources import feed, models


class LoanData:
    """Lazily derived tables over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, persist: bool = False,
                 current_path: str | None = None, cut: bool = False, columns: list[str] | None = None):
        """``current_path`` points at a current applications table written by
        ``load_applications``; jobs then skip re-deriving it from the feed.
        ``persist`` keeps reused frames in memory and on disk for the
        lifetime of this object's frames (off by default, so that many jobs in
        one session do not pile up cached copies).  ``columns`` are those that
        the job needs of current applications: only they are read and stored.
        By default that is all but the applicants' notes."""
        self.spark = spark
        self.data_dir = data_dir
        self._persist = persist
        self._current_path = current_path
        self._cut = cut
        self._columns = columns or [c for c in FEED_COLUMNS if c != "applicant_note"]

    def _checkpoint(self, df: DataFrame) -> DataFrame:
        """With ``cut``, write ``df`` to the shared checkpoint folder and read it
        from there: later actions reuse it and its lineage ends here."""
        return stored(df) if self._cut else df

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self._persist else df

    @cached_property
    def raw_feed(self) -> DataFrame:
        return feed.feed_from_dir(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        if self._current_path:
            return self.spark.read.parquet(self._current_path).select(*self._columns)
        return self._checkpoint(self._keep(feed.current_applications(self.raw_feed).select(*self._columns)))

    @cached_property
    def features(self) -> DataFrame:
        return features.with_features(self.current)

    @cached_property
    def labels(self) -> DataFrame:
        base = self.current.select("applicant_id", "actual_outcome", "days_to_default")
        return features.with_survival_labels(base).drop("actual_outcome", "days_to_default")

    @cached_property
    def split(self) -> DataFrame:
        return self._checkpoint(self._keep(splits.canonical_split(self.current)))

    @cached_property
    def models(self) -> DataFrame:
        return models.read_models(self.spark, self.data_dir)

    @cached_property
    def nodes(self) -> DataFrame:
        return models.read_nodes(self.spark, self.data_dir)

    @cached_property
    def ensembles(self) -> list[trees.Ensemble]:
        return trees.collect_ensembles(self.models, self.nodes)

    @cached_property
    def scores(self) -> DataFrame:
        """Every frozen model's margin and hazard ratio for every current application."""
        return self.score(self.current, ["applicant_id"])

    def test_rows(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test").select("applicant_id")

    def train_rows(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train").select("applicant_id")

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """Every frozen model's margin and hazard ratio for some current applications, with their columns ``keep``."""
        own = features.with_features(rows, [c for c in keep if c not in FEATURES])
        return self._checkpoint(trees.score(own, self.ensembles, keep))

    def with_labels(self, ids: DataFrame) -> DataFrame:
        """Scores, durations and events of the applications in ``ids``."""
        rows = features.with_survival_labels(self.current.join(ids, "applicant_id"))
        return self.score(rows, ["applicant_id", "duration", "event"])

    @cached_property
    def resolved_test_scored(self) -> DataFrame:
        """Test rows whose outcome is not 'ongoing' (a NULL outcome is kept), one per model with its hazard ratio."""
        rows = self.current.filter(~F.col("actual_outcome").eqNullSafe("ongoing")) \
            .join(self.test_rows(), "applicant_id") \
            .withColumn("label", is_default(F.col("actual_outcome"))) \
            .withColumn("rules_approved", decisions.rules_approved(F.col("rule_based_decision")))
        return self._keep(self.score(rows, [
            "applicant_id", "employment_status", "state_code", "documented_monthly_income", "rule_based_score",
            "rule_based_decision", "label", "rules_approved"]))
