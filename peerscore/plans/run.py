"""One review run over one delivery of the raw tables.

``ReviewRun`` holds the intermediate results that several outputs share (the
anchor date, profiles, metrics, scored queues) and computes each of them at
most once per run, checkpointing the ones that many later jobs read. All
outputs of one run therefore share one anchor date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.operators import enrich, evaluate, explore, joins, positions, profiles, reports, scoring
from peerscore.plans import review
from peerscore.sources import schemas
from peerscore.sources.tables import RawTables, TableStore, default_store

QUEUE_HEAD = 20


class ReviewRun:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: TableStore | None = None,
        max_task_rows: int | None = positions.MAX_TASK_ROWS,
        tables: RawTables | None = None,
        share_activity: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables or RawTables.load(spark, data_dir)
        self.store = store or default_store(spark, data_dir)
        self.max_task_rows = max_task_rows
        self.share_activity = share_activity

    def reuse(self, **frames: DataFrame) -> None:
        """Adopt already stored results (e.g. ``merchant_scores=``) instead of computing them again."""
        for name, df in frames.items():
            self.__dict__[name] = df

    # Shared inputs -------------------------------------------------------

    @cached_property
    def anchor(self) -> dt.date | None:
        return enrich.anchor_value(self.tables.payments)

    @cached_property
    def activity(self) -> DataFrame:
        """Lookback activity per (user, merchant, date), joined to both sides.

        With ``share_activity`` it is written once to the checkpoint folder, for
        runs that need more of it than the profiles.
        """
        df = review.activity(self.tables, self.anchor)
        return positions.materialize(df) if self.share_activity else df

    @cached_property
    def both_profiles(self) -> DataFrame:
        """Both profiles from one plan (see ``profiles.both_profiles``), from stored activity if there is any."""
        activity = self.__dict__.get("activity")
        if activity is None:
            hot_users, hot_merchants = enrich.hot_ids(self.tables.payments, self.anchor)
            activity = review.activity(self.tables, self.anchor, [hot_users, hot_merchants])
        else:
            hot_users = joins.hot_keys(activity, ["user_id"])[0]
            activity = activity if hot_users else joins.together(activity, "user_id", activity.count())
        return positions.materialize(profiles.both_profiles(activity, by_user=not hot_users))

    @cached_property
    def merchant_profile(self) -> DataFrame:
        if self.share_activity:
            return self.both_profiles.where("merchant IS NOT NULL").select("merchant.*")
        return positions.materialize(profiles.merchant_profile(self.activity))

    @cached_property
    def user_profile(self) -> DataFrame:
        if self.share_activity:
            return self.both_profiles.where("user IS NOT NULL").select("user.*")
        return positions.materialize(profiles.user_profile(self.activity))

    # Metrics and queues --------------------------------------------------

    @cached_property
    def merchant_metrics_unrounded(self) -> DataFrame:
        return review.merchant_metrics_unrounded(self.merchant_profile, self.max_task_rows)

    def merchant_metrics_plan(self) -> DataFrame:
        """Rounded merchant metrics, not yet computed (for a single write to the store)."""
        return review.round_merchant_metrics(self.merchant_metrics_unrounded)

    @cached_property
    def merchant_metrics(self) -> DataFrame:
        """Rounded merchant metrics, computed once for the steps that follow."""
        return positions.materialize(self.merchant_metrics_plan())

    @cached_property
    def user_metrics_unrounded(self) -> DataFrame:
        return review.user_metrics_unrounded(self.user_profile, self.max_task_rows)

    def user_metrics_plan(self) -> DataFrame:
        return review.round_user_metrics(self.user_metrics_unrounded)

    @cached_property
    def user_metrics(self) -> DataFrame:
        return positions.materialize(self.user_metrics_plan())

    def merchant_scores_plan(self) -> DataFrame:
        return review.merchant_risk_scores(self.merchant_metrics, self.max_task_rows)

    def user_scores_plan(self) -> DataFrame:
        return review.user_risk_scores(self.user_metrics, self.max_task_rows)

    @cached_property
    def merchant_scores(self) -> DataFrame:
        return positions.materialize(self.merchant_scores_plan())

    @cached_property
    def user_scores(self) -> DataFrame:
        return positions.materialize(self.user_scores_plan())

    def merchant_metrics_once(self) -> DataFrame:
        """Merchant metrics for a single read: the computed copy if there is one, else the plan."""
        computed = self.__dict__.get("merchant_metrics")
        return computed if computed is not None else self.merchant_metrics_plan()

    def user_metrics_once(self) -> DataFrame:
        computed = self.__dict__.get("user_metrics")
        return computed if computed is not None else self.user_metrics_plan()

    def merchant_scored(self) -> DataFrame:
        """Merchant metrics with flags, score, level and reasons, without queue positions."""
        return scoring.score(self.merchant_metrics_once(), scoring.MERCHANT_RULES)

    def user_scored(self) -> DataFrame:
        return scoring.score(self.user_metrics_once(), scoring.USER_RULES)

    def merchant_head(self, k: int = QUEUE_HEAD) -> DataFrame:
        """First k merchants of the queue; a top-k unless the whole queue is ranked already."""
        if "merchant_scores" in self.__dict__:
            return self.merchant_scores.where(F.col("queue_rank") <= k)
        return review.top_of_queue(self.merchant_scored(), "merchant_id", k)

    def user_head(self, k: int = QUEUE_HEAD) -> DataFrame:
        if "user_scores" in self.__dict__:
            return self.user_scores.where(F.col("queue_rank") <= k)
        return review.top_of_queue(self.user_scored(), "user_id", k)

    # Evaluation and exploration -----------------------------------------

    @cached_property
    def labels(self) -> DataFrame:
        return evaluate.label_ids(self.tables.injected_cases)

    def case_ranks(self) -> DataFrame:
        return evaluate.case_ranks(self.merchant_scores, self.labels, "merchant", "merchant_id").unionByName(
            evaluate.case_ranks(self.user_scores, self.labels, "user", "user_id")
        )

    def recall(self, top_ns: tuple[int, ...] = evaluate.TOP_NS) -> DataFrame:
        k = max(top_ns)
        return evaluate.recall_at_n(self.merchant_head(k), self.labels, "merchant", "merchant_id", top_ns).unionByName(
            evaluate.recall_at_n(self.user_head(k), self.labels, "user", "user_id", top_ns)
        )

    def quality(self) -> DataFrame:
        return explore.data_quality_summary(self.tables.as_dict(), schemas.COPY_KEYS)

    def digest(self, quality: DataFrame | None = None) -> DataFrame:
        return reports.review_digest(
            quality if quality is not None else self.quality(), self.merchant_head(5), self.user_head(5)
        )
