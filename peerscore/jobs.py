"""Job entry points: each takes a SparkSession and the folder of one delivery.

The folder holds ``users.parquet``, ``merchants.parquet``, ``payments.parquet``
and ``injected_cases.parquet``. Every job reads those tables with their
declared schemas and returns a DataFrame; jobs whose result is a stored output
write it to the run's table store (replacing the previous copy) and return
the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.operators import (
    change_points,
    devices,
    enrich,
    evaluate,
    explore,
    inject,
    linked_risk,
    peers,
    profiles,
    reach,
    reports,
    scoring,
    travel,
    trends,
)
from peerscore.plans import backtest, intake, nightly, outputs
from peerscore.plans.run import QUEUE_HEAD, ReviewRun
from peerscore.sources import csv_io, schemas
from peerscore.sources.tables import RawTables, default_store
from peerscore.streaming import alerts, ingest

# --- Lookback and row flags -------------------------------------------------


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest payment date of the raw table and the first date of the 90-day lookback."""
    return enrich.anchor_date(RawTables.load(spark, data_dir).payments)


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments dated within the 90 days before the anchor date, anchor included."""
    run = ReviewRun(spark, data_dir)
    return enrich.lookback_filter(run.tables.payments, run.anchor)


def night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and night flag (hours 0-5) of every payment attempt."""
    return enrich.night_flag(RawTables.load(spark, data_dir).payments)


def out_of_home_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a known user and merchant, flagged when made outside the home city."""
    t = RawTables.load(spark, data_dir)
    return enrich.out_of_home_flag(t.payments, t.users, t.merchants)


def approved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved payment attempts only."""
    return enrich.approved_filter(RawTables.load(spark, data_dir).payments)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback payments joined to user and merchant, with hour, night and out-of-home flags."""
    run = ReviewRun(spark, data_dir)
    t = run.tables
    return enrich.enriched_transactions(t.payments, t.users, t.merchants, run.anchor)


# --- Profiles ---------------------------------------------------------------


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour profile of each active merchant over the lookback, unrounded."""
    p = ReviewRun(spark, data_dir).merchant_profile
    return p.withColumn("turnover", F.col("turnover").cast("double"))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and approved amount per user and calendar day of the lookback."""
    daily = profiles.user_daily_activity(ReviewRun(spark, data_dir).activity)
    return daily.withColumn("daily_amount", F.col("daily_amount").cast("double"))


def user_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily attempt count and highest daily approved amount per active user."""
    peaks = profiles.user_daily_peaks(profiles.user_daily_activity(ReviewRun(spark, data_dir).activity))
    return peaks.select(
        "user_id", "max_daily_tx_count", F.col("max_daily_amount").cast("double").alias("max_daily_amount")
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour profile of each active user over the lookback, with daily peaks, unrounded."""
    p = ReviewRun(spark, data_dir).user_profile
    return p.withColumn("total_amount", F.col("total_amount").cast("double")).withColumn(
        "max_daily_amount", F.col("max_daily_amount").cast("double")
    )


# --- Peers --------------------------------------------------------------------


def merchant_peer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out peer means of each merchant in its category-city and category groups."""
    means = peers.merchant_peer_means(ReviewRun(spark, data_dir).merchant_profile)
    return means.select(
        "merchant_id", "category_city_group_size", "category_group_size",
        "category_city_peer_avg_turnover", "category_city_peer_avg_tx_count", "category_city_peer_avg_ticket",
        "category_peer_avg_turnover", "category_peer_avg_tx_count", "category_peer_avg_ticket",
    )


def merchant_peer_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer group each merchant is judged against, its means and the unrounded ratios."""
    chosen = peers.merchant_peer_fallback(peers.merchant_peer_means(ReviewRun(spark, data_dir).merchant_profile))
    return chosen.select(
        "merchant_id", "peer_group_level", "peer_group_size", "peer_avg_turnover", "peer_avg_tx_count",
        "peer_avg_ticket", "turnover_peer_ratio", "tx_count_peer_ratio", "avg_ticket_peer_ratio",
    )


def user_peer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-inclusive segment-city peer means and unrounded ratios of each active user."""
    means = peers.user_peer_means(ReviewRun(spark, data_dir).user_profile)
    return means.select(
        "user_id", "peer_group_members", "peer_avg_total_amount", "peer_avg_tx_count", "peer_avg_ticket",
        "total_amount_peer_ratio", "tx_count_peer_ratio", "avg_ticket_peer_ratio",
    )


def merchant_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover rank of each merchant within its category-city group and its category."""
    run = ReviewRun(spark, data_dir)
    ranked = peers.merchant_peer_ranks(run.merchant_profile, run.max_task_rows)
    return ranked.select(
        "merchant_id", F.col("turnover").cast("double").alias("turnover"),
        "turnover_rank_in_category_city", "turnover_rank_in_category",
    )


def user_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved-amount rank of each active user within its segment-city group."""
    run = ReviewRun(spark, data_dir)
    ranked = peers.user_peer_rank(run.user_profile, run.max_task_rows)
    return ranked.select(
        "user_id", F.col("total_amount").cast("double").alias("total_amount"), "amount_rank_in_peer_group"
    )


def peer_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every peer group, and whether each category-city group is large enough."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return peers.peer_group_sizes(run.merchant_profile, run.user_profile)


# --- Metrics and queues -------------------------------------------------------


def merchant_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant metrics against leave-one-out peers with fallback; stored as a table."""
    run = ReviewRun(spark, data_dir)
    return run.store.write(run.merchant_metrics_plan(), "merchant_risk_metrics")


def user_behavior_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """User metrics against self-inclusive segment-city peers; stored as a table."""
    run = ReviewRun(spark, data_dir)
    return run.store.write(run.user_metrics_plan(), "user_behavior_metrics")


def merchant_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant review queue; stores the full queue and its first 20 rows."""
    run = ReviewRun(spark, data_dir)
    full = run.store.write(run.merchant_scores_plan(), "merchant_risk_scores")
    run.store.write(full.where(F.col("queue_rank") <= QUEUE_HEAD), "top_merchants")
    return full


def user_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user review queue; stores the full queue and its first 20 rows."""
    run = ReviewRun(spark, data_dir)
    full = run.store.write(run.user_scores_plan(), "user_risk_scores")
    run.store.write(full.where(F.col("queue_rank") <= QUEUE_HEAD), "top_users")
    return full


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 merchants of the review queue."""
    return ReviewRun(spark, data_dir).merchant_head(QUEUE_HEAD)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 users of the review queue."""
    return ReviewRun(spark, data_dir).user_head(QUEUE_HEAD)


def merchant_review_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 merchants with their main drivers."""
    return reports.review_view(ReviewRun(spark, data_dir).merchant_head(10), reports.MERCHANT_VIEW, 10)


def user_review_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 users with their main drivers."""
    return reports.review_view(ReviewRun(spark, data_dir).user_head(10), reports.USER_VIEW, 10)


def top_merchant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data of the 15 riskiest merchants."""
    return reports.top_merchant_labels(ReviewRun(spark, data_dir).merchant_head(15), 15)


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score explained: one row per entity and rule."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return scoring.rule_breakdown(run.merchant_scored(), scoring.MERCHANT_RULES, "merchant").unionByName(
        scoring.rule_breakdown(run.user_scored(), scoring.USER_RULES, "user")
    )


def queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both queues stacked with each entity's position in its own queue."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return reports.queue_position(run.merchant_scores, run.user_scores)


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per risk level and merchants per peer-group level."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return reports.risk_level_counts(run.merchant_scored(), run.user_scored())


# --- Evaluation against planted cases ----------------------------------------


def label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled ids per object type."""
    return evaluate.label_ids(RawTables.load(spark, data_dir).injected_cases)


def injected_case_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue rank, score, level and reasons of each planted entity; stored as a table."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return run.store.write(run.case_ranks(), "injected_case_ranks")


def injected_case_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of planted entities in the first 5, 10 and 20 places; stored as a table."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return run.store.write(run.recall(), "injected_case_recall")


# --- Data quality and distributions ------------------------------------------


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per raw table."""
    return explore.duplicate_rows(RawTables.load(spark, data_dir).as_dict(), schemas.COPY_KEYS)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of each raw table."""
    return explore.missing_values(RawTables.load(spark, data_dir).as_dict())


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, repeated rows and missing cells per raw table; stored as a table."""
    run = ReviewRun(spark, data_dir)
    return run.store.write(run.quality(), "data_quality_summary")


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved turnover per calendar date of the raw table; stored as a table."""
    run = ReviewRun(spark, data_dir)
    return run.store.write(explore.daily_turnover(run.tables.payments), "daily_turnover")


def amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th percentile of approved amounts."""
    return explore.amount_quantile(RawTables.load(spark, data_dir).payments)


def amount_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99th percentile of approved amounts, in one bounded-memory pass."""
    return explore.amount_quantile_approx(RawTables.load(spark, data_dir).payments)


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved payments at or below the exact 99th percentile of amounts."""
    return explore.quantile_trim(RawTables.load(spark, data_dir).payments)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amounts up to the 99th percentile in 50 equal-width bins; stored as a table."""
    run = ReviewRun(spark, data_dir)
    return run.store.write(explore.amount_histogram(run.tables.payments), "amount_histogram")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant and user scores in 30 equal-width bins each; stored as a table."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return run.store.write(explore.score_histogram(run.merchant_scored(), run.user_scored()), "score_histogram")


def review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report as lines; stored as a table."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    return run.store.write(run.digest(), "review_digest")


# --- Stored tables, CSV and the full run ---------------------------------------


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four raw inputs (payments partitioned by date) and report their sizes."""
    run = ReviewRun(spark, data_dir)
    return outputs.load_raw_tables(run.tables, run.store)


def users_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users written as headed CSV text and read back with the declared schema."""
    run = ReviewRun(spark, data_dir)
    return csv_io.round_trip(run.tables.users, run.store.new_version("csv/users"), schemas.USERS)


def payments_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments written as headed CSV text and read back with the declared schema."""
    run = ReviewRun(spark, data_dir)
    return csv_io.round_trip(run.tables.payments, run.store.new_version("csv/payments"), schemas.PAYMENTS)


def csv_export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both queues and their first 20 rows exported as CSV in queue order, read back."""
    return outputs.export_queues_csv(ReviewRun(spark, data_dir, share_activity=True))


def risk_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report run: every output written as a table, with its row count."""
    return outputs.risk_report_run(ReviewRun(spark, data_dir, share_activity=True))


# --- Streaming ----------------------------------------------------------------


def payment_files(data_dir: str) -> str:
    """Payments files of a delivery folder as the stream sees them: every file named payments*.parquet.

    A later file dropped into the folder under that pattern is picked up by
    the next start of the stream, and only that file is read.
    """
    return f"{data_dir.rstrip('/')}/payments*.parquet"


def payment_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments files ingested by a restartable stream into a date-partitioned table."""
    run = ReviewRun(spark, data_dir)
    source = payment_files(data_dir)
    table = run.store.path("streams/payments")
    checkpoint = run.store.path("streams/_checkpoints/payments")
    # A second start is a restart: it finds every file already committed and adds nothing.
    for _ in range(2):
        ingest.ingest_payments(spark, source, table, checkpoint)
    return ingest.read_ingested(spark, table)


def daily_turnover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date approved turnover kept up to date by a restartable stream."""
    run = ReviewRun(spark, data_dir)
    source = payment_files(data_dir)
    table = run.store.path("streams/daily_turnover")
    checkpoint = run.store.path("streams/_checkpoints/daily_turnover")
    for _ in range(2):
        ingest.update_daily_turnover(spark, source, table, checkpoint)
    return ingest.read_daily_turnover(spark, table)


def burst_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with 25 or more payment attempts on one date, kept up to date by a restartable stream."""
    store = default_store(spark, data_dir)
    checkpoint = store.path("streams/_checkpoints/burst_alerts")
    alerts.update_burst_alerts(spark, payment_files(data_dir), store, checkpoint)
    return alerts.read_alerts(spark, store)


# --- Nightly run, trends and networks -------------------------------------------


def nightly_review_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored payments, rescore both queues, and show what changed since the day before."""
    return nightly.nightly_review_update(RawTables.load(spark, data_dir), default_store(spark, data_dir))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who paid from the same devices within an hour, with their riskiest score."""
    run = ReviewRun(spark, data_dir)
    return devices.shared_device_groups(run.tables.payments, run.user_scored(), minutes=60)


def monthly_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of every merchant and user against the mean of its earlier months."""
    return trends.monthly_activity_trend(RawTables.load(spark, data_dir).payments)


def turnover_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a merchant's daily turnover moved to a new level."""
    run = ReviewRun(spark, data_dir)
    return change_points.turnover_change_points(run.tables.payments, run.anchor)


def merchant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by month of registration: how many stay active and what they turn over as they age."""
    t = RawTables.load(spark, data_dir)
    return trends.merchant_cohorts(t.payments, t.merchants)


def score_method_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the rule score and of a plain anomaly score at every planted entity."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    merchants = evaluate.method_comparison(run.merchant_scores, run.labels, "merchant", scoring.MERCHANT_RULES)
    users = evaluate.method_comparison(run.user_scores, run.labels, "user", scoring.USER_RULES)
    return merchants.unionByName(users)


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered payment once, accepted or with its faulty columns; both kinds are stored as tables."""
    return intake.payment_quarantine(RawTables.load(spark, data_dir), default_store(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-present payments whose user also paid in another city within an hour."""
    t = RawTables.load(spark, data_dir)
    return travel.impossible_travel(t.payments, t.merchants, minutes=60)


def merchant_reach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and different users of each merchant in the lookback of every date, from stored daily summaries."""
    t = RawTables.load(spark, data_dir)
    path = default_store(spark, data_dir).new_version("daily_reach")
    reach.add_daily_reach(t.payments, t.users, t.merchants, path)
    return reach.reach_history(reach.stored_reach(spark, path))


def linked_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant's and user's risk score, and that score spread along payments to its partners."""
    run = ReviewRun(spark, data_dir, share_activity=True)
    recent = enrich.lookback_filter(run.tables.payments, run.anchor)
    activity = recent.select("user_id", "merchant_id", F.lit(1).alias("tx_count"))
    return linked_risk.linked_risk_scores(activity, run.merchant_scored(), run.user_scored())


# --- Planting anomalies for back-tests ------------------------------------------


def sample_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchants and users chosen (seed 42) to receive planted anomalies, as label rows."""
    t = RawTables.load(spark, data_dir)
    return inject.sample_cases(t.users, t.merchants)


def weighted_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment numbered and given a size-weighted merchant and a uniform user."""
    t = RawTables.load(spark, data_dir)
    return inject.weighted_assignment(t.payments, t.users, t.merchants)


def inject_merchant_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments plus a planted spike for each sampled merchant."""
    run = ReviewRun(spark, data_dir)
    t = run.tables
    cases = inject.sample_cases(t.users, t.merchants)
    return inject.inject_merchant_spike(t.payments, cases, t.users, t.merchants, run.anchor)


def inject_user_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments plus a planted four-day burst for each sampled user."""
    run = ReviewRun(spark, data_dir)
    t = run.tables
    cases = inject.sample_cases(t.users, t.merchants)
    return inject.inject_user_burst(t.payments, cases, t.merchants, run.anchor)


def chronological_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments renumbered T0000001, T0000002, ... in time order, keeping the old id."""
    return inject.chronological_ids(RawTables.load(spark, data_dir).payments)


def injection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant anomalies in the payments, score them, and report recall at 5, 10 and 20."""
    run = ReviewRun(spark, data_dir)
    return backtest.injection_backtest(spark, run.tables, run.store)
