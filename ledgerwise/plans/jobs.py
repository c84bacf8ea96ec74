"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``purchases.parquet`` (the typed feed), ``ledger_lines.parquet``
(the text export) and ``customer_scores.parquet`` (stored scores). Jobs that many
others build on, the clean ledger, the text ingest and the training run, write
their output once below the session's checkpoint folder, keyed by the paths, sizes
and change times of the input files, and later jobs read those tables. That cuts
lineage and lets a restarted job pick up finished work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.sorted_tables import SortedTable, write_sorted
from ledgerwise.operators import explore, features, folds, history, segments
from ledgerwise.plans import algorithms
from ledgerwise.plans import models as M
from ledgerwise.plans.lifetime import fit_activity, lifetime_values, purchase_rhythm
from ledgerwise.plans.ltv_run import LtvRun
from ledgerwise.plans.storage import TableStore, export_segment_csv
from ledgerwise.plans.workspace import files_fingerprint, published, settings_key, stored, work_root
from ledgerwise.schemas import FEATURE_TABLE_COLUMNS, FEATURES, LEDGER, feature_table_columns
from ledgerwise.sources import ledger_text, purchases
from ledgerwise.sources.scores import read_customer_scores


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.read_purchases(spark, f"{data_dir}/purchases.parquet")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_text.read_ledger_lines(spark, f"{data_dir}/ledger_lines.parquet")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customer_scores(spark, f"{data_dir}/customer_scores.parquet")


def _run_dir(spark: SparkSession, kind: str, *source_paths: str) -> str:
    """Where outputs made from these files by the current rules are kept."""
    files = "-".join(files_fingerprint(spark, path) for path in source_paths)
    return f"{work_root(spark)}/ledgerwise/{kind}-{files}-{settings_key()}"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger table, written once for a feed."""
    root = _run_dir(spark, "ledger", f"{data_dir}/purchases.parquet")
    folder = published(spark, root, lambda to: purchases.write_clean_ledger(_feed(spark, data_dir), to))
    return spark.read.schema(LEDGER).parquet(folder)


def _text_ingest(spark: SparkSession, data_dir: str) -> ledger_text.IngestResult:
    """The accepted lines, the quarantine and the line counts of the text export, written once."""

    root = _run_dir(spark, "text", f"{data_dir}/ledger_lines.parquet")
    folder = published(spark, root, lambda to: ledger_text.ingest_ledger_text(_lines(spark, data_dir), to))
    return ledger_text.read_ingest(spark, folder)


def _sorted(
    spark: SparkSession, kind: str, source_paths: list[str], rows: Callable[[], DataFrame], order: Sequence[Column]
) -> SortedTable:
    """``rows`` stored once in ``order`` for these files."""
    folder = published(spark, _run_dir(spark, kind, *source_paths), lambda to: write_sorted(rows(), order, to))
    return SortedTable(spark, folder)


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table joined to the stored scores, with residuals, written once for all segment jobs.

    The rows are stored by residual, so a segment threshold skips what lies above it.
    """

    def build() -> DataFrame:
        return segments.spend_residual(
            segments.attach_scores(_model_features(spark, data_dir), _scores(spark, data_dir))
        )

    return _sorted(spark, "scored", _scored_files(data_dir), build, segments.by_residual()).rows


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _residuals(spark, data_dir).drop(segments.RESIDUAL)


def _scored_files(data_dir: str) -> list[str]:
    return [f"{data_dir}/purchases.parquet", f"{data_dir}/customer_scores.parquet"]


def _by_probability(spark: SparkSession, data_dir: str) -> SortedTable:
    """The scored customers stored by purchase probability, which two segments rank by."""
    rows = partial(_predictions, spark, data_dir)
    return _sorted(spark, "by_probability", _scored_files(data_dir), rows, segments.by_probability())


def ltv_run(spark: SparkSession, data_dir: str) -> LtvRun:
    """The training run over the folder's feed; its steps run when they are asked for."""
    return LtvRun(_ledger(spark, data_dir), _run_dir(spark, "ltv", f"{data_dir}/purchases.parquet"))


# Cleaning and profiling ----------------------------------------------------------


def profile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the feed as stored and of the clean ledger."""
    return purchases.profile_purchases(_feed(spark, data_dir), _ledger(spark, data_dir))


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its yyyymmdd code parsed; bad codes give null dates."""
    return purchases.parse_purchase_dates(_feed(spark, data_dir))


def drop_incomplete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with date, quantity and price all present; nothing de-duplicated."""
    return purchases.drop_incomplete_purchases(_feed(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, and whether their copies disagree."""
    return purchases.redelivery_report(_feed(spark, data_dir))


def purchases_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the clean ledger table and return the written table."""
    return _ledger(spark, data_dir)


# Exploration ---------------------------------------------------------------------


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.first_purchase(_ledger(spark, data_dir))


def cohort_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.cohort_range(_ledger(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_revenue(_ledger(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    files = [f"{data_dir}/purchases.parquet"]

    def firsts() -> DataFrame:
        return explore.first_appearances(_ledger(spark, data_dir))

    return explore.numbered_customers(_sorted(spark, "appearances", files, firsts, explore.by_appearance()))


def first_n_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.first_n_customers(_ledger(spark, data_dir), n)


def customer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.customer_daily_totals(_ledger(spark, data_dir))


def customer_timelines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.customer_timelines(_ledger(spark, data_dir), n)


def cohort_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.cohort_monthly_activity(_ledger(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.late_arrival_report(_ledger(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_monthly_buyers(_ledger(spark, data_dir))


def next_purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer is due to buy again by its own rhythm, and how long overdue."""
    return explore.next_purchase_timing(_ledger(spark, data_dir))


# Time split and features ---------------------------------------------------------


def split_cutoff(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    return features.split_cutoff(_ledger(spark, data_dir), horizon)


def history_window(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    return features.history_window(_ledger(spark, data_dir), horizon)


def holdout_window(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    return features.holdout_window(_ledger(spark, data_dir), horizon)


def spend_targets(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    return features.spend_targets(features.holdout_window(_ledger(spark, data_dir), horizon), horizon)


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_recency(features.history_window(_ledger(spark, data_dir)))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_frequency(features.history_window(_ledger(spark, data_dir)))


def customer_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_monetary(features.history_window(_ledger(spark, data_dir)))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_features(features.history_window(_ledger(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """History RFM features with 90-day holdout targets: the model table."""
    return features.feature_table(_ledger(spark, data_dir), horizon)


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_input_rows(features.feature_table(_ledger(spark, data_dir)))


def horizon_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.horizon_feature_tables(_ledger(spark, data_dir))


def backtest_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.backtest_feature_tables(_ledger(spark, data_dir))


def customer_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's running totals by day, and the feature tables looked up from them."""
    root = _run_dir(spark, "history", f"{data_dir}/purchases.parquet")

    def build(folder: str) -> None:
        history.customer_history(_ledger(spark, data_dir)).write.parquet(f"{folder}/history")
        rows = spark.read.parquet(f"{folder}/history")
        history.feature_table(rows).write.parquet(f"{folder}/feature_table")
        history.horizon_feature_tables(rows).write.parquet(f"{folder}/horizon_feature_tables")
        history.backtest_feature_tables(rows).write.parquet(f"{folder}/backtest_feature_tables")

    return spark.read.parquet(f"{published(spark, root, build)}/history")


def monthly_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features known on the first of each month, with the 90 days of spend that followed."""
    return features.monthly_snapshots(_ledger(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forecast_features(_ledger(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile recency, frequency and monetary scores of every customer, over the whole ledger."""
    return features.rfm_scores(features.forecast_features(_ledger(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_feature_quantiles(features.feature_table(_ledger(spark, data_dir)))


# Text export ---------------------------------------------------------------------


def ledger_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text export, writing accepted rows and a quarantine; return accepted rows."""
    return _text_ingest(spark, data_dir).accepted


def ledger_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined lines of the text export, verbatim."""
    return _text_ingest(spark, data_dir).rejected


def ledger_files_load(spark: SparkSession, text_dir: str) -> DataFrame:
    """Load a folder of raw export files, quarantine bad lines and return the ledger rows."""
    root = _run_dir(spark, "files", text_dir)
    folder = published(spark, root, lambda to: ledger_text.load_ledger_files(spark, text_dir, to))
    return ledger_text.read_ingest(spark, folder, line_ids=False).accepted


def ledger_text_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined export lines counted by the reason they were refused."""
    return ledger_text.reject_reasons(_lines(spark, data_dir))


def text_ledger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built from the accepted lines of the text export."""
    ledger = ledger_text.text_ledger(_text_ingest(spark, data_dir).accepted)
    return features.feature_table(ledger)


def text_and_feed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger from the typed feed and the text export, tagged by source."""
    cols = ["customer_id", "purchase_date", "quantity", "price"]
    feed = _ledger(spark, data_dir).select(
        F.lit("feed").alias("source"), F.col("txn_id").alias("record_id"), *cols
    )
    text = _text_ingest(spark, data_dir).accepted.select(
        F.lit("text").alias("source"), F.col("line_id").alias("record_id"), *cols
    )
    return feed.unionByName(text)


# Folds ---------------------------------------------------------------------------


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return folds.kfold_assign(ltv_run(spark, data_dir).customers, k)


def stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return folds.stratified_kfold_assign(ltv_run(spark, data_dir).customers, "spend_90_flag", k)


def unshuffled_stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Folds as an unshuffled stratified k-fold splitter deals them, edge rows included."""
    return folds.unshuffled_stratified_folds(ltv_run(spark, data_dir).customers, "spend_90_flag", k)


# Models --------------------------------------------------------------------------


def _model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table that models and segments share."""
    return ltv_run(spark, data_dir).features


def spend_model_fit(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    """Fit the spend model at one learning rate and score the same customers."""
    data = _model_features(spark, data_dir)
    model = M.fit_spend(data, rate)
    return M.score_spend(model, data).select("customer_id", "spend_90_total", "pred_spend")


def purchase_model_fit(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    """Fit the purchase model at one learning rate and score the same customers."""
    data = _model_features(spark, data_dir)
    model = M.fit_purchase(data, rate)
    return M.score_purchase(model, data).select("customer_id", "spend_90_flag", "pred_prob")


def tune_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_run(spark, data_dir).search("spend")


def tune_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_run(spark, data_dir).search("purchase")


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_run(spark, data_dir).fold_scores


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ltv_run(spark, data_dir)
    return run.importance("spend").unionByName(run.importance("purchase"))


def feature_importance_order(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = feature_importance(spark, data_dir)
    return folds.order_categories(imp, "feature", "value", group="model").select(
        "model", "feature", "median_value", "position"
    )


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_run(spark, data_dir).predictions


def ltv_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training run; returns the saved predictions in feature-table column order."""
    preds = ltv_run(spark, data_dir).predictions
    return preds.select(*FEATURE_TABLE_COLUMNS, "pred_spend", "pred_prob")


def sixty_day_ltv_run(spark: SparkSession, data_dir: str, horizon: int = 60) -> DataFrame:
    """The whole training run for another horizon: models, importances, segments and their download.

    Customers who spent no more than predicted are exported as one CSV file.
    """
    root = _run_dir(spark, "ltv", f"{data_dir}/purchases.parquet")
    run = LtvRun(_ledger(spark, data_dir), root, horizon=horizon)
    for name in ("spend", "purchase"):
        run.importance(name)
    flagged = segments.segment_flags(run.predictions, horizon).select(
        *feature_table_columns(horizon), "pred_spend", "pred_prob", segments.RESIDUAL, "at_risk", "missed"
    )
    download = f"{run.root}/download-{uuid.uuid4().hex}"
    export_segment_csv(segments.residual_segment(flagged, 0.0), download, single_file=True)
    return flagged


def _earlier_run(spark: SparkSession, data_dir: str) -> LtvRun:
    """The training run whose targets end at the current cutoff."""
    return LtvRun(_ledger(spark, data_dir), _run_dir(spark, "backtest", f"{data_dir}/purchases.parquet"), origin=1)


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as of 90 days earlier, then score and judge the latest 90 days.

    The models are trained on the feature table whose 90 target days end at the current
    cutoff, so they never see the spend they are judged on. Next to the scored customers, a report holds the mean absolute error and
    the AUC on the training rows and on the later ones.
    """
    run = _earlier_run(spark, data_dir)
    store = TableStore(spark, f"{run.root}/evaluation-{uuid.uuid4().hex}")
    scored = run.scored(_model_features(spark, data_dir))
    store.save("scored", scored.select(*FEATURE_TABLE_COLUMNS, "pred_spend", "pred_prob"))
    store.save("report", segments.score_report({"training": run.predictions, "test": store.load("scored")}))
    return store.load("scored")


def algorithm_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated scores of four kinds of model for spend and purchases; the winners are saved."""
    run = ltv_run(spark, data_dir)

    def build(folder: str) -> None:
        def compare(name: str) -> list[tuple]:
            table, winner = algorithms.compare(name, run.training_rows(name), run.k)
            winner.save(f"{folder}/{name}")
            return table

        run.features  # Stored once, before both comparisons read it.
        with ThreadPoolExecutor(2) as pool:
            rows = [row for table in pool.map(compare, ("spend", "purchase")) for row in table]
        columns = "model string, algorithm string, mean_score double, std_score double, is_best boolean"
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/scores")

    return spark.read.parquet(f"{published(spark, f'{run.root}/algorithms', build)}/scores")


def at_risk_changes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Who joined and who left the at-risk customers in the last ``days`` days.

    Each scoring run uses what the ledger held up to its day and is saved beside the earlier
    ones; the comparison reads both as saved.
    """
    ledger, run = _ledger(spark, data_dir), _earlier_run(spark, data_dir)
    model = run.model("purchase")
    store = TableStore(spark, f"{run.root}/at-risk-{uuid.uuid4().hex}")
    for ago in (days, 0):
        known = ledger.where(F.col("purchase_date") <= features.cutoff_date(ledger, ago))
        scored = M.score_purchase(model, features.forecast_features(known))
        store.save("scores", scored.select("customer_id", "recency", "pred_prob"))
    now, before = store.versions("scores")[:2]
    return segments.at_risk_changes(spark.read.parquet(before), spark.read.parquet(now))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is still active, and what they will spend over the next year."""
    rhythm = stored(purchase_rhythm(_ledger(spark, data_dir)), "rhythm")
    return lifetime_values(rhythm, fit_activity(rhythm, stored))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises and lowers each customer's predicted spend and odds of a purchase."""
    run = ltv_run(spark, data_dir)
    rows = run.predictions
    spend, purchase = (M.score_explanations(rows, run.model(name), name) for name in ("spend", "purchase"))
    return spend.unionByName(purchase)


def saved_model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both saved tuned models and score the feature table from its four features."""
    run = ltv_run(spark, data_dir)
    rows = run.features.select("customer_id", *FEATURES)
    scored = M.score_purchase(run.model("purchase"), M.score_spend(run.model("spend"), rows))
    return scored.select("customer_id", "pred_spend", "pred_prob")


def forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score full-history features with the tuned models and write the forecast table."""
    run = ltv_run(spark, data_dir)
    rows = features.forecast_features(_ledger(spark, data_dir))
    scored = M.score_purchase(run.model("purchase"), M.score_spend(run.model("spend"), rows))
    store = TableStore(spark, f"{run.root}/forecast-{uuid.uuid4().hex}")
    store.save("forecast", scored.select("customer_id", "pred_spend", "pred_prob"))
    return store.load("forecast")


def forecast_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who to target next: likely buyers and at-risk customers by their forward scores."""
    run = ltv_run(spark, data_dir)
    rows = features.forecast_features(_ledger(spark, data_dir))
    scored = M.score_purchase(run.model("purchase"), M.score_spend(run.model("spend"), rows))
    return segments.forecast_segments(scored)


# Segments over stored scores -----------------------------------------------------


def spend_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _residuals(spark, data_dir).select(
        "customer_id", "spend_90_total", "pred_spend", "pred_prob", segments.RESIDUAL
    )


def residual_segment(spark: SparkSession, data_dir: str, max_delta: float | None = -100.0) -> DataFrame:
    """Predictions whose residual is at most ``max_delta`` (None keeps everyone)."""
    return segments.residual_segment(_residuals(spark, data_dir), max_delta).select(
        "customer_id", "spend_90_total", "pred_spend", "pred_prob", segments.RESIDUAL
    )


def residual_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.residual_bounds(_residuals(spark, data_dir))


def dashboard_scatter_data(spark: SparkSession, data_dir: str, max_delta: float | None = None) -> DataFrame:
    return segments.scatter_points(_residuals(spark, data_dir), max_delta)


def predictions_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save predictions and both importance tables, then reload the predictions."""
    run = ltv_run(spark, data_dir)
    store = TableStore(spark, f"{run.root}/dashboard-{uuid.uuid4().hex}")
    store.save("predictions", _predictions(spark, data_dir))
    store.save("importance_spend", run.importance("spend"))
    store.save("importance_purchase", run.importance("purchase"))
    return store.load("predictions")


def segment_csv_export(
    spark: SparkSession, data_dir: str, max_delta: float | None = 0.0, single_file: bool = False
) -> DataFrame:
    """Keep saved predictions with residual <= max_delta and export them as CSV."""
    segment = segments.residual_segment(_residuals(spark, data_dir), max_delta)
    root = _run_dir(spark, "exports", f"{data_dir}/purchases.parquet")
    return export_segment_csv(segment, f"{root}/{uuid.uuid4().hex}/customer_segmentation", single_file)


def likely_buyers(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return segments.likely_buyers(_by_probability(spark, data_dir), limit=limit)


def at_risk_customers(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return segments.at_risk_customers(_by_probability(spark, data_dir), limit=limit)


def missed_opportunities(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return segments.missed_opportunities(_predictions(spark, data_dir), limit=limit)


def spend_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.spend_mae(_predictions(spark, data_dir))


def purchase_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.purchase_auc(_predictions(spark, data_dir))


def residual_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.residual_breakpoints(_residuals(spark, data_dir))


def residual_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.residual_sweep(_residuals(spark, data_dir))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.approx_residual_quantiles(_residuals(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.probability_calibration(_predictions(spark, data_dir))


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_overview(_predictions(spark, data_dir))
