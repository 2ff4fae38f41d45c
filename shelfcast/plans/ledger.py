"""Run ledger reports: experiment settings, score changes, lineage and consistency checks."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from shelfcast.functions.numbers import clip, finite_or_null
from shelfcast.functions.periods import to_month_no, to_period
from shelfcast.months import period_of
from shelfcast.operators.graphs import find_roots
from shelfcast.operators.joins import lookup
from shelfcast.operators.ledger import SETTINGS, fold_scores, with_settings
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.settings import Calendar
from shelfcast.sources import files
from shelfcast.sources.csv_files import publish_csv
from shelfcast.sources.inputs import load_targets
from shelfcast.sources.run_outputs import MEAN_FOLD_SCORE, SCORE_DECIMALS
from shelfcast.sources.tables import read_csv_table, read_table


def run_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration and its score deltas against its parent and benchmark (negative is better)."""
    runs = _load_runs(spark, data_dir)
    score = col("score")
    parents = runs.select(col("exp_id").alias("parent_id"), score.alias("parent_score"))
    return runs.join(parents, "parent_id", "left").select(
        "exp_id",
        "parent_id",
        score,
        "parent_score",
        F.round(score - col("parent_score"), SCORE_DECIMALS).alias(
            "improvement_parent"
        ),
        F.round(score - col("benchmark_score"), SCORE_DECIMALS).alias(
            "improvement_benchmark"
        ),
        (col("end_time") - col("start_time")).cast("bigint").alias("duration_seconds"),
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root ancestor, depth, best ancestor score and score change from the root.

    Only links to an earlier run in the ledger are followed, which prevents cycles.
    """
    parent = when(col("parent_id") < col("exp_id"), col("parent_id"))
    lineage = find_roots(
        _load_runs(spark, data_dir)
        .select("exp_id", parent, "score")
        .toDF("node", "parent", "value")
    )
    return lineage.select(
        col("node").alias("exp_id"),
        col("root").alias("root_id"),
        "depth",
        col("lowest_above").alias("best_ancestor_score"),
        F.round(col("value") - col("root_value"), SCORE_DECIMALS).alias(
            "change_from_root"
        ),
    )


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's backtest settings as typed columns, with lists formatted as `1,2,3`."""
    return with_settings(_load_runs(spark, data_dir)).select(
        "exp_id", "readable", *SETTINGS
    )


def best_run_per_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard: the best run by mean fold score for each project, training start and lag list."""
    scored_runs = _load_runs(spark, data_dir).filter(
        (col("score_type") == MEAN_FOLD_SCORE) & col("score").isNotNull()
    )
    runs = with_settings(scored_runs, ["train_start", "lags"]).dropna(
        subset=["train_start", "lags"]
    )
    return runs.groupBy("project_name", "train_start", "lags").agg(
        count("*").alias("n_runs"),
        avg("score").alias("mean_score"),
        F.min("score").alias("best_score"),
        F.min(struct("score", "exp_id"))["exp_id"].alias("best_exp_id"),
    )


def run_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's recorded fold scores with its parent's scores for the same holdout month."""
    scores = materialize(fold_scores(_load_runs(spark, data_dir), ["parent_id"]))
    by_month = scores.groupBy(col("exp_id").alias("parent_id"), "holdout_start")
    joined = lookup(
        scores,
        by_month.agg(min_by("rmse", "fold").alias("parent_rmse")),
        ["parent_id", "holdout_start"],
    )
    delta = (col("rmse") - col("parent_rmse")).alias("delta")
    return joined.select(
        "exp_id", "fold", "holdout_start", "rmse", "parent_rmse", delta
    )


def run_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose recorded score is missing or differs from their mean fold score beyond rounding tolerance."""
    by_run = fold_scores(_load_runs(spark, data_dir), ["score"]).groupBy(
        "exp_id", "score"
    )
    runs = by_run.agg(
        count("*").cast("int").alias("n_folds"), avg("rmse").alias("mean_rmse")
    )
    score_diff = col("score") - col("mean_rmse")
    mismatches = runs.filter(
        score_diff.isNull() | (F.abs(score_diff) > 10**-SCORE_DECIMALS)
    )
    return mismatches.select(
        "exp_id", "n_folds", "mean_rmse", "score", score_diff.alias("gap")
    )


def run_fold_plan(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Expand each run's settings into folds with train and holdout row counts from the panel.

    Folds that extend into the forecast month are flagged as `rejected`.
    """
    counts_by_period = dict(
        load_targets(spark, data_dir, calendar).groupBy("period").count().collect()
    )
    cumulative_counts = list(
        accumulate(
            (
                counts_by_period.get(period_of(month), 0)
                for month in calendar.history_months
            ),
            initial=0,
        )
    )

    def count_rows_between(start: Column, end: Column) -> Column:
        bounds = (calendar.first_month, calendar.forecast_month)
        rows_before = [
            lit(cumulative_counts)[clip(month, bounds) - calendar.first_month]
            for month in (start, end)
        ]
        return greatest(rows_before[1] - rows_before[0], lit(0)).cast("bigint")

    month_cols = ["train_start", "hold_start"]
    count_cols = ["folds", "holdout_months", "holdout_shift"]
    runs = with_settings(_load_runs(spark, data_dir), month_cols + count_cols).dropna(
        subset=month_cols + count_cols
    )
    folds = runs.filter(least(*count_cols) >= 1).withColumn(
        "fold", explode(sequence(lit(1), "folds"))
    )
    start = to_month_no(col("hold_start")) + (col("fold") - 1) * col("holdout_shift")
    end = start + col("holdout_months")
    return folds.select(
        "exp_id",
        "fold",
        to_period(start).alias("holdout_start"),
        to_period(end).alias("holdout_end"),
        count_rows_between(to_month_no(col("train_start")), start).alias("train_rows"),
        count_rows_between(start, end).alias("holdout_rows"),
        (end > calendar.forecast_month).alias("rejected"),
    )


def ledger_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as `run_ledger.csv` for spreadsheet and dashboard tools, and return it read back."""
    # Experiment loggers store the nullable parent ID as a float. Append ".0" as text so large IDs keep full precision.
    export_df = _load_runs(spark, data_dir).withColumn(
        "parent_id", concat(col("parent_id").cast("string"), lit(".0"))
    )
    output_dir = resolve_output_dir(spark, output_dir)
    publish_csv(export_df, files.join(output_dir, "run_ledger.csv"))
    return read_csv_table(spark, output_dir, "run_ledger")


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_table(spark, data_dir, "run_ledger")
    return ledger.withColumns(
        {name: finite_or_null(col(name)) for name in ("score", "benchmark_score")}
    )
