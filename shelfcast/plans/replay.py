"""Replay recorded experiments on current data to check whether their ranking still holds.

Runs recorded by `run_experiment` restore all settings except the calendar, including tree hyperparameters. For other
runs, the months, folds, lags, windows, seed, series key, target, column roles and tree size are parsed from the ledger
where present; the text is pattern-matched, never evaluated. Missing settings default to the `experiment` argument and
are listed in `defaults_used`. Malformed values never fall back to defaults, and runs with no settings are not replayed.
A ledger in the output directory takes precedence over the input ledger.

Each distinct model is fully trained once, so replaying many distinct runs is slow. Scores are saved incrementally to
`replay_scores`, keyed by settings and data fingerprint, so an interrupted replay resumes where it stopped.
"""

import math
import threading
from collections.abc import Collection
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    least,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
)

from shelfcast.functions.numbers import finite_or_null
from shelfcast.functions.periods import to_month_no
from shelfcast.functions.run_params import MODEL_ARGUMENTS
from shelfcast.models.forecaster import describe_learner
from shelfcast.models.variants import Backtests, backtest_variants
from shelfcast.operators.features import find_unknown_feature_names
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.ledger import (
    ROLES,
    SETTINGS,
    shows_target,
    stated_settings,
    with_settings,
)
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.settings import BoostedTrees, Experiment, FoldPlan
from shelfcast.sources import files
from shelfcast.sources.inputs import compute_data_fingerprint
from shelfcast.sources.run_outputs import MEAN_FOLD_SCORE, SCORE_DECIMALS
from shelfcast.sources.store import StoredTable
from shelfcast.sources.tables import table_exists, read_table

TRIALS_AT_ONCE = 1000
"""Number of distinct trials collected per batch. Trials in a batch share computed features."""

MAX_DEPTH = 30
"""Maximum tree depth supported by Spark."""

# Maps column names used in other tools' ledgers to feature table columns.
_RECORDED_NAMES = {
    "ID": "id",
    "Year": "year",
    "Month": "month",
    "item_price": "log_price",
    "item_cnt_day": "y",
}

_TRIAL = (*SETTINGS, *ROLES, *MODEL_ARGUMENTS, "seed", "experiment")
_SCORES_SCHEMA = "trial string, outcome string, learner string, replayed_score double"


def replay_recorded_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    exp_ids: Collection[int] | None = None,
) -> DataFrame:
    """Backtest each recorded run's settings and compare its `replayed_score` with its `recorded_score`.

    Pass `exp_ids`, e.g. `range(15, 29)`, to select a subset. `status` is `replayed` or the reason a run was skipped.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    runs = _load_recorded_runs(spark, data_dir, output_dir, experiment)
    selected_runs = (
        runs if exp_ids is None else runs.filter(col("exp_id").isin(list(exp_ids)))
    )
    return _replay_runs(materialize(selected_runs), data_dir, output_dir, experiment)


def replay_best_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    count: int = 1,
) -> DataFrame:
    """Replay the top `count` replayable runs on the leaderboard."""
    output_dir = resolve_output_dir(spark, output_dir)
    runs = _load_recorded_runs(spark, data_dir, output_dir, experiment)
    scored_runs = runs.filter(
        (col("score_type") == MEAN_FOLD_SCORE) & col("recorded_score").isNotNull()
    )
    best_runs = materialize(
        scored_runs.filter(col("obstacle").isNull())
        .orderBy("recorded_score", "exp_id")
        .limit(count)
    )
    return _replay_runs(best_runs, data_dir, output_dir, experiment)


def _load_recorded_runs(
    spark: SparkSession, data_dir: str, output_dir: str, base: Experiment
) -> DataFrame:
    """Load runs with their parsed settings. `obstacle` holds the reason a run can't be replayed, if any."""
    ledger = read_table(
        spark,
        output_dir if table_exists(spark, output_dir, "run_ledger") else data_dir,
        "run_ledger",
    )
    list_defaults = (
        ",".join(map(str, months))
        for months in (base.features.lags, base.features.windows)
    )
    parsed_runs = with_settings(ledger.withColumn("stated", stated_settings()), _TRIAL)
    null_settings = array_compact(
        array(*(when(col(name).isNull(), name) for name in (*SETTINGS, *ROLES, "seed")))
    )
    defaults = dict(
        zip(SETTINGS, [*vars(base.folds).values(), *list_defaults], strict=True)
    )
    runs = parsed_runs.withColumn("unknown", null_settings).fillna(defaults)

    count_cols = [col(name) for name in ("folds", "holdout_months", "holdout_shift")]
    last_holdout_end = (
        to_month_no(col("hold_start"))
        + (count_cols[0] - 1) * count_cols[2]
        + count_cols[1]
    )
    is_invalid = (
        (least(*count_cols) < 1)
        | (col("train_start") >= col("hold_start"))
        | shows_target()
    )
    skip_reason = (
        when(~col("readable"), "unreadable_settings")
        .when(size("stated") == 0, "no_settings")
        .when(arrays_overlap("stated", "unknown") | is_invalid, "invalid_settings")
        .when(last_holdout_end > base.calendar.forecast_month, "reaches_forecast_month")
    )
    setting_cols = (when(col("readable"), col(name)).alias(name) for name in _TRIAL)
    recorded_score = finite_or_null(col("score")).alias("recorded_score")
    defaults_used = when(skip_reason.isNull(), array_join("unknown", ",")).alias(
        "defaults_used"
    )
    return runs.select(
        "exp_id",
        *setting_cols,
        defaults_used,
        "score_type",
        recorded_score,
        skip_reason.alias("obstacle"),
    )


def _replay_runs(
    runs: DataFrame, data_dir: str, output_dir: str, base: Experiment
) -> DataFrame:
    spark = runs.sparkSession
    base_key = lit(
        f"{compute_data_fingerprint(spark, data_dir)} {describe_learner(base.learner)} {base.to_json()}"
    )
    keyed_runs = runs.withColumn(
        "trial", when(col("obstacle").isNull(), md5(to_json(struct(base_key, *_TRIAL))))
    )

    scores_table = StoredTable(
        spark, files.join(output_dir, "replay_scores"), _SCORES_SCHEMA
    )
    trials = (
        keyed_runs.filter(col("trial").isNotNull()).select("trial", *_TRIAL).distinct()
    )
    while (
        batch := trials.join(scores_table.read(), "trial", "left_anti")
        .orderBy("seed", *_TRIAL)
        .take(TRIALS_AT_ONCE)
    ):
        _backtest_trials(batch, data_dir, base, scores_table)

    replayed_score = F.round("replayed_score", SCORE_DECIMALS)
    return keyed_runs.join(scores_table.read(), "trial", "left").select(
        "exp_id",
        coalesce("obstacle", "outcome").alias("status"),
        *SETTINGS,
        "defaults_used",
        "learner",
        "recorded_score",
        replayed_score.alias("replayed_score"),
        F.round(replayed_score - col("recorded_score"), SCORE_DECIMALS).alias("change"),
    )


def _backtest_trials(
    trials: list[Row], data_dir: str, base: Experiment, scores_table: StoredTable
) -> None:
    write_lock = threading.Lock()

    def upsert_records(records: list[tuple]) -> None:
        with write_lock:
            scores_table.upsert(
                create_literal_df(scores_table.spark, records, _SCORES_SCHEMA).coalesce(
                    1
                )
            )

    def save_scores(backtests: Backtests) -> None:
        records = []
        for trial, (_, scores) in backtests.items():
            fold_rmses = [score.rmse for score in scores if score.rmse is not None]
            learner = describe_learner(experiments[trial].learner)
            outcome = (
                ("replayed", learner, fmean(fold_rmses))
                if fold_rmses
                else ("no_rows_in_folds", None, None)
            )
            records.append((trial, *outcome))
        upsert_records(records)

    experiments, invalid_records = {}, []
    for trial in trials:
        try:
            experiments[trial["trial"]] = _parse_experiment(trial, base)
        except (ValueError, OverflowError):
            invalid_records.append((trial["trial"], "invalid_settings", None, None))
    if invalid_records:
        upsert_records(invalid_records)
    backtest_variants(scores_table.spark, data_dir, experiments, save_scores)


def _parse_experiment(run: Row, base: Experiment) -> Experiment:
    if run["experiment"]:
        return replace(
            Experiment.from_json(run["experiment"], base.learner),
            calendar=base.calendar,
        )

    def parse_list(name: str) -> list[str]:
        return [item for item in run[name].split(",") if item]

    column_roles = {
        name: [_RECORDED_NAMES.get(column, column) for column in parse_list(name)]
        for name in ("ignored", "categorical")
        if run[name] is not None
    }
    lags, windows = (
        tuple(map(int, parse_list(name))) for name in ("lags", "rolling_windows")
    )
    features = replace(base.features, lags=lags, windows=windows, **column_roles)
    if unknown_columns := find_unknown_feature_names(features):
        raise ValueError(f"the run names the unknown columns {unknown_columns}")
    series_key = (
        base.series.key if run["series_key"] is None else parse_list("series_key")
    )
    return replace(
        base,
        folds=FoldPlan(
            run.train_start,
            run.hold_start,
            run.folds,
            run.holdout_months,
            run.holdout_shift,
        ),
        features=features,
        learner=(
            _parse_boosted_trees(run)
            if any(run[name] for name in MODEL_ARGUMENTS)
            else base.learner
        ),
        series=replace(
            base.series, key=series_key, target=run["target"] or base.series.target
        ),
        seed=int(run["seed"] or base.seed),
    )


def _parse_boosted_trees(run: Row) -> BoostedTrees:
    """Build `BoostedTrees` from logged hyperparameters, converting `max_leaves` to the smallest depth that fits it."""
    overrides = {
        name: int(run[name]) for name in ("trees", "min_leaf_rows") if run[name]
    }
    depth_limits = [
        run["max_depth"],
        run["max_leaves"] and math.ceil(math.log2(run["max_leaves"])),
    ]
    max_depth = int(min(filter(None, depth_limits), default=BoostedTrees.max_depth))
    learning_rate = run["learning_rate"] or BoostedTrees.learning_rate
    if max_depth > MAX_DEPTH or learning_rate > 1:
        raise ValueError("Spark can't grow the recorded trees")
    return BoostedTrees(learning_rate=learning_rate, max_depth=max_depth, **overrides)
