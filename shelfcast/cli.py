"""Command-line interface: `experiment` runs the main job with custom settings, and `job` runs any other job by name.

`train` fits and saves a model, and `score` applies a saved model.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

from shelfcast import plans, streaming
from shelfcast.plans.experiment import run_experiment
from shelfcast.plans.stored_models import score_with_model, train_model
from shelfcast.session import build_session
from shelfcast.settings import (
    CATEGORY_ENCODINGS,
    KEY_COLUMNS,
    SCALED_NAMES,
    TEXT_ENCODINGS,
    Experiment,
)
from shelfcast.sources.run_outputs import DEFAULT_PROJECT
from shelfcast.sources.store import publish

_Settings = TypeVar("_Settings")
_COMMANDS = {
    "experiment": run_experiment,
    "train": train_model,
    "score": score_with_model,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job = _COMMANDS.get(args.command) or jobs[args.name]
    params = inspect.signature(job).parameters
    try:
        experiment = _build_experiment(
            args,
            params["experiment"].default if "experiment" in params else Experiment(),
        )
    except ValueError as error:
        parser.error(str(error))
    calendar = (
        experiment.calendar if args.history_start or args.forecast_period else None
    )
    available_kwargs = vars(args) | {
        "experiment": experiment,
        "calendar": calendar,
        "folds": experiment.folds,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in params and value is not None
    }

    result = job(build_session(args.master), **job_kwargs)
    if args.command in ("job", "score"):
        result = publish(result, args.output_dir, "results", job.__name__)
    if isinstance(result, DataFrame):
        result.show(truncate=40)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(func).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    func.__module__ == module.name
                    and not name.startswith("_")
                    and required == ["spark", "data_dir"]
                ):
                    jobs[name] = func
    return jobs


def _build_experiment(args: argparse.Namespace, default: Experiment) -> Experiment:
    def apply_overrides(settings: _Settings, **overrides: object) -> _Settings:
        values = {
            field.name: getattr(args, field.name, None) for field in fields(settings)
        } | overrides
        return replace(
            settings,
            **{name: value for name, value in values.items() if value is not None},
        )

    sections = {
        name: apply_overrides(getattr(default, name))
        for name in ("calendar", "series", "features", "learner")
    }
    return apply_overrides(
        default, folds=apply_overrides(default.folds, count=args.folds), **sections
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables, as Parquet or headered CSV",
    )
    shared.add_argument(
        "--output-dir", required=True, help="folder for all that is written"
    )
    shared.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    shared.add_argument(
        "--publish-as", metavar="VIEW", help="the name that gives the latest forecast"
    )

    months = shared.add_argument_group("months, written as yyyyMM")
    for name in ("history-start", "forecast-period", "train-start", "holdout-start"):
        months.add_argument(f"--{name}", metavar="MONTH")

    folds = shared.add_argument_group("backtest")
    folds.add_argument("--folds", type=int, help="number of folds")
    folds.add_argument(
        "--holdout-months", type=int, help="months held out in each fold"
    )
    folds.add_argument("--shift", type=int, help="months from one holdout to the next")
    folds.add_argument(
        "--importance-sample",
        type=int,
        help="holdout rows used for permutation importance",
    )
    folds.add_argument("--seed", type=int)

    series = shared.add_argument_group("what is forecast")
    series.add_argument("--series-key", dest="key", nargs="+", choices=KEY_COLUMNS)
    series.add_argument("--target", choices=SCALED_NAMES)
    series.add_argument(
        "--scale",
        dest="scaled",
        nargs=3,
        action="append",
        metavar=("COLUMN", "LOW", "HIGH"),
        help="once per column",
    )

    features = shared.add_argument_group("features")
    features.add_argument(
        "--ignored",
        nargs="*",
        metavar="COLUMN",
        help="columns that the model never sees",
    )
    features.add_argument(
        "--categorical",
        nargs="*",
        metavar="COLUMN",
        help="inputs that are unordered categories",
    )
    features.add_argument("--lags", type=int, nargs="*", metavar="MONTHS")
    features.add_argument(
        "--windows",
        type=int,
        nargs="*",
        metavar="MONTHS",
        help="lengths of rolling means",
    )
    features.add_argument(
        "--text", choices=TEXT_ENCODINGS, help="encoding of shop and category names"
    )
    for name in ("recency", "interaction", "lagged-price", "full-grid"):
        features.add_argument(f"--{name}", action=argparse.BooleanOptionalAction)

    model = shared.add_argument_group("model")
    for name, arg_type in (
        ("trees", int),
        ("learning-rate", float),
        ("max-depth", int),
        ("min-leaf-rows", int),
    ):
        model.add_argument(f"--{name}", type=arg_type)
    model.add_argument(
        "--encoding", choices=CATEGORY_ENCODINGS, help="how categories become numbers"
    )
    model.add_argument("--all-categorical", action=argparse.BooleanOptionalAction)

    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Retail demand analytics and forecasting on Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    experiment = commands.add_parser(
        "experiment", parents=[shared], help="backtest, explain, forecast and record"
    )
    experiment.add_argument("--description", help="what the run tries")
    experiment.add_argument(
        "--parent-id", type=int, help="the run that this one builds on"
    )
    experiment.add_argument(
        "--exp-id", type=int, help="run again under this id, replacing its outputs"
    )
    experiment.add_argument("--project-name", default=DEFAULT_PROJECT)
    experiment.add_argument("--benchmark-score", type=float, help="the score to beat")

    for name, help_text in (
        ("train", "fit and store a model"),
        ("score", "score later months with a stored model"),
    ):
        commands.add_parser(name, parents=[shared], help=help_text).add_argument(
            "--model-name"
        )

    job = commands.add_parser(
        "job",
        parents=[shared],
        help="run one job and store its result under results/NAME",
    )
    job.add_argument("name", choices=jobs, metavar="NAME", help="a job from the list")
    job.add_argument(
        "--inbox-dir",
        help="folder of delivered files, in place of the table inbox_files",
    )
    job.add_argument(
        "--exp-ids", type=_id_list, help="the runs to replay or load, such as 3,15-28"
    )
    job.add_argument(
        "--reduction",
        type=int,
        help="one in this many candidates survives each fold of a search",
    )
    job.add_argument(
        "--periods",
        nargs="+",
        metavar="MONTH",
        help="the months to publish a forecast for",
    )
    job.add_argument(
        "--origins",
        nargs="+",
        metavar="MONTH",
        help="the first months of multi-month forecasts",
    )
    job.add_argument(
        "--months-ahead", type=int, help="the length of a multi-month forecast"
    )
    job.add_argument(
        "--buckets", type=int, help="buckets of series in the stored feature table"
    )
    return parser


def _id_list(text: str) -> list[int]:
    ranges = (part.partition("-") for part in text.split(","))
    return [
        exp_id
        for first, _, last in ranges
        for exp_id in range(int(first), int(last or first) + 1)
    ]
