"""Typed, immutable settings for a forecasting experiment, validated on construction before any job starts."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml import Estimator

from shelfcast.months import add_months, to_month_number

SERIES_KEY = ("shop_id", "item_id")
"""The key columns that map a sale to its time series."""

FORECAST_KEY = (*SERIES_KEY, "id")
"""The columns that identify one series of the panel. Leading with the series key lets windows reuse its shuffle."""

UNIT_BOUNDS = (0.0, 20.0)
"""Monthly units are clipped to this range, both in training and in forecasts."""

DEFAULT_SEED = 123
TEXT_ENCODINGS = ("none", "words", "distinct_terms", "tfidf")
CATEGORY_ENCODINGS = ("level_means", "nominal", "one_hot")

KEY_COLUMNS = (*SERIES_KEY, "item_category_id")
"""The columns allowed in a series key."""

SCALED_NAMES = {"item_cnt_day": "log_units", "item_price": "log_price"}
"""Maps each numeric panel column to its name after scaling. The target column is named `y` instead."""


def _require_positive(**values: float) -> None:
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class Calendar:
    """History runs from `history_start` through the month before `forecast_period`."""

    history_start: str = "201301"
    forecast_period: str = "201511"

    def __post_init__(self) -> None:
        if self.first_month >= self.forecast_month:
            raise ValueError("history must start before the forecast month")

    @property
    def first_month(self) -> int:
        return to_month_number(self.history_start)

    @property
    def forecast_month(self) -> int:
        return to_month_number(self.forecast_period)

    @property
    def history_months(self) -> range:
        return range(self.first_month, self.forecast_month)


@dataclass(frozen=True)
class Fold:
    """Train on `[train_start, holdout_start)` and score `[holdout_start, holdout_end)`."""

    number: int
    train_start: str
    holdout_start: str
    holdout_end: str


@dataclass(frozen=True)
class FoldPlan:
    """Expanding-window folds: training always begins at `train_start`, and the holdout moves by `shift` months."""

    train_start: str = "201401"
    holdout_start: str = "201506"
    count: int = 5
    holdout_months: int = 1
    shift: int = 1

    def __post_init__(self) -> None:
        _require_positive(
            count=self.count, holdout_months=self.holdout_months, shift=self.shift
        )
        if to_month_number(self.train_start) >= to_month_number(self.holdout_start):
            raise ValueError("training must start before the first holdout")

    def within(self, calendar: Calendar) -> list[Fold]:
        """The folds. One that reaches the forecast month is an error: it would be scored against placeholders."""
        starts = [
            add_months(self.holdout_start, i * self.shift) for i in range(self.count)
        ]
        if to_month_number(starts[-1]) + self.holdout_months > calendar.forecast_month:
            raise ValueError(
                f"the holdout from {starts[-1]} reaches the forecast month {calendar.forecast_period}"
            )
        return [
            Fold(
                number, self.train_start, start, add_months(start, self.holdout_months)
            )
            for number, start in enumerate(starts, 1)
        ]

    def final(self, calendar: Calendar) -> Fold:
        """Return the final refit fold, which trains on all months up to the forecast month and predicts that month."""
        return Fold(
            self.count + 1,
            self.train_start,
            calendar.forecast_period,
            add_months(calendar.forecast_period, 1),
        )


@dataclass(frozen=True)
class Series:
    """Time series definition: the series `key`, the `target`, and the `scaled` columns to clip and log-transform.

    With a key coarser than shop and item, the series are derived from the forecast keys, and each aggregates all sales
    that match its key.
    """

    key: tuple[str, ...] = SERIES_KEY
    target: str = "item_cnt_day"
    scaled: tuple[tuple[str, float, float], ...] = (
        ("item_price", *UNIT_BOUNDS),
        ("item_cnt_day", *UNIT_BOUNDS),
    )

    def __post_init__(self) -> None:
        bounds = {
            column: (float(low), float(high)) for column, low, high in self.scaled
        }
        if not self.key or not set(self.key) <= set(KEY_COLUMNS):
            raise ValueError(
                f"the series key must be some of the columns {KEY_COLUMNS}, not {self.key}"
            )
        if not {self.target} <= set(bounds) <= set(SCALED_NAMES):
            raise ValueError(
                f"the scaled columns must be among {tuple(SCALED_NAMES)} and include the target"
            )
        if not all(-1 < low < high for low, high in bounds.values()):
            raise ValueError("bounds must be ascending and above -1")
        object.__setattr__(
            self, "key", tuple(column for column in KEY_COLUMNS if column in self.key)
        )
        object.__setattr__(
            self,
            "scaled",
            tuple((column, *limits) for column, limits in bounds.items()),
        )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a series in the forecast output."""
        return ("id",) if self.key == SERIES_KEY else self.key

    @property
    def attributes(self) -> tuple[str, ...]:
        """The `KEY_COLUMNS` that are constant within a series: the key, plus the category if the key has `item_id`."""
        return (
            tuple(dict.fromkeys((*self.key, "item_category_id")))
            if "item_id" in self.key
            else self.key
        )

    @property
    def scaling(self) -> dict[str, tuple[str, tuple[float, float]]]:
        """A mapping from each scaled column to its source column and that column's clipping bounds."""
        scaled_names = SCALED_NAMES | {self.target: "y"}
        return {
            scaled_names[column]: (column, (low, high))
            for column, low, high in self.scaled
        }

    @property
    def target_bounds(self) -> tuple[float, float]:
        return self.scaling["y"][1]


@dataclass(frozen=True)
class FeatureSet:
    """Feature configuration: the features to derive, and the columns to exclude or treat as unordered categories."""

    lags: tuple[int, ...] = tuple(range(1, 13))
    windows: tuple[int, ...] = ()
    recency: bool = True
    interaction: bool = True
    lagged_price: bool = False
    text: str = "distinct_terms"
    ignored: tuple[str, ...] = ("id", "period", "log_price", "log_units", "item_id")
    categorical: tuple[str, ...] = (
        "shop_id",
        "item_id",
        "year",
        "month",
        "item_category_id",
        "shop_category",
    )

    def __post_init__(self) -> None:
        for name in ("lags", "windows"):
            months = tuple(sorted(set(getattr(self, name))))
            if months and months[0] < 1:
                raise ValueError(
                    f"{name} must look at least one month back, or they would show the target"
                )
            if months and months[-1] >= 2**31:
                raise ValueError(f"{name} must be 32-bit integers")
            object.__setattr__(self, name, months)
        for name in ("ignored", "categorical"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.text not in TEXT_ENCODINGS:
            raise ValueError(f"text must be one of {TEXT_ENCODINGS}, not {self.text!r}")

    @classmethod
    def covering(cls, feature_sets: Collection[Self]) -> Self:
        """Return a superset of the time series features in `feature_sets`, so they can share one feature table."""
        return cls(
            lags=tuple(lag for features in feature_sets for lag in features.lags),
            windows=tuple(
                window for features in feature_sets for window in features.windows
            ),
            lagged_price=any(features.lagged_price for features in feature_sets),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for squared-error gradient boosting. A depth of 5 gives trees of up to 32 leaves."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        _require_positive(**asdict(self))


@dataclass(frozen=True)
class Experiment:
    """All settings that determine an experiment's result.

    `learner` may also be any Spark ML estimator or pipeline that reads `features` and `label` and writes `prediction`.
    `encoding` selects the categorical encoding; `all_categorical` treats numeric inputs as unordered categories too.
    With `full_grid`, every series starts at the first month of history, regardless of when it first sold.
    """

    calendar: Calendar = Calendar()
    folds: FoldPlan = FoldPlan()
    features: FeatureSet = FeatureSet()
    learner: BoostedTrees | Estimator = BoostedTrees()
    all_categorical: bool = False
    full_grid: bool = False
    seed: int = DEFAULT_SEED
    importance_sample: int = 5000
    series: Series = Series()
    encoding: str = "level_means"

    def __post_init__(self) -> None:
        if self.encoding not in CATEGORY_ENCODINGS:
            raise ValueError(
                f"encoding must be one of {CATEGORY_ENCODINGS}, not {self.encoding!r}"
            )
        if not -(2**63) <= self.seed < 2**63:
            raise ValueError("seed must be a 64-bit integer")

    def backtest_folds(self) -> list[Fold]:
        """Return the backtest folds, validated against the calendar."""
        return self.folds.within(self.calendar)

    def first_fold(self) -> Fold:
        """Return the first fold without validating the later folds against the calendar."""
        return replace(self.folds, count=1).within(self.calendar)[0]

    def final_fold(self) -> Fold:
        """Return the final refit fold, which predicts the forecast month."""
        return self.folds.final(self.calendar)

    def to_json(self) -> str:
        """Serialize the settings to JSON. A learner other than `BoostedTrees` isn't serializable and becomes null."""
        return json.dumps(
            asdict(
                self
                if isinstance(self.learner, BoostedTrees)
                else replace(self, learner=None)
            )
        )

    @classmethod
    def from_json(
        cls, json_str: str, fallback_learner: BoostedTrees | Estimator = BoostedTrees()
    ) -> Self:
        """Deserialize the output of `to_json`, using `fallback_learner` if no learner was serialized."""
        values = json.loads(json_str)
        field_types = {
            "calendar": Calendar,
            "folds": FoldPlan,
            "features": FeatureSet,
            "series": Series,
        }
        nested_settings = {
            name: field_type(**values.get(name, {}))
            for name, field_type in field_types.items()
        }
        nested_settings["learner"] = (
            BoostedTrees(**values["learner"]) if values["learner"] else fallback_learner
        )
        return cls(**values | nested_settings)
