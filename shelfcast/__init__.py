"""Retail demand analytics and forecasting on Apache Spark."""

from shelfcast.settings import (
    BoostedTrees,
    Calendar,
    Experiment,
    FeatureSet,
    FoldPlan,
    Series,
)

__all__ = ["BoostedTrees", "Calendar", "Experiment", "FeatureSet", "FoldPlan", "Series"]
