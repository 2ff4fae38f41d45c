"""Tests for the query plan produced by applying a fitted encoding."""

import re

from shelfcast.models import encoding
from shelfcast.operators.features import FeatureTable
from tests.support import get_executed_plan


def test_fold_specific_values_appear_only_in_array_literals(spark, monkeypatch):
    monkeypatch.setattr(encoding, "FEW_LEVELS", 3)
    df = spark.range(60).selectExpr("id % 3 AS few", "id % 7 AS many", "id / 60 AS y")
    examples = df.selectExpr("*", "1L AS weight", "int(many % 5) AS part")
    fitted = encoding.InputEncoding.fit(
        FeatureTable(df), examples, ["few", "many"], "level_means", 0.4321
    )
    plan = get_executed_plan(fitted.transform(df))
    assert "0.4321" in plan and "0.4321" not in re.sub(r"\[[-0-9.,E]+\]", "", plan)
