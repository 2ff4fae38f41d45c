"""Save and load fitted forecasters so that other jobs can score without retraining."""

import json
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.encoding import InputEncoding
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.frames import create_literal_df
from shelfcast.settings import Experiment
from shelfcast.sources import files
from shelfcast.sources.store import publish, read_published

_MANIFEST_SCHEMA = "parts string, experiment string, train_rows bigint, inputs array<string>, sizes string, overall_mean double"


def save_forecaster(
    forecaster: Forecaster, experiment: Experiment, output_dir: str, name: str
) -> None:
    """Write the encoding, model, input column names and experiment settings to `models/<name>`.

    The manifest that points to the other artifacts is written last, so readers never see a partially written model.
    """
    encoding = forecaster.encoding
    parts_dir_name = f"parts-{uuid.uuid4().hex}"
    parts_path = files.join(output_dir, "models", name, parts_dir_name)
    encoding.levels.write.parquet(files.join(parts_path, "levels"))
    if forecaster.model is not None:
        PipelineModel([forecaster.model]).save(files.join(parts_path, "model"))
    encoding_metadata = (
        list(encoding.inputs),
        json.dumps(encoding.sizes),
        encoding.overall_mean,
    )
    manifest = [
        (
            parts_dir_name,
            experiment.to_json(),
            forecaster.train_rows,
            *encoding_metadata,
        )
    ]
    publish(
        create_literal_df(encoding.levels.sparkSession, manifest, _MANIFEST_SCHEMA),
        output_dir,
        "models",
        name,
    )


class StoredForecaster:
    """A handle to the latest model that `save_forecaster` wrote under the given name."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str) -> None:
        self._spark = spark
        self._manifest = read_published(spark, output_dir, "models", name).first()
        self._folder = files.join(output_dir, "models", name, self._manifest["parts"])

    @property
    def experiment(self) -> Experiment:
        """The settings used for training. Features for scoring must be built with the same settings."""
        return Experiment.from_json(self._manifest["experiment"])

    def load(self, name_tables: Sequence[DataFrame] = ()) -> Forecaster:
        """Load the forecaster with term features from `name_tables`. It rejects data missing an input column."""
        train_rows, inputs, sizes = (
            self._manifest[field] for field in ("train_rows", "inputs", "sizes")
        )
        levels = self._spark.read.parquet(files.join(self._folder, "levels"))
        model = (
            PipelineModel.load(files.join(self._folder, "model"))
            if train_rows
            else None
        )
        encoding_type = self.experiment.encoding
        overall_mean = self._manifest["overall_mean"]
        encoding = InputEncoding(
            inputs, json.loads(sizes), encoding_type, overall_mean, levels
        )
        return Forecaster(encoding, model, train_rows, name_tables)
