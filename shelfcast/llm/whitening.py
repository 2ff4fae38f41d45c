"""PCA whitening of embeddings using an exact covariance matrix.

Embeddings are quantized to an integer grid. Each task computes exact cross-products from its vectors' bit planes, and
Spark sums them as integers, so the fit is independent of partitioning and of the data's offset from zero. Vectors are
never shuffled, and the amount of data collected or sent to tasks depends only on the number of dimensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, greatest, least, lit, transform

from shelfcast.llm.arrays import expand_ranges, build_list_array
from shelfcast.llm.bit_planes import Moments
from shelfcast.llm.corpus import configure_arrow_batch_size

MAX_STEPS = 1 << 60
"""Values are clipped to this many grid steps from zero so that their differences fit in 64 bits."""

# Tasks split their partial sums into digits of this many bits so that Spark can add them without overflow.
_DIGIT_BITS = 32
_DEVIATION_TYPE = pa.decimal128(38)


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value x to the integer floor(`scale` * x) + `origin`."""

    scale: float = 65536.0
    origin: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.scale < math.inf and abs(self.origin) <= MAX_STEPS):
            raise ValueError(
                "scale must be positive and finite, and origin within MAX_STEPS of 0"
            )

    def vectors(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id` and the quantized `vector` for each row whose `embedding` is non-null and entirely finite."""

        def quantize(value: Column) -> Column:
            steps = least(
                greatest(value * self.scale, lit(-float(MAX_STEPS))),
                lit(float(MAX_STEPS)),
            )
            return floor(steps) + self.origin

        values = col("embedding").cast("array<double>")
        valid_embeddings = embeddings.filter(
            forall(values, lambda value: F.abs(value) < math.inf)
        )
        return valid_embeddings.select(
            col("vec_id").cast("bigint"), transform(values, quantize).alias("vector")
        )

    def steps(self, vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
        """Convert quantized vectors to a matrix of offsets from the origin, zero-padding shorter vectors."""
        sizes = pc.list_value_length(vectors).to_numpy()
        max_size = int(sizes.max(initial=0))
        if dimensions is not None and max_size > dimensions:
            raise ValueError(
                f"a vector has {max_size} entries, but the whitening was fitted to {dimensions}"
            )
        matrix = np.zeros((len(vectors), dimensions or max_size), np.int64)
        matrix[expand_ranges(sizes)] = pc.list_flatten(vectors).to_numpy() - self.origin
        return matrix


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to `count` vectors whose offsets from the grid origin sum to `sums`.

    The columns of `axes` are the leading unit eigenvectors of the population covariance, signed so that each one's
    largest-magnitude entry is positive. `variances` holds the eigenvalues in descending order, with those within
    rounding error of zero set to 0.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or 0 if all vectors are identical."""
        return (self.variances / (self.total_variance or 1.0)).tolist()

    def apply(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened rows of a `QuantizationGrid.steps` matrix and their exact sums of (count * x - sums) ** 2."""
        count = max(self.count, 1)
        # Subtract the integer part of the mean in integer arithmetic, so a large mean doesn't cause precision loss.
        centered = steps - (self.sums // count).astype(np.int64)
        remainder = self.sums % count
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros_like(self.variances),
            where=self.variances > 0,
        )
        whitened = (centered - (remainder / count).astype(float)) @ (self.axes * scales)

        max_abs = int(np.abs(centered).max(initial=0))
        exact_dtype = (
            np.int64
            if max_abs * max(max_abs, count) * len(remainder) < 1 << 63
            else object
        )
        centered = centered.astype(exact_dtype)
        squared_norms = (centered * centered).sum(axis=1).astype(object)
        cross_terms = (centered @ remainder.astype(exact_dtype)).astype(object)
        return whitened, count * (count * squared_norms - 2 * cross_terms) + sum(
            remainder * remainder
        )


def fit_whitening(
    embeddings: DataFrame, components: int, grid: QuantizationGrid = QuantizationGrid()
) -> WhiteningModel:
    """Fit up to `components` principal axes to all rows of `embeddings` (`vec_id`, `embedding`) in a single pass.

    Rows whose embedding is null or contains a null, NaN or infinity are dropped. Shorter embeddings, including empty
    ones, are zero-padded. Rows are not deduplicated, regardless of id. For equal eigenvalues, the choice of orthonormal
    axes is arbitrary but deterministic. Other columns are ignored, and empty input produces no components.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    moments = compute_exact_moments(grid.vectors(embeddings), grid)
    covariance = (moments.scatter() / max(moments.count, 1) ** 2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    variances, axes = (
        np.where(variances > tolerance, variances, 0)[::-1][:components],
        axes[:, ::-1][:, :components],
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return WhiteningModel(
        grid,
        moments.count,
        moments.sums,
        axes * signs,
        variances,
        float(np.trace(covariance)),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return `vec_id`, the `whitened` array and `deviation` for each row that `fit_whitening` would accept.

    Zero-variance components are set to 0. `deviation` is the exact squared distance from the mean in grid steps,
    multiplied by the squared count, or null if it exceeds 38 digits. An embedding longer than the fitted dimension
    raises an error. Duplicate rows and rows with a null id each produce an output row. Other columns are ignored, and
    empty input produces empty output.
    """

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, deviations = model.apply(
                model.grid.steps(batch["vector"], len(model.sums))
            )
            nullable_deviations = [
                deviation if deviation < 10**_DEVIATION_TYPE.precision else None
                for deviation in deviations
            ]
            whitened_array = build_list_array(
                whitened.ravel(), np.full(len(batch), whitened.shape[1])
            )
            yield batch.set_column(1, "whitened", whitened_array).append_column(
                "deviation", pa.array(nullable_deviations, _DEVIATION_TYPE)
            )

    configure_arrow_batch_size(embeddings.sparkSession)
    schema = f"vec_id bigint, whitened array<double>, deviation decimal({_DEVIATION_TYPE.precision})"
    return model.grid.vectors(embeddings).mapInArrow(whiten_batches, schema)


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the identity and the covariance of all rows output by `whiten`.

    The error is near 0 on the training data and measures drift on other data. Zero-variance components are excluded,
    and empty input returns 0.
    """
    size = len(model.variances) + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            rows = (
                pc.list_flatten(batch["whitened"])
                .to_numpy()
                .reshape(len(batch), size - 1)
            )
            rows = np.insert(rows, 0, 1, axis=1)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_sums = whitened.select("whitened").mapInArrow(
        compute_gram_matrix, "cell bigint, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((size, size))
    gram.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    if not gram[0, 0]:
        return 0.0
    means = gram / gram[0, 0]
    errors = (
        means[1:, 1:]
        - np.outer(means[0, 1:], means[0, 1:])
        - np.diag(model.variances > 0)
    )
    return float(np.abs(errors).max(initial=0))


def compute_exact_moments(vectors: DataFrame, grid: QuantizationGrid) -> Moments:
    """Compute the exact moments of the output of `QuantizationGrid.vectors` about the grid origin.

    Each task emits only the upper triangle of its moment matrix, regardless of its row count.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = sum(
            (Moments.of(grid.steps(batch["vector"])) for batch in batches),
            Moments.zero(),
        ).matrix
        row_idx, col_idx = np.triu_indices(len(matrix))
        signs = np.sign(matrix[row_idx, col_idx])
        magnitudes = np.abs(matrix[row_idx, col_idx])
        for shift in range(0, max(magnitudes).bit_length(), _DIGIT_BITS):
            digits = (signs * ((magnitudes >> shift) % (1 << _DIGIT_BITS))).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "i": row_idx,
                    "j": col_idx,
                    "place": np.full(len(row_idx), shift),
                    "digit": digits,
                }
            )

    configure_arrow_batch_size(vectors.sparkSession)
    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_moments, "i bigint, j bigint, place bigint, digit bigint"
    )
    totals = partial_sums.groupBy("i", "j", "place").agg(F.sum("digit")).toArrow()
    row_idx, col_idx, shifts, digits = (column.to_numpy() for column in totals.columns)
    moments = Moments.zero(int(col_idx.max(initial=0)))
    np.add.at(
        moments.matrix,
        (row_idx, col_idx),
        digits.astype(object) << shifts.astype(object),
    )
    moments.matrix[col_idx, row_idx] = moments.matrix[row_idx, col_idx]
    return moments
