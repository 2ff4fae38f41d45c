"""Efficient transfer and binning of features for the tasks that train or apply trees.

Row-level features are sent unbinned, and each task bins a whole batch at once. They are packed into two array columns
because Spark recomputes the size of every column in a batch after each row. Term features are binned once per name and
joined to the rows as a compact binary value, so tasks do not need to decode them row by row.
"""

import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from shelfcast.models.encoding import PART, InputEncoding
from shelfcast.models.histograms import Bins, Group

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NumericBinReader(NamedTuple):
    """Bins the feature at index `place` of the numeric array."""

    place: int
    bins: Bins

    def read(
        self,
        numeric_values: np.ndarray,
        levels: np.ndarray,
        term_arrays: Sequence[pa.Array],
    ) -> np.ndarray:
        return self.bins.of(numeric_values[:, self.place])


class CategoricalBinReader(NamedTuple):
    """Bins the feature at index `place` of the level array. `bins` has a row per `known` level and a fallback row."""

    place: int
    known: np.ndarray
    bins: np.ndarray

    def read(
        self,
        numeric_values: np.ndarray,
        levels: np.ndarray,
        term_arrays: Sequence[pa.Array],
    ) -> np.ndarray:
        level_indices = (
            pc.index_in(levels[:, self.place], pa.array(self.known))
            .fill_null(len(self.known))
            .to_numpy()
        )
        return self.bins.take(level_indices * self.bins.shape[1] + levels[:, -1])


class TermBinReader(NamedTuple):
    """Reads the binned term column at index `place`, dictionary-encoding it to deduplicate repeated names."""

    place: int

    def read(
        self,
        numeric_values: np.ndarray,
        levels: np.ndarray,
        term_arrays: Sequence[pa.Array],
    ) -> pa.Array:
        return term_arrays[self.place].dictionary_encode()


class BinReader(NamedTuple):
    """Converts batches of the columns from `prepare_binning_columns` into bin indices for all features."""

    readers: list[NumericBinReader | CategoricalBinReader | TermBinReader]
    bin_type: np.dtype

    def read(self, batch: Sequence[pa.Array]) -> list[np.ndarray | pa.Array]:
        """Bin a batch, reducing it to about one byte per row per reader."""
        numeric_values, levels = (
            column.flatten().to_numpy().reshape(len(column), -1) for column in batch[:2]
        )
        return [
            reader.read(numeric_values, levels, batch[2:]) for reader in self.readers
        ]

    def groups(self, batches: Sequence[list[np.ndarray | pa.Array]]) -> list[Group]:
        """Concatenate the batches returned by `read` into one group per reader."""
        return [self._group(chunks) for chunks in zip(*batches)]

    def _group(self, chunks: Sequence[np.ndarray | pa.Array]) -> Group:
        if isinstance(chunks[0], np.ndarray):
            bin_indices = np.concatenate(chunks)
            return (
                bin_indices,
                np.arange(int(bin_indices.max(initial=0)) + 1).astype(
                    bin_indices.dtype
                )[:, None],
            )
        dict_array = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        bin_table = np.frombuffer(
            b"".join(dict_array.dictionary.to_pylist()), self.bin_type
        )
        return dict_array.indices.to_numpy(), bin_table.reshape(
            len(dict_array.dictionary), -1
        )


def prepare_binning_columns(
    df: DataFrame,
    encoding: InputEncoding,
    name_tables: Sequence[DataFrame],
    bins: Sequence[Bins],
) -> tuple[DataFrame, list[Column], BinReader]:
    """Return the DataFrame with the required joins, the columns to send to tasks, and the reader that bins them.

    The columns are an array of numeric values, an array of categorical levels followed by `PART`, and one binary
    column of binned terms for each name table group.
    """
    bin_type = np.min_scalar_type(
        max((len(feature_bins.points) for feature_bins in bins), default=0)
    )

    def bin_to_bytes(feature_indices: range, flat_values: np.ndarray) -> list[bytes]:
        values_by_feature = zip(
            feature_indices, flat_values.reshape(-1, len(feature_indices)).T
        )
        return [
            row.tobytes()
            for row in np.array(
                [bins[idx].of(values) for idx, values in values_by_feature], bin_type
            ).T
        ]

    def bin_terms(feature_indices: range, values_col: Column) -> Column:
        @arrow_udf("binary")
        def bin_terms_udf(terms: pa.Array) -> pa.Array:
            return pa.array(
                bin_to_bytes(feature_indices, terms.flatten().to_numpy()), pa.binary()
            )

        return bin_terms_udf(values_col)

    def register_feature(
        idx: int, expression: str
    ) -> NumericBinReader | CategoricalBinReader:
        if encoding.inputs[idx] not in encoding.task_levels:
            numeric_exprs.append(expression)
            return NumericBinReader(len(numeric_exprs) - 1, bins[idx])
        level_exprs.append(expression)
        known_levels, values_by_part = encoding.task_levels[encoding.inputs[idx]]
        return CategoricalBinReader(
            len(level_exprs) - 1, known_levels, bins[idx].of(values_by_part)
        )

    df, input_groups = encoding.runs(df, name_tables, encoding.task_levels)
    numeric_exprs = []
    level_exprs = []
    term_cols = []
    readers = []
    for group in input_groups:
        if group.table is None:
            readers += map(register_feature, group.places, group.expressions)
        else:
            df, binned_terms = group.attach(df, bin_terms(group.places, group.numbers))
            term_cols.append(
                coalesce(
                    binned_terms,
                    lit(bin_to_bytes(group.places, np.array(group.fallbacks))[0]),
                )
            )
            readers.append(TermBinReader(len(term_cols) - 1))
    exprs_by_type = {
        "double": numeric_exprs,
        "bigint": [*level_exprs, f"bigint({PART})"],
    }
    array_cols = [
        expr(f"cast(array({', '.join(exprs)}) AS array<{sql_type}>)")
        for sql_type, exprs in exprs_by_type.items()
    ]
    return df, array_cols + term_cols, BinReader(readers, bin_type)


def with_column_from_bins(
    df: DataFrame,
    encoding: InputEncoding,
    name_tables: Sequence[DataFrame],
    bins: Sequence[Bins],
    output_col: str,
    compute_fn: Callable[[Callable[[int], np.ndarray]], np.ndarray | float],
) -> DataFrame:
    """Add `output_col` by calling `compute_fn` per batch with a function that maps a feature index to its bins."""
    joined_df, columns, reader = prepare_binning_columns(
        df, encoding, name_tables, bins
    )

    @arrow_udf("double")
    def compute_udf(*batch: pa.Array) -> pa.Array:
        lookups = [
            (feature_bins, indices)
            for indices, table in reader.groups([reader.read(batch)])
            for feature_bins in table.T
        ]
        return pa.array(
            np.zeros(len(batch[0]))
            + compute_fn(cache(lambda idx: np.take(*lookups[idx])))
        )

    return joined_df.select(*df.columns, compute_udf(*columns).alias(output_col))
