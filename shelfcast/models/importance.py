"""Permutation importance: the drop in a model's score when one input is shuffled across rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    row_number,
    transform,
    var_pop,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import is_non_constant
from shelfcast.models.encoding import ENCODED
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.features import ROW_KEY
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.sampling import sample_by_key
from shelfcast.scratch import materialize


def compute_permutation_importance(
    forecaster: Forecaster, df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Compute each `input`'s `score_drop` in R squared of `y` over a uniform sample of `n_scored` rows.

    A random permutation pairs each sampled row with a donor row, whose values are substituted one input at a time.
    Inputs are encoded independently, so substituting the encoded value is equivalent to substituting the raw value.
    Substitutions that leave a row unchanged cannot affect the score and are skipped, which covers most of them for
    sparse inputs. The drop is null if `y` is constant in the sample.
    """
    squared_error = F.pow(col("prediction") - col("y"), 2)
    baseline_df = forecaster.score(
        forecaster.encode(
            sample_by_key(df.dropna(subset="y"), ROW_KEY, sample_size, seed)
        )
    )
    # These two unpartitioned windows are bounded by the sample size.
    position_cols = {
        name: row_number().over(
            Window.orderBy(xxhash64(lit(name), lit(seed), *ROW_KEY), *ROW_KEY)
        )
        for name in ("place", "donor_place")
    }
    sample_df = materialize(
        baseline_df.withColumns(position_cols).select(
            ENCODED, "y", squared_error.alias("own_error"), *position_cols
        )
    )
    n_scored, variance = sample_df.agg(
        count("*"), when(is_non_constant(col("y")), var_pop("y"))
    ).first()

    spark = df.sparkSession
    input_no = col("input_no")
    donor_value = col("donated")
    donors_df = sample_df.select(
        col("place").alias("donor_place"), col(ENCODED).alias("donor")
    )
    paired_df = sample_df.join(donors_df, "donor_place").repartition(
        spark.sparkContext.defaultParallelism, "place"
    )
    exploded_df = paired_df.select(
        "*", posexplode("donor").alias("input_no", "donated")
    )
    permuted_inputs = transform(
        ENCODED, lambda value, idx: when(idx == input_no, donor_value).otherwise(value)
    )
    permuted_df = forecaster.score(
        exploded_df.filter(donor_value != col(ENCODED)[input_no]).withColumn(
            ENCODED, permuted_inputs
        )
    )
    added_error_df = permuted_df.groupBy(input_no).agg(
        F.sum(squared_error - col("own_error")).alias("added_error")
    )

    inputs_df = create_literal_df(
        spark, enumerate(forecaster.encoding.inputs), "input_no int, input string"
    )
    score_drop = coalesce("added_error", lit(0.0)) / (
        lit(variance).cast("double") * n_scored
    )
    return inputs_df.join(added_error_df, "input_no", "left").select(
        "input",
        lit(n_scored).cast("bigint").alias("n_scored"),
        score_drop.alias("score_drop"),
    )
