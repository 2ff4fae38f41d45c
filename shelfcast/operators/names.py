"""Text features derived from the English names of shops and categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.operators import terms
from shelfcast.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps one of the panel's id columns to names."""

    label: str
    table: str
    id_column: str
    name_column: str

    @property
    def english_table(self) -> str:
        return f"{self.table}_en"

    @property
    def english_column(self) -> str:
        return f"{self.name_column}_en"

    @property
    def feature_prefix(self) -> str:
        return f"{self.english_column}_"


SHOPS = Dimension("shop", "shops", "shop_id", "shop_name")
CATEGORIES = Dimension(
    "category", "item_categories", "item_category_id", "item_category_name"
)
DIMENSIONS = (SHOPS, CATEGORIES)


def build_name_matrix(
    dimension: Dimension, texts: DataFrame, term_values: DataFrame
) -> DataFrame:
    """Build a document-term matrix with one row per dimension id and one column per term in `term_values`."""
    matrix = terms.build_term_matrix(texts, term_values, dimension.feature_prefix)
    return matrix.withColumnRenamed("doc_id", dimension.id_column)


def build_name_features(
    dimension: Dimension, texts: DataFrame, encoding: str
) -> DataFrame:
    """Encode `texts` and materialize the `build_name_matrix` result, since every fit and prediction joins it."""
    return materialize(
        build_name_matrix(
            dimension, texts, materialize(terms.encode_texts(texts, encoding))
        )
    )
