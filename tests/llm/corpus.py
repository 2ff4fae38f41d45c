"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators.frames import create_literal_df

SYLLABLES = "ta ke ri mo lu san ver on el is pra do".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "naïve café ß İ",
    "日本語のテキスト 𝒜 😀",
]
EDGE_CASE_TEXTS += ["a\0b\u00a0c\u2028d\x85e\x1cf", "\ufeffmark"]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
block bucket row key count size hash node tile place part version chunk kept quality counts carried n_words secrets
spans window start values terms toxic score gram symbols known rare group ids pieces text_hash item_id component_id
vector whitened deviation task serial length piece tree member order position proof root levels entries
""".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` words replaced at random."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(SYLLABLES)
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence[object]],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that every operator must ignore or pass through."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
