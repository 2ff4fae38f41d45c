"""Quality filtering by weak supervision, in column expressions alone.

Rules vote on each document or abstain. A label model learns from the whole corpus how far to trust each, and its
posterior decides, so one odd statistic no longer costs a good document. The corpus is scanned twice and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    crc32,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.expressions import bind_once, total
from shelfcast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

# These spans add up to one less than the window. The multiplier keeps a 32-bit hash within 63 bits after all of them.
_DOUBLING_SPANS = [1, 2, 4]
_HASH_MULTIPLIER = 1021

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_ALPHANUMERIC_WORD_PATTERN = r"\s[^\s\p{L}\p{N}]++(?!\S)"


@dataclass(frozen=True)
class QualityRule:
    """Votes on the ratio of two `text_statistics`: bad above `bad_above`, and good up to `good_up_to`, if given."""

    name: str
    part: str
    whole: str
    bad_above: float
    good_up_to: float | None = None

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(ratio > self.bad_above, BAD)
            .when(ratio <= lit(self.good_up_to), GOOD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", bad_above=0.1, good_up_to=0.02),
    QualityRule(
        "punctuation", "n_marks", "word_chars", bad_above=0.15, good_up_to=0.08
    ),
    QualityRule("shouting", "n_capitals", "word_chars", bad_above=0.3, good_up_to=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", bad_above=0.2),
    QualityRule("digits", "n_digits", "word_chars", bad_above=0.3),
    QualityRule(
        "letterless_words",
        "n_letterless_words",
        "n_words",
        bad_above=0.2,
        good_up_to=0.02,
    ),
    QualityRule("long_words", "word_chars", "n_words", bad_above=12),
    QualityRule("short_words", "n_words", "word_chars", bad_above=1 / 3),
    QualityRule(
        "stutter", "n_stutter_words", "n_words", bad_above=0.2, good_up_to=0.05
    ),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", bad_above=0.3),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """For each row: `doc_id`, its `text_statistics`, `base_failed`, `quality` and `kept`.

    `quality` is the posterior probability of a good document under `model`, by default `fit_quality_model` of `docs`.
    A document is kept if that reaches `min_probability` and it has not `base_failed`, by having fewer than `MIN_WORDS`
    words or more than `MAX_REPEATED_PERCENT` of them in repeated windows.

    A null text has no words, and fails. Texts of any length are measured whole. Repeated rows and rows with a null id
    each get their own result. Other columns are ignored, and an empty table gives an empty result.
    """
    return _with_quality_scores(docs, col("doc_id"), rules, min_probability, model)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `score_quality` keeps."""
    return (
        _with_quality_scores(
            docs, struct("*").alias("row"), rules, min_probability, model
        )
        .filter("kept")
        .select("row.*")
    )


def fit_quality_model(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """The weights and accuracies of the rules, in their order, estimated from their votes on all of `docs`."""
    measured = docs.select(
        inline(array(compute_text_statistics(sanitize_text(), with_repeats=False)))
    )
    return fit_label_model(measured, [rule.vote() for rule in rules])


def compute_text_statistics(text: Column, with_repeats: bool = True) -> Column:
    """A struct of counts over a non-null text, whose words are separated by ASCII white space.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols` (any of `#*$%&|<>`), `n_marks` (neither letter nor digit), `n_capitals`, `n_digits`, `n_exclamations`;
    - `n_lines` that have a word, and `n_dup_lines`, those equal to an earlier one;
    - `n_letterless_words`, without letter or digit, and `n_stutter_words`, equal to the word before;
    - if `with_repeats`, the costly `n_repeat_words`, which no rule votes on.
    """

    def measure(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        unusual = parts["unusual"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_characters(unusual, r"#*$%&|<>"),
            "n_marks": length(unusual) - _count_characters(unusual, r"\p{L}\p{N}"),
            "n_capitals": _count_characters(unusual, r"\p{Lu}"),
            "n_digits": _count_characters(unusual, r"\p{N}"),
            "n_exclamations": _count_characters(unusual, "!"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_letterless_words": parts["letterless"],
            "n_stutter_words": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            **({"n_repeat_words": count_repeated_words(words)} if with_repeats else {}),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def split(text: Column) -> Column:
        return struct(
            _split_words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
                "lines"
            ),
            regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("unusual"),
            regexp_count(
                concat(lit(" "), text), lit(_NON_ALPHANUMERIC_WORD_PATTERN)
            ).alias("letterless"),
        )

    return bind_once(bind_once(text, split), measure)


def count_repeated_words(words: Column) -> Column:
    """How many of the `words` lie in a window of `REPEAT_WINDOW` that comes twice or more, the first time included."""
    width = REPEAT_WINDOW

    def covered(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, at: least(get(starts, at + 1) - start, lit(width))
            )
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["text"].isin(
                get(windows, at - 1)["text"], get(windows, at + 1)["text"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, width), " ").alias("text"),
            start.alias("start"),
        )

    def widen(hashes: Column, span: Column) -> Column:
        later = F.slice(hashes, span + 1, size(hashes))
        return transform(
            later,
            lambda second, at: hashes[at] * (_HASH_MULTIPLIER - span * span) + second,
        )

    # Hashes of windows, doubled in width at each step, show that most texts have no repeat and spare them the sort.
    word_hashes = transform(words, lambda word: crc32(word.cast("binary")))
    hashes = aggregate(lit(_DOUBLING_SPANS), word_hashes, widen)
    n_windows = size(words) - width + 1
    repeated = bind_once(
        sort_array(transform(sequence(lit(1), n_windows), window)), repeated_starts
    )
    is_unique = (n_windows <= 1) | (size(array_distinct(hashes)) == n_windows)
    return when(is_unique, 0).otherwise(bind_once(repeated, covered))


def _with_quality_scores(
    docs: DataFrame,
    carried: Column,
    rules: Sequence[QualityRule],
    min_probability: float,
    model: LabelModel | None,
) -> DataFrame:
    model = model or fit_quality_model(docs, rules)
    # A generator computes the counts once; as a projection they would be copied into every filter on them.
    measured = docs.select(
        carried, inline(array(compute_text_statistics(sanitize_text())))
    )
    n_words = col("n_words")
    verdicts = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
        "quality": model.probability([rule.vote() for rule in rules]),
    }
    judged = measured.withColumns(verdicts)
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))
