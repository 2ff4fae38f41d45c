"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from shelfcast.llm import jobs
from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows, run_duckdb_query

TEMPLATE = (
    "{} walks {} {} to the market and buys some apples for {} each. "
    "Then {} gives half of them to {}, who lives {} {} away. "
    "How far does {} walk, and what does {} owe?"
)
QUESTION = TEMPLATE.format(
    "Tom", 3, "miles", "$1.50", "Tom", "Mary", 7, "miles", "Tom", "Mary"
)
SHORT = "Which planet has the most moons?"
GERMAN = "Die Straße ist groß und weiß, aber niemand weiß wohin sie führt"
ITEMS = [(1, QUESTION), (1, QUESTION), (2, SHORT), (None, GERMAN)]
ITEMS += [(4, "Yes."), (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9")]


def benchmark(spark, items=ITEMS):
    return table(spark, items, "item_id bigint, text string")


def test_matches_only_copies_and_consistent_variants(spark):
    rng = random.Random(1)
    texts = [
        QUESTION,
        QUESTION.upper().replace(" ", "!! \n"),
        TEMPLATE.format(
            "Zoë", "twelve", "km", "€2,000", "Zoë", "Raj", 0.5, "km", "Zoë", "Raj"
        ),
        QUESTION.replace("market", "big shop"),
        SHORT.lower(),
        GERMAN.upper(),
        TEMPLATE.format(
            "Ann", 3, "miles", "$1.50", "Bob", "Cy", 7, "hours", "Dee", "Eve"
        ),
        "to the market and buys some apples for nothing",
        "Yes. 9 8 7 6 5 4 3 2 1",
    ]
    docs = [
        (i, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for i, text in enumerate(texts)
    ]
    matches = find_benchmark_items(table(spark, docs), benchmark(spark)).collect()
    expected = [(0, 1, True, 0), (1, 1, True, 0), (2, 1, True, 7), (3, 1, False, 0)]
    expected += [(4, 2, True, 0), (5, None, True, 0)]
    assert_rows(
        [
            (row.doc_id, row.item_id, row.coverage == 1, row.changed_slots)
            for row in matches
        ],
        expected,
    )


def test_matches_copies_and_variants_of_short_and_numeric_items(spark):
    rng = random.Random(3)
    items = [
        "What is 1234 times 5678?",
        "What is the mean of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39?",
    ]
    items += ["Convert 5 km to miles.", "2 3 5 7 11 13 17 19 23 29"]
    items += ["Solve 48213 * 90177", "Define deoxyribonucleic acid."]
    variants = [
        "What is 2 times 3?",
        "What is the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10?",
        "Convert 9 kg to pounds.",
    ]
    texts = [*items, *(item.upper() for item in items), *variants]
    texts += ["Solve 1 2", "Take deoxyribonucleic acid.", "3 5 8 13"]
    docs_df = table(
        spark,
        [
            (i, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
            for i, text in enumerate(texts)
        ],
    )
    expected = [(i, i % 6, 1.0, 0) for i in range(12)] + [
        (12, 0, 1.0, 2),
        (13, 1, 1.0, 1),
        (14, 2, 1.0, 3),
    ]
    assert_rows(
        find_benchmark_items(docs_df, benchmark(spark, list(enumerate(items)))).drop(
            "text_hash"
        ),
        expected,
    )


def test_handles_multiword_values_merged_names_nouns_and_common_phrases(spark):
    template = (
        "{0} has {1} apples and gives {2} to {3}. How many apples does {0} have left?"
    )
    items = [
        template.format("Tom", 3, 2, "Mary"),
        "Wie hoch ist der Berg in Tirol?",
        "From 3 to 5",
    ]
    leaked = [
        template.format("Ann", 90, "twenty-five", "Bob Lee"),
        "Wie hoch ist der Berg in Bayern?",
        "from 3 to 5",
    ]
    clean = [
        template.format("Ann", 4, 4, "Ann"),
        "Wie hoch ist der Preis in Berlin?",
        "From 9 to 17",
        "to from " * 3000,
    ]
    docs_df = table(spark, enumerate(leaked + clean))
    flagged_df = flag_contaminated(
        docs_df, benchmark(spark, list(enumerate(items * 2)))
    )
    # Each item appears twice; coverage ties are broken by the highest item ID.
    assert_rows(
        flagged_df.filter("contaminated").select("doc_id", "n_items", "item_id"),
        [(0, 2, 3), (1, 2, 4), (2, 2, 5)],
    )


def test_coverage_of_random_variants_matches_brute_force(spark):
    rng = random.Random(4)
    vocabulary = {
        "word": [
            word.lower().strip(".") + "x" for word in generate_text(rng, 300).split()
        ],
        "number": [*map(str, range(100, 130)), "twenty-five", "two hundred", "1, 2, 4"],
        "unit": ["km", "miles", "hours", "%"],
        "name": ["Ann", "Bob", "Cy", "Dee Dee", "Eve-Marie", "Raj", "Zoë", "Tom Lee"],
    }

    def generate_question() -> list[tuple[str, str]]:
        slots = [
            (kind, value)
            for kind in ("number", "unit", "name")
            for value in rng.sample(vocabulary[kind], 2)
        ]
        words = [
            ("word", word)
            for word in rng.choices(vocabulary["word"], k=rng.randint(6, 24))
        ]
        return [
            rng.choice(slots) if i % 3 == 1 else word for i, word in enumerate(words)
        ]

    def generate_variant(
        item: list[tuple[str, str]], n_edits: int
    ) -> list[tuple[str, str]]:
        substitutions = {
            kind: dict(zip(values, rng.sample(values, len(values))))
            for kind, values in vocabulary.items()
        }
        variant = [
            (kind, value if kind == "word" else substitutions[kind][value])
            for kind, value in item
        ]
        for i in rng.sample(range(len(item)), n_edits):
            variant[i] = item[i][0], rng.choice(vocabulary[item[i][0]])
        return generate_question() + [("word", "x")] + variant

    def to_text(tokens) -> str:
        return " ".join(value for _, value in tokens)

    items = [generate_question() for _ in range(12)]
    docs = [
        generate_variant(item, n_edits)
        for n_edits in (0, 0, 0, 1, 1, 2, 5)
        for item in items
    ]
    expected = []
    for doc_id, item_id in (
        (doc_id, item_id)
        for doc_id in range(len(docs))
        for item_id in range(len(items))
    ):
        word_counts = [len(re.findall(r"\w+|%", value)) for _, value in items[item_id]]
        n_covered = sum(
            word_counts[i]
            for i in brute_force.compute_template_coverage(items[item_id], docs[doc_id])
        )
        if n_covered >= 13 or n_covered / sum(word_counts) >= 0.7:
            expected.append((doc_id, item_id, n_covered / sum(word_counts)))
    benchmark_df = benchmark(spark, enumerate(map(to_text, items)))
    matches_df = find_benchmark_items(
        table(spark, enumerate(map(to_text, docs))), benchmark_df
    )
    assert_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)
    assert expected[:36] == [
        (doc_id, doc_id % 12, 1.0) for doc_id in range(36)
    ] and 36 < len(expected) < len(docs)


def test_unchanged_number_list_counts_toward_variant_coverage(spark):
    question = "Which {} of the following numbers have the largest sum? 1 2 3 4 5 6 7 8"
    matches_df = find_benchmark_items(
        table(spark, [(1, question.format(5))]),
        benchmark(spark, [(1, question.format(7))]),
    )
    assert_rows(matches_df.drop("text_hash"), [(1, 1, 1.0, 1)])


def test_matches_copy_when_preceding_number_merges_into_first_slot(spark):
    question = "5 hens lay 5 eggs in a week, so how many eggs does one hen lay?"
    matches_df = find_benchmark_items(
        table(spark, [(1, f"Exercise 3 {question}")]), benchmark(spark, [(1, question)])
    )
    assert_rows(matches_df.select("coverage"), [(1.0,)])


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    long_text = generate_text(random.Random(2), 200_000)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "same id, clean text"),
        (None, "no id"),
        (None, "no id"),
        (21, long_text),
    ]
    leaked = [
        (20, QUESTION),
        (20, QUESTION),
        (None, SHORT),
        (22, f"{long_text} {QUESTION}"),
    ]
    docs_df = table(spark, clean + leaked)
    flagged_df = flag_contaminated(docs_df, benchmark(spark)).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        flagged_df,
        [(doc_id, False, 0) for doc_id, _ in clean]
        + [(doc_id, True, 1) for doc_id, _ in leaked],
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark(spark))
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean)


def test_heavily_duplicated_row_is_matched_once(spark):
    duplicates_df = spark.range(5000).select(
        lit(1).alias("doc_id"), lit(QUESTION).alias("text")
    )
    assert_rows(
        find_benchmark_items(duplicates_df, benchmark(spark)).drop("text_hash"),
        [(1, 1, 1.0, 0)],
    )


def test_handles_empty_inputs(spark):
    assert flag_contaminated(table(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(table(spark, [(1, QUESTION)]), benchmark(spark, [])).count()
        == 1
    )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_data
):
    query = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text))) FROM documents d"
    result_df = jobs.benchmark_contamination(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert_rows(result_df, run_duckdb_query(medium_data, query).fetchall())
