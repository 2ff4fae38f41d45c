"""Secret detection and redaction using only column expressions, without shuffling the texts.

Regex patterns detect secrets with a known format or context. Any other long token is classified as a secret if it is
much more likely under a Markov model of random strings than under a model of ordinary identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    elt,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.expressions import bind_once, prefix_scan
from shelfcast.llm.markov import RandomnessModel, fit_randomness_model
from shelfcast.operators.frames import with_label_columns, union_by_name


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret, matched left to right without overlaps.

    The secret is capture group `group`, which must end the match and have at least `min_length` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}={0,2}")

MIN_NATS_PER_CHARACTER = 0.6
NON_SECRET_THRESHOLD_NATS = -5.0
"""Path segments with a log-likelihood ratio below this are masked, so they don't affect adjacent segments' scores."""

SAMPLE_DOCUMENTS = 2000
SAMPLES_PER_DOCUMENT = 100
RANDOM_SAMPLES = 2000

_IDENTIFIER_WORDS = 3
_CODE_WORD_ORDERS, _DATED_PER_ORDER = 100, 30
_TIME_FORMATS = "yyyy/MM/dd yyyy-MM-dd yyyyMMdd yyyyMMdd'T'HHmmss'Z' yyyy-MM-dd'T'HH-mm-ss yyMMdd_HHmmss".split()

# Words that are common in source code and config identifiers, regardless of the corpus domain.
_CODE_WORDS = """
abstract access account adapter address application array async attribute backup buffer builder cache callback check
class client column config connection context controller convert create data debug default delete document download
element error event exception execute export factory field file filter format function get group handler helper http
image index initialize input interface item java job json key length library list load log manager map maximum message
method module name network number object option output package parse path project property proxy public query queue
read request response result schedule server service session set size source start status stream string symbol system
table task test thread time type update user util valid value version view window worker write
"""


def scan_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and the `secrets` detected by `find_secrets` for each row.

    `model` defaults to one trained on `generate_labelled_samples(docs)`. Null text is treated as empty, and texts are
    never truncated. Duplicate rows and rows with a null id each produce an output row. Other columns are ignored, and
    empty input produces empty output.
    """
    model = model or fit_randomness_model(generate_labelled_samples(docs))
    secrets = find_secrets(sanitize_text(), model, whole_matches=whole_matches)
    return docs.select("doc_id", explode(array(secrets)).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in the `text` column with `placeholder`, merging overlapping or adjacent secrets.

    Other columns, null texts and texts without secrets are unchanged. Texts are never truncated, duplicate rows are
    each redacted, and empty input produces empty output.
    """
    model = model or fit_randomness_model(generate_labelled_samples(docs))

    def redact(secrets: Column) -> Column:
        return when(size(secrets) == 0, col("text")).otherwise(
            _replace(sanitize_text(), secrets, placeholder)
        )

    return docs.withColumn(
        "text", explode(array(bind_once(find_secrets(sanitize_text(), model), redact)))
    )


def find_secrets(
    text: Column,
    model: RandomnessModel,
    min_nats: float = MIN_NATS_PER_CHARACTER,
    whole_matches: bool = False,
) -> Column:
    """Return an array with the `kind`, `start` and `end` of each secret, sorted by start offset and pattern order.

    Offsets are in code points, and `end` is exclusive. Secrets of different known kinds can overlap. A candidate is
    reported as `random` if it contains a letter, has a log-likelihood ratio of at least `min_nats` per character, and
    is not contained in a secret of a known kind. Candidates are first split at path segments that are clearly not
    secret, so a key embedded in a path is scored and reported on its own.

    For an assignment, the span covers only the value, since that is what must be redacted. With `whole_matches`, the
    span starts at the variable name instead.
    """

    def split_candidate(match: Column) -> Column:
        def to_absolute_offsets(part: Column) -> Column:
            offsets = (
                (part[name] + match["start"]).alias(name) for name in ("start", "end")
            )
            return struct(*offsets, part["token"].alias("token"))

        parts = bind_once(
            _mask_non_secret_parts(match["token"], model, min_nats),
            lambda masked: _find_matches(masked, CANDIDATE_PATTERN),
        )
        return when(
            match["token"].contains("/"), transform(parts, to_absolute_offsets)
        ).otherwise(array(match))

    def is_random(match: Column) -> Column:
        token = match["token"]
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= min_nats * length(token)
        )

    def label_matches(matches: Column, rank: int, pattern: SecretPattern) -> Column:
        labels = lit(rank).alias("rank"), lit(pattern.kind).alias("kind")
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"), *labels, match.end.alias("end")
            ),
        )

    def find_all_spans(text: Column) -> Column:
        known_spans = [
            label_matches(_find_matches(text, pattern, whole_matches), rank, pattern)
            for rank, pattern in enumerate(KNOWN_PATTERNS)
        ]
        candidates = flatten(
            transform(_find_matches(text, CANDIDATE_PATTERN), split_candidate)
        )
        random_spans = label_matches(
            F.filter(candidates, is_random), len(known_spans), CANDIDATE_PATTERN
        )
        return sort_array(concat(*known_spans, random_spans))

    def drop_nested_candidates(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != CANDIDATE_PATTERN.kind)
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return bind_once(_running_max_end(spans), filter_spans)

    spans = bind_once(bind_once(text, find_all_spans), drop_nested_candidates)
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def generate_labelled_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    samples_per_document: int = SAMPLES_PER_DOCUMENT,
) -> DataFrame:
    """Generate synthetic training samples for `fit_randomness_model`, for use when no labelled data is available.

    Positive samples are hashes in common key encodings. Negative samples are identifiers made of consecutive words
    joined in common naming styles. The words come from a list of programming terms and from the `max_documents`
    distinct texts with the lowest hashes, so that long words in the corpus's languages are not flagged. Each text
    contributes at most `samples_per_document` identifiers, evenly spaced over its full length. Dates, times and numeric
    ids, standalone or in paths, are also treated as non-secret.
    """
    spark = docs.sparkSession
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = regexp_replace(base64, "[^A-Za-z0-9]", "")
    url_safe = translate(base64, "+/=", "-_")
    encodings = [
        digest,
        upper(digest),
        base64,
        url_safe,
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    secrets = spark.range(RANDOM_SAMPLES).select(
        explode(array(*encodings)).alias("token")
    )

    hashed_docs = docs.select(
        xxhash64("text").alias("hash"), sanitize_text().alias("text")
    )
    max_hash = (
        hashed_docs.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(max_documents)
        .agg(F.max("hash"))
        .first()[0]
    )
    words = regexp_extract_all(lower("text"), lit("[a-z]+"), 0)
    corpus_phrases = hashed_docs.filter(col("hash") <= lit(max_hash)).select(
        _sample_phrases(words, samples_per_document)
    )
    terms = regexp_extract_all(lit(_CODE_WORDS), lit("[a-z]+"), 0)
    shuffled_terms = sort_array(
        transform(terms, lambda term: struct(xxhash64("id", term), term.alias("term")))
    )
    code_phrases = spark.range(_CODE_WORD_ORDERS).select(
        _sample_phrases(shuffled_terms["term"], len(_CODE_WORDS.split()))
    )
    phrases = (
        corpus_phrases.distinct()
        .unionByName(code_phrases)
        .select(explode("phrases").alias("phrase"))
    )
    timestamp_phrases = code_phrases.select(
        explode(F.slice("phrases", 1, _DATED_PER_ORDER)).alias("phrase")
    )
    identifiers = phrases.select(
        _format_identifier(phrases.phrase).alias("token")
    ).union(
        timestamp_phrases.select(_format_timestamped_name(timestamp_phrases.phrase))
    )
    return union_by_name(
        [
            with_label_columns(secrets, is_secret=True),
            with_label_columns(identifiers, is_secret=False),
        ]
    )


def _sample_phrases(words: Column, limit: int) -> Column:
    """Return the word n-gram at every position, or at `limit` evenly spaced positions if there are more."""

    def sample_evenly(words: Column) -> Column:
        step = greatest(size(words) / limit, lit(1.0))
        starts = transform(
            array_repeat(step, least(size(words), lit(limit))),
            lambda step, i: i * step + 1,
        )
        return transform(
            starts,
            lambda start: array_join(
                F.slice(words, start.cast("int"), _IDENTIFIER_WORDS), " "
            ),
        )

    return bind_once(words, sample_evenly).alias("phrases")


def _format_identifier(phrase: Column) -> Column:
    pascal_case = translate(initcap(phrase), " ", "")
    number = pmod(F.hash(phrase), lit(10_000)).cast("string")
    styles = [translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    styles += [
        upper(styles[0]),
        upper(styles[1]),
        pascal_case,
        concat(pascal_case, number),
    ]
    styles += [concat_ws("_", styles[1], number), concat_ws("-", number, styles[2])]
    return elt(pmod(xxhash64(phrase), lit(len(styles))).cast("int") + 1, *styles)


def _format_timestamped_name(phrase: Column) -> Column:
    """Build a synthetic path or file name from the first word, a timestamp, a numeric id and the last word."""

    def hash_to_int(salt: str, bound: int) -> Column:
        return pmod(xxhash64(phrase, lit(salt)), lit(bound)).cast("int")

    timestamp = timestamp_seconds(hash_to_int("second", 2_000_000_000))
    formatted_time = elt(
        hash_to_int("format", len(_TIME_FORMATS)) + 1,
        *(date_format(timestamp, fmt) for fmt in _TIME_FORMATS),
    )
    first_word, last_word = (substring_index(phrase, " ", count) for count in (1, -1))
    name = concat_ws(
        " ",
        first_word,
        formatted_time,
        hash_to_int("id", 1_000_000_000).cast("string"),
        last_word,
    )
    return replace(
        name, lit(" "), lit(["/", "/", "-", "_"])[hash_to_int("separator", 4)]
    )


def _mask_non_secret_parts(
    token: Column, model: RandomnessModel, min_nats: float
) -> Column:
    """Replace the token's non-secret path segments and their adjacent slashes with spaces."""

    def mask_segment(segment: Column) -> Column:
        # Keys that contain slashes are mixed-case, so a lowercase word is masked unless it scores as a secret itself.
        threshold = when(
            segment.rlike(r"\A[a-z_-]{5,}\z"), min_nats * length(segment)
        ).otherwise(NON_SECRET_THRESHOLD_NATS)
        is_non_secret = model.log_likelihood_ratio(segment) < threshold
        return when(is_non_secret, repeat(lit(" "), length(segment))).otherwise(segment)

    return regexp_replace(
        array_join(transform(split(token, "/"), mask_segment), "/"),
        "(?<= )/|/(?= )",
        " ",
    )


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the `start`, `end` and `token` of each match. End offsets are prefix sums of gap and match lengths."""

    def to_span(match: Column, end: Column) -> Column:
        token = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        start = end - length(match if whole_matches else token)
        return struct(start.alias("start"), end.alias("end"), token.alias("token"))

    def compute_spans(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern.regex), 1, size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(matches, ends, to_span)

    spans = bind_once(regexp_extract_all(text, lit(pattern.regex), 0), compute_spans)
    return F.filter(spans, lambda span: length(span["token"]) >= pattern.min_length)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _replace(text: Column, spans: Column, placeholder: str) -> Column:
    # Slice a character array for random access; substring would scan from the start of the text on every call.
    def rebuild_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_span(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            starts_new_range = (i == 0) | (span["start"] > previous_end)
            return when(
                starts_new_range,
                concat(slice_text(previous_end, span["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(spans, render_span), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    return bind_once(
        struct(
            split(text, "").alias("characters"), _running_max_end(spans).alias("reach")
        ),
        rebuild_text,
    )
