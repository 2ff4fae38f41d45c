"""Convert a chat event log into training text with a loss mask, using only column expressions.

Each event has a `conv_id`; the `turn` and `message_id` of its message; a `seq` that orders it within that message; a
`kind`; and a `role` and a `text`. The event kinds are:

- `message` starts a message with its initial text;
- `delta` appends streamed text;
- `edit` replaces the text;
- `regenerate` discards the text and restarts from the event's own text, if any;
- `delete` removes the message until a later `message`, `edit` or `regenerate`.

The log is shuffled once, by conversation and turn range, and sorting, replay and rendering all reuse that partitioning.
A long conversation is therefore distributed across tasks and rendered as multiple parts.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    encode,
    floor,
    lag,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.expressions import bind_once, prefix_scan
from shelfcast.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_AUDIT_BUCKETS = 1 << 14
_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay the event log with `replay_events` and format the result with `render_messages`."""
    return render_messages(replay_events(events, turns_per_part), trained_role)


def turn_to_part(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number of `turn`. A log already partitioned by `conv_id` and this value is not reshuffled."""
    return floor(col("turn") / turns_per_part)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Identical events are deduplicated. Other ties on `seq` are ordered by kind, text and role, with deltas last. A null
    `seq` sorts last, a null `kind` defaults to `message`, unknown kinds are skipped, and null text is treated as empty.
    The role is the last non-null one, or empty if there is none. Null is a valid `conv_id`, `turn` and `message_id`.
    Extra columns are ignored, and an empty log returns no messages.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    kind = col("kind")
    is_reset = col("kind").isin(*_RESET_EVENT_TYPES)
    event_log = events.select(
        "conv_id",
        turn_to_part(turns_per_part).alias("part"),
        "turn",
        "message_id",
        "seq",
        coalesce(kind, lit("message")).alias("kind"),
        "role",
        sanitize_text().alias("text"),
    )
    event_log = event_log.filter(is_reset | (kind == "delta")).repartition(
        "conv_id", "part"
    )

    event_window = Window.partitionBy(*message_keys).orderBy(
        asc_nulls_last("seq"), ~is_reset, "kind", "text", "role"
    )
    event = struct("seq", "kind", "text", "role")
    versioned = event_log.withColumns(
        {
            "place": row_number().over(event_window),
            "is_replay": event.eqNullSafe(lag(event).over(event_window)),
            "version": count_if(is_reset).over(event_window),
        }
    )
    is_current = col("version") == F.max("version").over(
        Window.partitionBy(*message_keys)
    )
    chunk = when(is_current & ~col("is_replay"), struct("place", "kind", "text"))
    messages = (
        versioned.withColumn("chunk", chunk)
        .groupBy(*message_keys)
        .agg(
            max_by("role", when(col("role").isNotNull(), col("place"))).alias("role"),
            sort_array(collect_list("chunk")).alias("chunks"),
        )
    )
    return messages.filter(col("chunks")[0]["kind"] != "delete").select(
        *message_keys,
        sanitize_text("role").alias("role"),
        array_join("chunks.text", "").alias("text"),
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each `conv_id` and `part` as `formatted` text, with `loss_spans` covering the trained role's messages.

    Span offsets are in code points and end-exclusive. Turns are ordered by `turn` (nulls last), then by `message_id`.
    A conversation is the concatenation of its parts (nulls last). Roles and texts are escaped so they cannot inject a
    turn marker. `messages` is the output of `replay_events`. Extra columns are ignored, and empty input returns an
    empty result.
    """
    is_trained = (col("role") == trained_role).alias("is_trained")
    header = concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head")
    turn = struct(
        col("turn").isNull(),
        "turn",
        "message_id",
        is_trained,
        header,
        escape(col("text")).alias("body"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        end = end - len(TURN_END)
        return when(
            turn["is_trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    rendered = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    end_offsets = prefix_scan(transform("rendered", lambda text: length(text)))
    return parts.withColumn("rendered", rendered).select(
        "conv_id",
        "part",
        array_join("rendered", "").alias("formatted"),
        array_compact(zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    r"""Add a backslash between each `<` and `|` separated by zero or more backslashes, so that no `<|` remains."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the `role` and `text` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse each conversation from its formatted parts and return sizes and digests to reconcile with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the unescaped text
    under the loss mask. Single-part conversations are hashed without shuffling their text. SHA-256 digests cannot be
    merged, so multi-part conversations are read again and aggregated, and each must fit in one row. Extra columns are
    ignored, and empty input returns an empty result.
    """
    parts = _parse_formatted_parts(formatted)
    conv_window = Window.partitionBy("conv_id")
    part_digests = materialize(
        _compute_digests(parts).withColumn("n_parts", count("*").over(conv_window))
    )

    # Filter on a bounded set of hash buckets: unlike a join on the ids, this predicate is pushed down to the source.
    bucket = pmod(F.hash("conv_id"), lit(_AUDIT_BUCKETS))
    needs_merge = bucket.isin(
        [
            row[0]
            for row in part_digests.filter(col("n_parts") > 1)
            .select(bucket)
            .distinct()
            .collect()
        ]
    )
    sorted_parts = sort_array(
        collect_list(struct(col("part").isNull(), "part", "lines", "loss"))
    )
    merged = (
        parts.filter(needs_merge)
        .groupBy("conv_id")
        .agg(
            *(
                F.sum(size_col).alias(size_col)
                for size_col in ("n_turns", "formatted_chars")
            ),
            *(
                array_join(sorted_parts[text_col], "").alias(text_col)
                for text_col in ("lines", "loss")
            ),
        )
    )
    return (
        part_digests.filter(~needs_merge)
        .drop("n_parts")
        .union(_compute_digests(merged))
    )


def _parse_formatted_parts(formatted: DataFrame) -> DataFrame:
    """Return each part's sizes, its turns as `lines`, and the text under its loss mask as `loss`."""
    text = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted.withColumn("turns", parse_turns(text)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        length(text).alias("formatted_chars"),
        array_join(lines, "").alias("lines"),
        array_join(
            transform(_extract_spans(text, col("loss_spans")), unescape), ""
        ).alias("loss"),
    )


def _compute_digests(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "conv_id",
        col("n_turns").cast("bigint"),
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("formatted_chars").cast("bigint"),
    )


def _extract_spans(text: Column, spans: Column) -> Column:
    """Extract the text of each span. Fixed-width UTF-32 avoids scanning from the start to find each offset."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # Decoding strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )
