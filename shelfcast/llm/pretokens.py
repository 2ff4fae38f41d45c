"""Split texts into pre-tokens and deduplicate them, so the tokenizer encodes each distinct pre-token only once."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    build_binary_array,
    build_list_array,
    text_bytes,
    slice_text_batches,
)

_ENCODE_BATCH_BYTES = 1 << 12

# A word of common lowercase Latin or Cyrillic letters is a single pre-token and is unchanged by normalization.
_LOWERCASE_WORD_PATTERN = "^ ?[a-zß-öø-ÿа-я]+$"

# If the tokenizer has no normalizer, the same holds for words with uppercase letters.
_CASED_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(0x100, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Split pattern and normalizers used by tokenizers that add end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class PreTokenized:
    """Dictionary-encoded texts: `indexes` point into the `distinct` pre-tokens, and `offsets` delimit each text."""

    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SharedTokenizer:
    """A `tokenizers` JSON definition, broadcast once to the executors. Its size is independent of the input data."""

    definition: Broadcast
    added_tokens: tuple[bytes, ...]
    splits_at_words: bool
    drops_spaces: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens = tuple(
            token["content"].encode() for token in config["added_tokens"]
        )
        drops_spaces = _WORD_SPLIT in _get_pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        return cls(
            spark.sparkContext.broadcast(definition),
            added_tokens,
            _splits_at_word_boundaries(config),
            drops_spaces,
        )

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pre_tokenize(self, texts: pa.Array) -> PreTokenized:
        """Split texts only at guaranteed token boundaries, so encoding the parts gives the same IDs as the full text.

        Boundaries are detected using ASCII rules only. Any split that depends on Unicode tables is left to the
        tokenizer. Texts are not split at all if the tokenizer type is unrecognized.
        """
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_boundary[:-1] = self._word_bounds(data)
        # Ignore boundaries one byte from either end of a text, since they would depend on the adjacent text.
        is_boundary[np.maximum(offsets - 1, 0)] = is_boundary[
            np.minimum(offsets + 1, len(data))
        ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = build_binary_array(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.view(pa.string())
        return PreTokenized(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def encode_each(self, tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.Array:
        """Return the token IDs of each pre-token. Plain words go directly to the tokenizer's model, which is much faster."""
        plain_pattern = (
            _LOWERCASE_WORD_PATTERN if tokenizer.normalizer else _CASED_WORD_PATTERN
        )
        is_plain = (
            pc.match_substring_regex(pre_tokens, plain_pattern).to_numpy(False)
            & self.splits_at_words
        )
        words = pre_tokens.filter(is_plain)
        joined = "|".join(
            (pc.ascii_ltrim(words, " ") if self.drops_spaces else words).to_pylist()
        )
        ids = []
        sizes = []
        tokenize = tokenizer.model.tokenize
        byte_level_text = (
            _BYTE_TO_UNICODE.take(np.frombuffer(joined.encode(), np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        for word in byte_level_text.split("|")[: len(words)]:
            tokens = tokenize(word)
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        id_arrays = [
            build_list_array(np.array(ids, np.uint32), sizes),
            _encode_with_tokenizer(tokenizer, pre_tokens.filter(~is_plain)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _word_bounds(self, data: np.ndarray) -> np.ndarray:
        padded = np.pad(data, (2, 1))
        can_start_word = padded > 0x20
        for byte in {
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token[0] for token in self.added_tokens),
        }:
            can_start_word &= padded != byte
        is_visible = (padded > 0x20) & (padded < 0x7F)
        is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
        is_line_end = is_visible[:-1] & (padded[1:] == ord("\n"))

        before_word = (data == ord(" ")) & can_start_word[3:]
        before_punctuation = is_letter[1:-2] & ((data == ord(",")) | (data == ord(".")))
        return (
            before_word
            | before_punctuation
            | is_line_end[1:-1]
            | (is_line_end[:-2] & can_start_word[2:-1])
        )


def _encode_with_tokenizer(tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.Array:
    id_arrays = [pa.array([], pa.list_(pa.uint32()))]
    for batch in slice_text_batches(
        [pa.record_batch({"text": pre_tokens})], _ENCODE_BATCH_BYTES
    ):
        encoding = tokenizer.encode(
            batch["text"].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        id_arrays.append(build_list_array(np.array(encoding.ids, np.uint32), sizes))
    return pa.concat_arrays(id_arrays)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is one of the two types supported by `SharedTokenizer._word_bounds`."""
    for token in config["added_tokens"]:
        is_wordlike = token["content"].isalpha() or set(token["content"]) & set(" \n,.")
        if is_wordlike or token["single_word"] or token["lstrip"] or token["rstrip"]:
            return False
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    if pre_tokenizers[-1].get("use_regex", True):
        return len(pre_tokenizers) == 1 and not normalizers
    return pre_tokenizers[:-1] == [_WORD_SPLIT] and all(
        step in _WORD_NORMALIZERS for step in normalizers
    )


def _get_pipeline_steps(component_config: dict | None, sequence_key: str) -> list[dict]:
    return (
        component_config.get(sequence_key, [component_config])
        if component_config
        else []
    )
