"""Prefix-free parsing and suffix sorting based on the parse.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects trigger strings, and
each phrase extends to the end of the next trigger. Every text suffix is then a phrase suffix followed by a suffix of
the parse. Because these phrase suffixes are prefix-free, text suffixes can be sorted by their rank in the dictionary's
suffix array, with ties broken by their rank in the parse's suffix array.

This implementation uses closed syncmers (Edgar, 2021) as triggers: strings whose minimum rolling hash is at the first
or last position. Unlike the "hash mod p == 0" rule, this guarantees that every match contains a complete trigger.
Equal matches share their first trigger, so the dictionary can be partitioned by trigger and each partition sorted
independently, comparing only up to the match length. Each partition assigns lexicographically ordered IDs to the
phrases that follow its triggers, then sorts the suffixes of that parse by prefix doubling.
"""

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    expand_ranges,
    hash_spans,
    sizes_to_offsets,
    find_range_indices,
    get_run_offsets,
)

_HASHED_BYTES = 4
_ROLLING_MULTIPLIER = np.uint32(0x9E3779B1)
MIN_MATCH_BYTES = 2 * _HASHED_BYTES


@dataclass(frozen=True)
class MatchLayout:
    """Byte sizes and record layout derived from the match length."""

    match: int

    @property
    def trigger(self) -> int:
        """The maximum trigger length for which every match is guaranteed to contain a trigger."""
        return (self.match + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a match can extend on either side of its trigger."""
        return self.match - self.trigger

    @property
    def record(self) -> np.dtype:
        """The dtype of a shuffled parse entry. `phrase` is zero-padded on the left and `sequel` on the right."""
        text_fields = [("phrase", "u1", self.match), ("sequel", "u1", self.reach)]
        return np.dtype(
            [
                *text_fields,
                ("near", "<u2"),
                ("far", "<u2"),
                ("doc", "<i8"),
                ("at", "<u4"),
                ("shard", "u1"),
            ]
        )


@dataclass(frozen=True)
class Parse:
    """The prefix-free parse of a batch of texts, with one entry per phrase in text order.

    `at` is the position in `data` where each entry's closing trigger starts. An entry represents the suffixes that
    start between `far` and `near` bytes before that position: those that have it as their first trigger and have at
    least one match length left in their text. Entries that may contain equal matches have equal `keys`.
    """

    layout: MatchLayout
    data: np.ndarray
    at: np.ndarray
    near: np.ndarray
    far: np.ndarray
    docs: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        layout: MatchLayout,
    ) -> "Parse":
        """Parse the texts in `data` delimited by `offsets`."""
        trigger_pos = find_triggers(data, layout.trigger)
        text_idx = find_range_indices(trigger_pos, offsets)
        max_dist = np.minimum(
            np.minimum(
                np.diff(trigger_pos, prepend=-1) - 1, trigger_pos - offsets[text_idx]
            ),
            layout.reach,
        )
        min_dist = np.maximum(trigger_pos + layout.match - offsets[text_idx + 1], 0)
        is_valid = min_dist <= max_dist
        keys = hash_spans(
            data, trigger_pos[is_valid], np.broadcast_to(layout.trigger, is_valid.sum())
        )
        return cls(
            layout,
            data,
            trigger_pos[is_valid],
            min_dist[is_valid],
            max_dist[is_valid],
            doc_ids[text_idx[is_valid]],
            keys,
        )

    def split(self, mask: np.ndarray) -> "Parse":
        """Return a parse with each entry in `mask` expanded to one entry per suffix, keyed by its full match hash."""
        entry_idx, offset = expand_ranges(np.where(mask, self.far - self.near + 1, 1))
        trigger_pos = self.at[entry_idx]
        max_dist = self.far[entry_idx] - offset
        keys = self.keys[entry_idx]
        is_split = mask[entry_idx]
        keys[is_split] = hash_spans(
            self.data,
            (trigger_pos - max_dist)[is_split],
            np.broadcast_to(self.layout.match, is_split.sum()),
        )
        min_dist = np.where(is_split, max_dist, self.near[entry_idx])
        return replace(
            self,
            at=trigger_pos,
            near=min_dist,
            far=max_dist,
            docs=self.docs[entry_idx],
            keys=keys,
        )

    def leaders(self) -> np.ndarray:
        """Return the index of each entry's canonical entry, which is the first one with identical bytes."""
        _, key_idx, counts = np.unique(
            self.keys, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(counts[key_idx] > 1)
        min_dist = self.near[candidates]
        max_dist = self.far[candidates]
        content_hashes = hash_spans(
            self.data,
            self.at[candidates] - max_dist,
            self.layout.match + max_dist - min_dist,
        )
        _, first_idx, content_idx = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        canonical_idx = np.arange(len(self.keys))
        canonical_idx[candidates] = candidates[first_idx[content_idx]]
        return canonical_idx

    def records(self, entry_idx: np.ndarray) -> np.ndarray:
        """Build shuffle records for the given entries, including the bytes covered by their matches."""
        match_bytes = self.layout.match
        context_bytes = self.layout.reach
        min_dist = self.near[entry_idx]
        max_dist = self.far[entry_idx]
        windows = sliding_window_view(
            np.pad(self.data, (context_bytes, match_bytes)), context_bytes + match_bytes
        )[self.at[entry_idx]]
        relative_pos = np.arange(-context_bytes, match_bytes)
        windows *= (relative_pos >= -max_dist[:, None]) & (
            relative_pos < match_bytes - min_dist[:, None]
        )
        records = np.empty(len(entry_idx), self.layout.record)
        records["phrase"], records["sequel"] = (
            windows[:, :match_bytes],
            windows[:, match_bytes:],
        )
        records["near"], records["far"] = min_dist, max_dist
        records["doc"], records["at"], records["shard"] = (
            self.docs[entry_idx],
            self.at[entry_idx],
            self.keys[entry_idx],
        )
        return records


@dataclass(frozen=True)
class ParseSuffixes:
    """Text segments encoded as sequences of phrase IDs, with the ranks of all suffixes of those sequences.

    A phrase ID is a row index into the sorted `dictionary`. Each phrase spans from one trigger to the end of the next
    and is zero-padded on the right. Segment i occupies parse positions `bounds[i]` to `bounds[i + 1]`, and `starts`
    holds each phrase's byte offset within its segment. `levels[k]` ranks the 2 ** k IDs starting at each position, so
    the first level is the parse itself and the last is its inverse suffix array.
    """

    dictionary: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, segments: np.ndarray, layout: MatchLayout) -> "ParseSuffixes":
        """Build from one match-length row per segment. Each row starts with a trigger; its end closes the last phrase."""
        segment_idx, starts = np.divmod(
            find_triggers(segments.ravel(), layout.trigger), layout.match
        )
        segment_idx = segment_idx[starts < layout.reach]
        starts = starts[starts < layout.reach]
        bounds = get_run_offsets(segment_idx)
        ends = np.roll(starts, -1) + layout.trigger
        ends[bounds[1:] - 1] = layout.match

        padded = np.pad(segments, ((0, 0), (0, layout.reach)))
        phrases = sliding_window_view(padded, layout.match, axis=1)[segment_idx, starts]
        phrases *= np.arange(layout.match) < (ends - starts)[:, None]
        ids = _rank_byte_strings(phrases)
        return cls(
            phrases[_get_representative_indices(ids)],
            bounds,
            starts,
            _rank_by_prefix_doubling(ids, bounds[segment_idx + 1]),
        )

    @property
    def ranks(self) -> np.ndarray:
        """The rank of each full segment. Phrases are prefix-free, so ID order matches byte order."""
        return self.levels[-1][self.bounds[:-1]]

    def common_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in bytes, for each pair of unequal segments.

        Skips the leading phrase IDs that are equal, then compares the first differing phrases byte by byte.
        """
        left = self.bounds[left]
        right = self.bounds[right]
        for level, ranks in reversed(list(enumerate(self.levels))):
            n_equal_ids = (ranks[left] == ranks[right]).astype(np.int64) << level
            left = left + n_equal_ids
            right = right + n_equal_ids
        ids = self.levels[0]
        return self.starts[left] + np.argmax(
            self.dictionary[ids[left]] != self.dictionary[ids[right]], axis=1
        )


def find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start of each `width`-byte window whose minimum rolling hash is at its first or last position."""
    n_windows = len(data) - width + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64)
    hashes = (
        np.ndarray(len(data) - _HASHED_BYTES + 1, "<u4", data, strides=1)
        * _ROLLING_MULTIPLIER
    )
    min_hashes = hashes
    span = 1
    target_span = width - _HASHED_BYTES + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return np.flatnonzero(
        (min_hashes == hashes[:n_windows]) | (min_hashes == hashes[-n_windows:])
    )


def sort_corpus_suffixes(
    records: np.ndarray, layout: MatchLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes represented by `records` by at least their first `layout.match` bytes.

    Returns three arrays in sorted order: each suffix's record index, its start position, and whether it differs from
    the previous suffix within those bytes.
    """
    max_dist = records["far"].astype(np.int64)
    record_idx, offset = expand_ranges(max_dist - records["near"] + 1)
    phrase_ids, phrase_starts, dictionary_ranks = _rank_dictionary_suffixes(
        records["phrase"], max_dist, layout
    )
    parse = ParseSuffixes.of(
        np.hstack([records["phrase"][:, layout.reach :], records["sequel"]]), layout
    )

    ranks = (
        dictionary_ranks[phrase_starts[phrase_ids][record_idx] + offset] << 32
        | parse.ranks[record_idx]
    )
    order = np.argsort(ranks)
    record_idx = record_idx[order]
    ranks = ranks[order]
    trigger_dist = max_dist[record_idx] - offset[order]

    changed_bits = ranks[1:] ^ ranks[:-1]
    is_group_start = np.concatenate([[True], changed_bits >> 32 != 0])
    ties = np.flatnonzero(~is_group_start[1:] & (changed_bits != 0)) + 1
    is_group_start[ties] = (
        trigger_dist[ties] + parse.common_bytes(record_idx[ties], record_idx[ties - 1])
        < layout.match
    )
    return record_idx, records["at"][record_idx] - trigger_dist, is_group_start


def _rank_dictionary_suffixes(
    phrases: np.ndarray, max_dist: np.ndarray, layout: MatchLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's dictionary ID, the offset of each dictionary phrase's suffixes, and the suffix ranks."""
    padded = np.pad(phrases, ((0, 0), (0, layout.reach)))
    suffix_windows = sliding_window_view(padded, layout.match, axis=1)
    phrase_ids = _rank_byte_strings(
        suffix_windows[np.arange(len(max_dist)), layout.reach - max_dist]
    )
    unique_idx = _get_representative_indices(phrase_ids)
    phrase_idx, offset = expand_ranges(max_dist[unique_idx] + 1)
    suffixes = suffix_windows[
        unique_idx[phrase_idx],
        (layout.reach - max_dist[unique_idx])[phrase_idx] + offset,
    ]
    return (
        phrase_ids,
        sizes_to_offsets(max_dist[unique_idx] + 1),
        _rank_byte_strings(suffixes),
    )


def _rank_by_prefix_doubling(ids: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return dense ranks of the 1, 2, 4, ... `ids` starting at each position, truncated at its bound in `ends`."""
    levels = [ids]
    positions = np.arange(len(ids))
    step = 1
    while (has_next := positions + step < ends).any():
        next_ranks = np.where(has_next, np.roll(levels[-1], -step) + 1, 0)
        levels.append(np.unique(levels[-1] << 32 | next_ranks, return_inverse=True)[1])
        step *= 2
    return levels


def _get_representative_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of one element for each dense rank."""
    indices = np.empty(ranks.max() + 1, np.int64)
    indices[ranks] = np.arange(len(ranks))
    return indices


def _rank_byte_strings(strings: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of a byte matrix."""
    return np.unique(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        return_inverse=True,
    )[1]
