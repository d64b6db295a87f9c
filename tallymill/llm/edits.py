"""Hashing and verification for finding symbol sequences (words or characters) within a small edit distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
import xxhash

_VARIANTS_PER_BATCH = 1 << 16
_LENGTH_STEP = 8
_SEGMENT_CACHE: dict[tuple[int, int], set[tuple[int, int, int]]] = {}


def anchor_hashes(symbols: Sequence[bytes], max_edits: int) -> list[int]:
    """Hash a few long segments so that sequences within ``max_edits`` always share at least one hash.

    If the shorter of two such sequences is split into ``max_edits + 1`` segments, at least one is unedited and occurs
    at nearly the same position in the longer sequence (Li et al., "Pass-Join", 2011).
    """
    size = len(symbols)
    if (size, max_edits) not in _SEGMENT_CACHE:
        _SEGMENT_CACHE[size, max_edits] = set(_candidate_segments(size, max_edits))
    segments = _SEGMENT_CACHE[size, max_edits]
    return list(
        {
            xxhash.xxh3_64_intdigest(b" ".join(symbols[start:end]), tag) >> 1
            for start, end, tag in segments
        }
    )


def _candidate_segments(size: int, max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield the possible start, end and identifying tag of each segment of each potential shorter match.

    Lengths are rounded down, skipping some symbols before the last segment, so most candidates use the same segments.
    """
    parts = max_edits + 1
    for length_diff in range(parts):
        length = size - length_diff
        length -= length % _LENGTH_STEP if length > 2 * _LENGTH_STEP else 0
        for part in range(max_edits):
            for shift in range(
                max(-part, length_diff - max_edits + part),
                min(part, length_diff + max_edits - part) + 1,
            ):
                yield part * length // parts + shift, (
                    part + 1
                ) * length // parts + shift, length * parts + part
        yield size - length // parts, size, length * parts + max_edits


def deletion_variants(
    symbols: Sequence[bytes], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashes and gap positions for all variants with up to ``max_edits`` symbols deleted.

    A sequence's hash is the sum of its symbol hashes, each mixed with its position. With prefix sums for every possible
    position shift, hashing a variant takes only a few additions regardless of its length.
    """
    size = len(symbols)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, symbols), np.uint64, size)
    positions = (np.arange(size) - np.arange(max_edits + 1)[:, None]).astype(np.uint64)
    prefix_sums = np.zeros((max_edits + 1, size + 1), np.uint64)
    np.cumsum(_splitmix64_mix(codes + positions), axis=1, out=prefix_sums[:, 1:])
    for deletions in range(max_edits + 1):
        deletion_sets = combinations(range(size), deletions)
        shifts = np.arange(deletions)
        while batch := list(islice(deletion_sets, _VARIANTS_PER_BATCH)):
            deleted = np.array(batch, np.int32)
            hashes = prefix_sums[deletions, size] + (
                prefix_sums[shifts, deleted] - prefix_sums[shifts + 1, deleted + 1]
            ).sum(axis=1)
            yield hashes.view(np.int64), deleted - shifts


def find_near_duplicates(
    sequences: Sequence[Sequence[bytes]], max_edits: int
) -> list[int]:
    """Return the indices of sequences within ``max_edits`` of an earlier one, by joining their deletion variants.

    Each variant is indexed under every subset of gaps it could share with another. A candidate matches if its unshared
    gaps plus all of this variant's gaps total at most ``max_edits``. The earliest match is verified on the symbols.
    """
    index_entries = []
    for seq_ids, hashes, gaps in _batch_deletion_variants(sequences, max_edits):
        for shared_gaps in chain.from_iterable(
            combinations(gaps, count) for count in range(len(gaps) + 1)
        ):
            keys = hashes
            for gap in shared_gaps:
                keys = _splitmix64_mix(keys + (gap + 1).astype(np.uint64))
            index_entries.append(
                (seq_ids, keys, len(gaps) - len(shared_gaps), max_edits - len(gaps))
            )

    seq_ids, keys, unshared_counts, edit_budgets = zip(*index_entries)
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    key_ids = np.split(
        encoded.indices.to_numpy().astype(np.intp), np.cumsum(list(map(len, keys)))[:-1]
    )
    indices = np.arange(len(sequences))
    matches = indices.copy()
    earliest_by_key = np.full(len(encoded.dictionary), len(sequences))
    for budget in range(max_edits + 1):
        for entry in np.flatnonzero(np.equal(unshared_counts, budget)):
            np.minimum.at(earliest_by_key, key_ids[entry], seq_ids[entry])
        for entry in np.flatnonzero(np.equal(edit_budgets, budget)):
            np.minimum.at(matches, seq_ids[entry], earliest_by_key[key_ids[entry]])
    candidates = np.flatnonzero(matches < indices).tolist()
    return [
        i
        for i in candidates
        if within_edit_distance(sequences[i], sequences[matches[i]], max_edits)
    ]


def _batch_deletion_variants(
    sequences: Sequence[Sequence[bytes]], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Vectorize :func:`deletion_variants` over sequences, yielding sequence IDs, hashes and gaps per deletion count."""
    sizes = np.fromiter(map(len, sequences), np.int64)
    ends = sizes.cumsum()
    codes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(sequences)),
        np.uint64,
        sizes.sum(),
    )
    positions = _concat_ranges(sizes)
    prefix_sums = np.zeros((max_edits + 1, len(codes) + 1), np.uint64)
    np.cumsum(
        _splitmix64_mix(
            codes + (positions - np.arange(max_edits + 1)[:, None]).astype(np.uint64)
        ),
        axis=1,
        out=prefix_sums[:, 1:],
    )

    seq_ids, suffix_starts, gaps = np.arange(len(sizes)), ends - sizes, []
    partial_hashes = -prefix_sums[0, suffix_starts]
    for deletions in range(max_edits + 1):
        yield seq_ids, partial_hashes + prefix_sums[deletions, ends[seq_ids]], gaps
        if deletions < max_edits:
            fanout = ends[seq_ids] - suffix_starts
            deleted = suffix_starts.repeat(fanout) + _concat_ranges(fanout)
            partial_hashes = (
                partial_hashes.repeat(fanout)
                + prefix_sums[deletions, deleted]
                - prefix_sums[deletions + 1, deleted + 1]
            )
            gaps = [
                *(gap.repeat(fanout) for gap in gaps),
                positions[deleted] - deletions,
            ]
            seq_ids = seq_ids.repeat(fanout)
            suffix_starts = deleted + 1


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    edits = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        within_edit_distance(left[mismatch + a :], right[mismatch + b :], max_edits - 1)
        for a, b in edits
    )
