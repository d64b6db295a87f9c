"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated and bucketed by the keys from :mod:`tallymill.llm.golay`, which produce no false negatives.
Candidate pairs in each bucket are then verified by Hamming distance. Hot keys are split into tiles across several
tasks, and each task emits only a spanning forest of its edges, so output grows linearly with the size of a
near-duplicate group. The groups are the connected components of the resulting graph.

Edge cases: text shorter than one shingle is treated as a single shingle. Null text or text without words has fingerprint
zero, which is matched like any other. Every row gets a result, including rows with a null or duplicate ``doc_id``; a
component's id is null only if all its ids are null. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.batches import batched_udf
from tallymill.llm.components import connected_components
from tallymill.llm.golay import MAX_HAMMING_DISTANCE, fuzzy_keys
from tallymill.llm.rows import document_key, utf8_bytes, with_decisions
from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import materialize

_SEED = 42
_SAMPLES_PER_SALT = 32


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    lane_size: int = 1024,
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint``, its ``component_id`` and whether it ``is_first`` in that component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. A component's id is its smallest
    ``doc_id``. Pairwise comparison is limited to roughly ``2 * lane_size`` fingerprints per tile.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {MAX_HAMMING_DISTANCE} bits"
        )
    fingerprint = batched_udf(
        partial(_fingerprint, shingle_words=shingle_words), "bigint"
    )(utf8_bytes())
    hashed_df = materialize(
        docs_df.select(
            "doc_id", document_key().alias("document"), fingerprint.alias("fingerprint")
        )
    )

    roots_df = connected_components(
        link_fingerprints(hashed_df, max_distance, lane_size)
    )
    roots_df = roots_df.withColumnRenamed("node", "fingerprint")
    members_df = skew_join(
        hashed_df, roots_df, ["fingerprint"], ["document"], how="left"
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_df = materialize(
        members_df.groupBy("root").agg(
            F.min(F.struct("document", "doc_id")).alias("first")
        )
    )
    return skew_join(members_df, canonical_df, ["root"], ["document"]).selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "document = first.document AS is_first",
        "document",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group found by :func:`group_near_duplicates`, preserving all input columns."""
    groups_df = group_near_duplicates(docs_df, shingle_words, max_distance)
    canonical_df = groups_df.filter("is_first").selectExpr(
        "document AS key", "is_first"
    )
    canonical_docs_df = with_decisions(
        docs_df, materialize(canonical_df.distinct())
    ).filter("is_first")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        canonical_docs_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def link_fingerprints(df: DataFrame, max_distance: int, lane_size: int) -> DataFrame:
    """Return (``left``, ``right``) fingerprint edges with the same connected components as all near-duplicate pairs."""
    fingerprints_df = materialize(df.select("fingerprint").distinct())
    # Key expansion makes the data hundreds of times larger, so partitioning by input size would give far too few tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = _with_fuzzy_keys(
        fingerprints_df.repartition(num_partitions, "fingerprint")
    )
    keyed_df = keyed_df.join(_find_hot_keys(fingerprints_df, lane_size), "key", "left")

    # Salt each hot key into buckets (lanes) and compare every pair of buckets in a separate tile.
    num_salts = F.coalesce("lanes", F.lit(1))
    salted_df = keyed_df.withColumn(
        "lane", F.pmod(F.xxhash64("fingerprint"), num_salts)
    )
    salted_df = salted_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    tiles_df = salted_df.selectExpr(
        "xxhash64(key, least(lane, partner), greatest(lane, partner)) AS tile",
        "fingerprint",
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify, "left bigint, right bigint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer. A bit is set if it is set in more than half the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _with_fuzzy_keys(fingerprints_df: DataFrame) -> DataFrame:
    def expand_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(fuzzy_keys(batch["fingerprint"].to_numpy())),
                names=["key", "fingerprint"],
            )

    return fingerprints_df.mapInArrow(expand_keys, "key bigint, fingerprint bigint")


def _find_hot_keys(fingerprints_df: DataFrame, lane_size: int) -> DataFrame:
    """Estimate hot keys and their salt counts (``lanes``) from a sample. Affects load balancing only, not candidate pairs."""
    sample_interval = max(lane_size // _SAMPLES_PER_SALT, 1)
    key_counts_df = (
        _with_fuzzy_keys(
            fingerprints_df.filter(F.pmod(F.hash("fingerprint"), sample_interval) == 0)
        )
        .groupBy("key")
        .count()
    )
    num_salts = F.ceil(F.col("count") * sample_interval / lane_size)
    return materialize(
        key_counts_df.select("key", num_salts.alias("lanes")).filter("lanes > 1")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each tile. Input must be sorted by tile, and a tile may span batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _spanning_forest(*complete, max_distance)
    yield _spanning_forest(*pending, max_distance)


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    for offset in range(1, (tile_ends - rows).max(initial=0)):
        rows = rows[rows + offset < tile_ends[rows]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = distinct[roots] != distinct
    return pa.record_batch(
        [distinct[has_parent], distinct[roots][has_parent]], names=["left", "right"]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place and compress paths, so ``roots`` maps every node to the smallest node in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
