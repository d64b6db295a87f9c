"""Feature vectors for the block labeller: tag path, hashed bag of words and structural features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from zlib import crc32

import numpy as np

from tallymill.llm.pages.blocks import PATH_BITS, Block

_WORD_HASH_BUCKETS = 64


def block_vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block across all pages, in order. Requires at least one block."""
    texts, *fields = zip(*chain.from_iterable(pages))
    (
        path,
        landmark,
        control_chars,
        container,
        closed,
        opened,
        is_under_headline,
        path_since_headline,
    ) = np.array(fields)
    page_ids = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    bits = np.array(list(PATH_BITS.values()))

    char_counts, word_counts = np.array(
        [(len(text), text.count(" ") + 1) for text in texts]
    ).T
    words = " ".join(texts).encode(errors="replace").lower().split(b" ")
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORD_HASH_BUCKETS
    buckets += np.repeat(np.arange(len(texts)) * _WORD_HASH_BUCKETS, word_counts)
    bucket_counts = np.bincount(
        buckets, minlength=len(texts) * _WORD_HASH_BUCKETS
    ).reshape(len(texts), -1)
    term_frequencies = bucket_counts / (word_counts[:, None] + 4)

    _, container_ids = np.unique((page_ids << 32) + container, return_inverse=True)
    container_chars = np.bincount(container_ids, char_counts)[container_ids]
    structural_features = [
        np.ones(len(texts)),
        np.log1p(np.minimum(word_counts, 100)) / 4,
        [text[-1] in ".!?" for text in texts],
        ["©" in text for text in texts],
        np.minimum(control_chars / char_counts, 1),
        np.minimum(
            np.bincount(container_ids, control_chars)[container_ids] / container_chars,
            1,
        ),
        container_chars / np.bincount(page_ids, char_counts)[page_ids],
        np.bincount(container_ids, path & PATH_BITS["h1"])[container_ids] > 0,
        np.diff(container_ids, prepend=-1) == 0,
        np.minimum(closed, 4) / 2,
        np.minimum(opened, 4) / 2,
        is_under_headline,
    ]
    path_features = [
        (masks[:, None] & bits) > 0 for masks in (path, landmark, path_since_headline)
    ]
    return np.hstack(
        [*path_features, term_frequencies, np.transpose(structural_features)],
        dtype=np.float32,
    )
