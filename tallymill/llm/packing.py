"""Pack sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks of the maximum sequence length, and the remainder into one chunk per set bit of its
length. Each chunk is a separate training sequence, and chunks of equal length form a bucket from which batches are
sampled. Sequences never cross document boundaries or need padding.

Edge cases: null or empty text produces one chunk containing only the end token. Every row is packed, including rows
with a null or duplicate ``doc_id``, whose chunks still get unique sequence ids. Other columns are ignored. Empty input
produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.rows import text_or_empty
from tallymill.llm.tokens import ID_BYTES, build_encoder, pack_ids

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)
_TEXT_BYTES_AT_ONCE = 16 << 20
_ID_BYTES_AT_ONCE = 2 << 20
_SLOT_BITS, _RANK_BITS = 24, 24


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per chunk.

    A chunk holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, as ``ids`` (32-bit
    little-endian) with the checksum ``ids_crc32``. It fills the sequence ``sequence_id`` from ``offset`` 0. Sorting by
    ``sequence_id`` orders the buckets from shortest to longest, each shuffled by ``seed``.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"the greatest sequence length must be a power of two, not {max_length}"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_json)
        end_token = pack_ids([end_id])
        for texts in _split_batches(batches, _TEXT_BYTES_AT_ONCE):
            pa.default_memory_pool().release_unused()
            for token_batch in _split_batches(
                [texts.set_column(1, "ids", encode(texts["text"]))], _ID_BYTES_AT_ONCE
            ):
                chunks = [
                    _pieces(doc["doc_id"], doc["ids"] + end_token, max_length)
                    for doc in token_batch.to_pylist()
                ]
                yield pa.record_batch(
                    list(zip(*chain.from_iterable(chunks))), schema=_PIECE_SCHEMA
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    return _number_sequences_by_bucket(
        texts.mapInArrow(
            tokenize_and_chunk, from_arrow_schema(_PIECE_SCHEMA)
        ).withColumn("ids_crc32", F.crc32("ids")),
        seed,
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows_per_slice = math.ceil(len(batch) / math.ceil(batch.nbytes / target_bytes))
        yield from (
            batch.slice(offset, rows_per_slice)
            for offset in range(0, len(batch), rows_per_slice)
        )


def _pieces(doc_id: int | None, ids: bytes, max_length: int) -> Iterator[tuple]:
    n_tokens, start = len(ids) // ID_BYTES, 0
    while start < n_tokens:
        length = min(max_length, 1 << ((n_tokens - start).bit_length() - 1))
        yield doc_id, start, length, n_tokens, ids[
            start * ID_BYTES : (start + length) * ID_BYTES
        ]
        start += length


def _number_sequences_by_bucket(chunks: DataFrame, seed: int) -> DataFrame:
    """Build sequence ids from the length bucket, hash slot and rank in that slot, so no task sorts a whole bucket."""
    bucket = F.bit_count(F.col("length") - 1).cast("bigint")
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32")
    slot = F.shiftleft(bucket, _SLOT_BITS) + F.pmod(chunk_hash, 1 << _SLOT_BITS)
    rank = (
        F.row_number().over(
            Window.partitionBy("slot").orderBy(
                "doc_id", "start", "ids_crc32", "doc_tokens"
            )
        )
        - 1
    )
    sequence_columns = {
        "sequence_id": F.shiftleft("slot", _RANK_BITS) + rank,
        "offset": F.lit(0).cast("bigint"),
    }
    return chunks.withColumn("slot", slot).withColumns(sequence_columns).drop("slot")
