"""Parse and hash formatted conversations to verify that no turn was lost, injected or incorrectly masked.

SHA-256 digests are not mergeable, so the parts of a long conversation are hashed incrementally, in order. Each task
holds at most one batch of parts, and input that is already partitioned by ``conv_id`` needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.chat import extract_loss_text, parse_turns

_PATH_KEYS = ("conv_id", "leaf_id")
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 256


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute sizes and two digests for each path in the output of :func:`~tallymill.llm.chat.format_conversations`.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text of
    all loss spans. Empty input produces an empty result.
    """
    schema = StructType(
        [*formatted.select(*_PATH_KEYS).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*path, *_compute_digests(parts))
            for path, parts in groupby(_iter_rows(batches), itemgetter(*_PATH_KEYS))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    sorted_parts = (
        _parse_formatted_parts(formatted)
        .repartition("conv_id")
        .sortWithinPartitions(*_PATH_KEYS, "part")
    )
    return sorted_parts.mapInArrow(digest_partition, schema)


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    text = F.col("formatted")
    parsed = parts.withColumns(
        {
            "turns": parse_turns(text),
            "masked": extract_loss_text(text, F.col("loss_spans")),
        }
    )
    return parsed.selectExpr(
        *_PATH_KEYS,
        "part",
        "size(turns) AS n_turns",
        r"binary(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')) AS written",
        "length(masked) AS loss_chars",
        "binary(masked) AS masked",
        "length(formatted) AS formatted_chars",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["written"])
        loss_hash.update(part["masked"])
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
