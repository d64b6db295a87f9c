"""Test top-k vector search against a brute-force reference."""

from operator import mul
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import reports, sql
from tallymill.llm.search import _search_tile, quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, vector array<bigint>")
    )


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "greatest",
    [1, 10**7, 10**9],
    ids=["ties", "beyond doubles", "beyond 64-bit bounds"],
)
@pytest.mark.parametrize("shard_rows", [70, 9], ids=["one wave", "two waves"])
def test_multi_tile_search_matches_brute_force(spark, greatest, shard_rows):
    rng = Random(greatest)
    lengths = rng.choices([6, 6, 6, 3, 0], k=200)
    vectors = {
        i: [rng.randint(-greatest, greatest) for _ in range(length)]
        for i, length in enumerate(lengths)
    }
    edge_case_rows = [
        (None, [1]),
        (300, None),
        (301, [1, None]),
        (7, vectors[7]),
        (14, [*vectors[14], 5]),
    ]
    vectors_df = create_vectors_df(spark, [*vectors.items(), *edge_case_rows])
    matches_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 7 = 0"),
        5,
        shard_rows=shard_rows,
        block_rows=15,
    )
    assert_same_rows(
        matches_df.drop("share_read"), brute_force_knn(vectors, range(0, 200, 7), 5)
    )


def test_scan_terminates_early_when_top_k_cannot_change(spark):
    vectors = {i: [1000 + i] * 4 if i < 4 else [i % 5, i % 3, 1, 0] for i in range(400)}
    vectors_df = create_vectors_df(spark, vectors.items())
    matches = collect_rows(top_k(vectors_df, vectors_df.filter("vec_id = 0"), 3))
    assert_same_rows(
        matches, [(*row, 1 / 16) for row in brute_force_knn(vectors, [0], 3)]
    )


@pytest.mark.parametrize(
    "floor, scores", [(None, [97, 98, 99]), (98, [98, 99]), (100, [])]
)
def test_shard_returns_only_matches_meeting_score_threshold(floor, scores):
    rows = [
        {"vec_id": i, "vector": [i], "is_probe": False, "floor": 0} for i in range(100)
    ]
    tile = pa.Table.from_pylist(
        [*rows, {"vec_id": -1, "vector": [1], "is_probe": True, "floor": floor}]
    )
    assert _search_tile(tile, 3)["score"].to_pylist() == scores


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    vectors_df = create_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    matches_df = top_k(vectors_df, vectors_df.filter("vec_id = 1"), skip_own_id=False)
    assert_same_rows(matches_df.drop("share_read"), [(1, 1, 1, 4), (1, 2, 2, -6)])
    assert top_k(empty_df, vectors_df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_null_values(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [1.0, None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert collect_rows(vectors_df.select(quantize(F.col("vector"), 1024))) == [
        ([512, -1],),
        *[(None,)] * 4,
    ]


def test_report_matches_reference_sql(spark, typical):
    assert_matches_sql(
        reports.nearest_vectors(spark, typical), typical, sql.NEAREST_VECTORS
    )
