"""Test water-filling against hand-computed and closed-form targets, and sampling against those targets."""

from collections import Counter
from random import Random

import pytest

from tallymill.llm import reports, sql
from tallymill.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    plan_repetitions,
)
from tests.llm.corpus import create_documents_df, generate_text, uses_python_udf
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def create_weights_df(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight int")


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from sources of 10, 100, 890 and 0 words, including null and duplicate IDs."""
    rng = Random(1)
    rows = [
        (1, generate_text(rng, 10), "en", "tiny"),
        *[(2, generate_text(rng, 50), "en", "small")] * 2,
    ]
    rows += [
        (None if i < 9 else i, generate_text(rng, 10), None, None) for i in range(89)
    ]
    return create_documents_df(
        spark, [*rows, (3, None, "en", "void"), (4, " \n", "en", "void")]
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark, docs, many_hot_keys):
    weights_df = create_weights_df(
        spark,
        ("tiny", 10),
        ("small", 1),
        ("small", 1),
        (None, 2),
        ("void", 5),
        ("absent", 9),
    )
    plan_df = plan_repetitions(docs, weights_df)
    assert not uses_python_udf(plan_df)
    assert_same_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("tiny", 10, 30.0, 30),
            ("small", 100, 300.0, 300),
            (None, 890, 670.0, 670),
            ("void", 0, 0.0, 0),
        ],
    )

    mixed_df = mix_documents(docs.repartition(3), weights_df)
    expected_copies = Counter()
    for doc_id, count in collect_rows(plan_df.select("doc_id", "copies")):
        expected_copies[doc_id] += count
    assert mixed_df.columns == docs.columns
    assert (
        Counter(row.doc_id for row in mixed_df.where("cut = 'cut'").collect())
        == expected_copies
    )


def test_budget_above_all_caps_repeats_weighted_sources_for_max_epochs(spark, docs):
    plan_df = plan_repetitions(
        docs,
        create_weights_df(spark, ("tiny", 1), (None, 1)),
        MixConfig(budget=50, max_epochs=2),
    )
    assert_same_rows(
        plan_df.select("source", "copies").distinct(),
        [("tiny", 2), (None, 2), ("small", 0), ("void", 0)],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "é", "￿", "😀", None]
    weights_df = cyclic_weights(
        create_documents_df(
            spark, [(1, "", "en", source) for source in sources[::-1] * 2]
        ),
        (5, 2, 1),
    )
    assert_same_rows(weights_df, zip(sources, [5.0, 2.0, 1.0] * 2))


def test_report_matches_closed_form_targets_and_samples_within_half_a_document(
    spark, typical
):
    plan_df = reports.source_mix(spark, typical)
    assert_matches_sql(
        plan_df.select("doc_id", "size", "source_size", "target"),
        typical,
        sql.SOURCE_TARGETS,
    )
    for _, source_pdf in plan_df.toPandas().groupby("source"):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )
        assert source_pdf.copies.max() <= min(3, source_pdf.copies.min() + 1)
