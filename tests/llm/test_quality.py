"""Test counts against SQL, sketches against exact quantiles, and filtering on synthetic and labelled low-quality text."""

from random import Random

import numpy as np
import pytest

from tallymill.llm import reports, sketches, sql
from tallymill.llm.quality import BASE_COUNTS, evaluate_quality, keep_good_documents
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5000)
    values_df = spark.createDataFrame(
        [(n % 7, value) for n, value in enumerate(values.tolist())],
        "part int, x double",
    )
    merged_df = sketches.merge(sketches.build_sketches(values_df, ["part"], "x"), [])
    count, *estimates = sketches.quantiles(
        merged_df, [], {"low": 0.01, "middle": 0.5, "top": 1.0}
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 1.0], method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_fall_back_from_group_to_language_to_corpus(spark, many_hot_keys):
    rng = Random(11)

    def generate_table_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    def generate_long_words() -> str:
        return generate_text(rng, 80).replace(" ", "ungsheit ")

    baseline_rows = [(100 + n, generate_text(rng, 80), "en", "web") for n in range(700)]
    baseline_rows += [(1000 + n, generate_table_text(), "en", None) for n in range(100)]
    baseline_rows += [
        (2000 + n, generate_long_words(), "de", f"site{n % 9}") for n in range(100)
    ]
    outlier_rows = [
        (1, generate_table_text(), "en", "web"),
        (2, generate_long_words(), "en", "web"),
        (3, generate_long_words(), None, "web"),
    ]
    quality_df = evaluate_quality(
        create_documents_df(
            spark,
            [
                *baseline_rows,
                *outlier_rows,
                (4, generate_text(rng, 80).upper(), "en", "new"),
            ],
        )
    )
    assert dict(
        collect_rows(quality_df.filter("NOT kept").select("doc_id", "outlier_in"))
    ) == {
        1: ["word_length", "symbols_per_word"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["capital_share"],
    }


def test_counts_and_filtering_handle_edge_case_documents(spark):
    rng = Random(12)
    valid_rows = [
        (5, generate_text(rng, 100_000)),
        (None, generate_text(rng, 50)),
        *[(6, generate_text(rng, 60))] * 2,
    ]
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a b é#\n \n \na b é#\nx\xa0y"),
            (6, "so so so " * 20),
            *valid_rows,
        ],
    )
    assert_same_rows(
        evaluate_quality(docs_df)
        .filter("base_failed AND NOT kept")
        .select("doc_id", *BASE_COUNTS),
        [
            (1, 0, 0, 0, 0, 0),
            (2, 0, 0, 0, 0, 0),
            (3, 7, 11, 2, 1, 6),
            (6, 60, 120, 0, 0, 60),
        ],
    )
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.filter("kept = 'kept'").select("doc_id", "text"), valid_rows
    )


def test_report_matches_reference_sql_and_quality_labels(spark, typical):
    quality_df = reports.quality_verdicts(spark, typical)
    assert_matches_sql(
        quality_df.drop("kept", "outlier_in"), typical, sql.QUALITY_COUNTS
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        reports.read_table(spark, typical, "labels"), "doc_id"
    )
    assert_same_rows(
        labelled_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
