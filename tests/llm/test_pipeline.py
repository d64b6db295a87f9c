"""Test each pipeline stage on synthetic cases, an end-to-end run on empty input, and the CLI."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallymill.cli import main
from tallymill.llm.jobs import JOBS
from tallymill.llm.reports import tokenizer_file
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(13)
    boilerplate = "Every document here ends with this very notice."
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(1, 31)}
    rows = [
        (doc_id, f"{text}\n{boilerplate}", "en", ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[1],
        (40, None),
        (41, "too short"),
        (42, generate_text(rng, 200).replace(" ", "### ")),
    ]
    rows += [
        (43, texts[5]),
        (44, f"{texts[6]}".replace("\n", " ")),
        (None, generate_text(rng, 3000), None, None),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    rows_by_stage, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert id_counts["quality_rules"] == Counter([*texts, 2, 43, 44, None])
    assert id_counts["line_dedup"] == Counter([*texts, 2, 44, None])
    assert all(
        (boilerplate in row.text, row.n_chars) == (row.doc_id == 1, len(row.text))
        for row in rows_by_stage["line_dedup"]
    )
    assert id_counts["simhash_near_dedup"] == Counter([*texts, None])
    assert sum(row.source == "a" for row in rows_by_stage["source_mixing"]) == round(
        9000 * 5 / 8 / 200
    )
    assert (
        Counter(chunk.doc_id for chunk in rows_by_stage["packing"] if chunk.start == 0)
        == id_counts["source_mixing"]
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"], jobs=JOBS)
    assert "--output" in capsys.readouterr().out


def test_packing_job_partitions_output_by_length(spark, tmp_path):
    create_documents_df(spark, [(1, "one two three four")]).write.parquet(
        f"{tmp_path}/docs"
    )
    options = [
        "--docs",
        f"{tmp_path}/docs",
        "--tokenizer",
        tokenizer_file(),
        "--end-id",
        "1",
    ]
    main(["pack", *options, "--output", str(tmp_path)], spark, JOBS)
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/sequences").select("length"))
    ) == [(1,), (4,)]
    assert (tmp_path / "sequences" / "length=4").is_dir()
