import random

import pytest

import corpus_pipeline
from riskloom.llm.frames import materialize
from tests.llm.corpora import Doc, generate_text, with_conflicting_columns

BANNER = "Subscribe to our letter for more."


@pytest.fixture
def folder(table, tmp_path):
    benchmark_text = generate_text(random.Random(11), 30)
    table("item_id long, text string", (1, benchmark_text), (2, None)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path), benchmark_text


def test_each_stage_processes_previous_stage_output(spark, corpus, folder):
    (data_dir, benchmark_text), rng = folder, random.Random(12)
    clean = [
        Doc(n, f"{generate_text(rng, 150)}\n{BANNER}", source=f"site{n}")
        for n in range(20)
    ]
    clean += [
        Doc(None, generate_text(rng, 100), None, None, None),
        Doc(20, generate_text(rng, 20_000)),
    ]
    low_quality = [Doc(30, None), Doc(31, ""), Doc(32, "word " * 200)]
    duplicates = [
        clean[0],
        clean[1]._replace(doc_id=40),
        Doc(41, clean[-1].text + " The end."),
    ]
    contaminated_doc = Doc(50, f"{generate_text(rng, 100)} {benchmark_text}")
    df = with_conflicting_columns(
        corpus([*clean, *low_quality, *duplicates, contaminated_doc]),
        "kept",
        "length",
        "fingerprint",
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir), name)
        stage_outputs[name] = df.collect()
    *filter_outputs, pieces = stage_outputs.values()
    expected_outputs = [
        [*clean, *duplicates, contaminated_doc],
        [*clean, *duplicates, contaminated_doc],
        [*clean, contaminated_doc],
        clean,
    ]
    for actual, expected in zip(filter_outputs, expected_outputs, strict=True):
        assert tuple(actual[0].asDict()) == Doc._fields
        assert sorted(str(row.doc_id) for row in actual) == sorted(
            str(doc.doc_id) for doc in expected
        )
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs["line_dedup"]
    )
    assert {row.doc_id for row in pieces} == {doc.doc_id for doc in clean}


def test_empty_corpus(spark, corpus, folder):
    corpus([]).write.parquet(f"{folder[0]}/documents.parquet")
    assert corpus_pipeline.run(spark, folder[0]).count() == 0
