"""Each pipeline stage on odd rows: repeated rows, rows without an id, and a column ``taken``; all texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline

RANDOM = random.Random(9)


def prose(n=80):
    return " ".join("".join(RANDOM.choices("abcdefghij", k=6)) for _ in range(n))


LEAK = prose(12)
GOOD, LONG, LEAKED = prose(), prose(120), prose() + " " + LEAK
ROWS = [(1, GOOD), (2, LONG), (3, "too short"), (None, "too short"), (4, GOOD), (4, GOOD), (None, LONG), (5, LEAKED), (None, prose() + " " + LEAK),
        (6, prose() + " password=abcdefgh12"), (7, None), (8, "")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "site", len(text or ""), 5) for i, text in ROWS]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, taken bigint").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(spark, data_dir, stage):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_quality_stage(spark, data_dir):
    assert left(spark, data_dir, pipeline.drop_low_quality) == sorted([r for r in ROWS if len((r[1] or "").split()) >= 50], key=str)


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, data_dir):
    kept = left(spark, data_dir, pipeline.drop_near_duplicates)
    assert [i for i, text in kept if text == GOOD] == [1] and len([1 for _, text in kept if text == LONG]) == 1
    assert len(kept) == len({text for _, text in ROWS if text}) + 2  # texts without words are linked with nothing


def test_benchmark_stage(spark, data_dir):
    assert left(spark, data_dir, pipeline.drop_benchmark_leaks) == sorted([r for r in ROWS if LEAK not in (r[1] or "")], key=str)


def test_secret_stage(spark, data_dir):
    kept = left(spark, data_dir, pipeline.hide_secrets)
    assert len(kept) == len(ROWS) and not any("abcdefgh12" in (text or "") for _, text in kept)


def test_mixture_stage_replaces_taken(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = pipeline.mix_by_source(spark, docs, data_dir).collect()
    assert all(r.taken is None if r.doc_id is None else 0 < r.taken <= 2 * len(r.text.split()) for r in mixed)


def test_whole_pipeline_reads_its_own_output(spark, data_dir, tmp_path):
    first = pipeline.run(spark, data_dir)
    assert {r.doc_id for r in first.collect()} <= {1, 2, 6} and "taken" in first.columns
    first.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).columns == first.columns
