"""Test the corpus pipeline end to end. The documents and the email address are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from signalbox.session import materialize
from tests.llm.corpus import documents, random_text, table

BENCHMARK_ITEM = random_text("item", 30)
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean = {n: random_text(n, 120) for n in range(20)} | {
        20: random_text(20, 30_000),
        None: random_text(21, 50),
    }
    unknown_language = {30: None, 31: "", 32: "1234 5678"}
    duplicates = {40: clean[1], 41: f"{clean[2]} end"}
    contaminated = {50: f"{random_text(50, 60)} {BENCHMARK_ITEM}"}
    with_pii = {60: f"{random_text(60, 60)} ana@mail.example"}
    texts = clean | unknown_language | duplicates | contaminated | with_pii
    rows = [
        (doc_id, text, "en", None if doc_id == 3 else "web")
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, rows + rows[:1]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    table(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped in zip(
        cleaning_stages, (unknown_language, duplicates, contaminated, {}), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= set(dropped)
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    expected = clean | {60: f"{random_text(60, 60)} [EMAIL]"}
    actual = [(row.doc_id, row.text, row.n_chars) for row in docs_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, text, len(text)) for doc_id, text in expected.items()), key=repr
    )

    blocks = mix_stage(spark, docs_df, str(tmp_path)).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == remaining_ids
    total_words = sum(len(text.split()) for text in expected.values())
    assert abs(sum(block.n_words for block in blocks) - 1.5 * total_words) <= 1


def test_empty_corpus_returns_no_blocks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
