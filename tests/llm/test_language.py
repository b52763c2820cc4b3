"""Test language identification. The small tests use two synthetic languages and fictional hosts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalbox.llm.jobs import corpus_languages, build_language_inputs, read_corpus
from signalbox.llm.language import (
    extract_declared_language,
    fit_trigram_model,
    identify_languages,
)
from tests.compare import assert_rows_equal, sample_folder
from tests.llm.corpus import documents, table

ROWS = "doc_id long, text string, declared string, host string"
AA = "kika kiki " * 9
BB = "lolu lulo " * 9
EITHER = "same"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (1, AA + EITHER, "aa"),
        (2, BB + EITHER, "BB-x"),
        (3, "zzz", None),
        (4, None, "cc"),
    ]
    return fit_trigram_model(documents(spark, examples))


def test_each_signal_resolves_ambiguous_text(spark, model):
    corpus = [(0, AA, "aa", "a.one.north")] * 90 + [(0, BB, "bb", "b.one.south")] * 30
    corpus += [(0, BB, None, "b.two.north")] * 40 + [(0, AA, None, "a.two.north")] * 20
    cases = [
        (EITHER, None, None, "aa"),
        (EITHER, "bb-XX", None, "bb"),
        (EITHER, None, "new.three.south", "bb"),
        (EITHER, None, "new.three.north", "aa"),
        (EITHER, None, "new.two.north:8080", "bb"),
        (EITHER, None, "a.two.north", "aa"),
        (AA, "bb", "b.one.south", "aa"),
    ]
    rows = corpus + [(i + 1, *case[:3]) for i, case in enumerate(cases)]
    result_df = identify_languages(table(spark, rows, ROWS), model).filter("doc_id > 0")
    assert_rows_equal(
        result_df.select("doc_id", "language"),
        [(i + 1, case[3]) for i, case in enumerate(cases)],
    )


def test_edge_case_rows(spark, model):
    undetermined_rows = [
        (1, text, "aa", "") for text in (None, "", "12 + 3", "другой язык")
    ]
    rows = [*undetermined_rows, (None, AA * 20_000, "?", None)]
    result_df = identify_languages(table(spark, rows, ROWS), model)
    assert_rows_equal(
        result_df, [(1, "und", 0.0, False)] * 4 + [(None, "aa", 1.0, True)]
    )


def test_tie_resolves_to_first_language_code(spark, model):
    result_df = identify_languages(
        table(spark, [(1, EITHER, None, "a.b")], ROWS), model
    )
    assert_rows_equal(result_df, [(1, "aa", 0.5, True)])


def test_empty_inputs(spark, model):
    assert identify_languages(table(spark, [], ROWS), model).collect() == []
    untrained_model = fit_trigram_model(documents(spark, []))
    result_df = identify_languages(
        table(spark, [(1, AA, None, None)], ROWS), untrained_model
    )
    assert_rows_equal(result_df, [(1, "und", 0.0, False)])


def test_extracts_declared_language_from_html(spark):
    cases = {
        "<HTML class=a LANG='pt-BR'>": "pt",
        '<html xml:lang="de"><p lang="fr">': "de",
        '<html><meta content="es_ES" property="og:locale">': "es",
        '<html><p lang="fr">': None,
    }
    pages_df = spark.createDataFrame([(page,) for page in cases], "html string")
    assert_rows_equal(
        pages_df.select("html", extract_declared_language(F.col("html"))), cases.items()
    )


def test_accuracy_on_held_out_documents(spark):
    docs_df = read_corpus(spark, sample_folder("sf0.1"), "documents")
    trained_model = fit_trigram_model(docs_df.filter("doc_id % 5 != 0"))
    result_df = identify_languages(
        build_language_inputs(docs_df.filter("doc_id % 5 = 0"), "doc_id"), trained_model
    )
    assert (
        result_df.join(docs_df, "doc_id")
        .agg(F.expr("avg(int(language = lang))"))
        .first()[0]
        > 0.99
    )


def test_job_covers_all_documents_and_pages(spark):
    data_dir = sample_folder("sf0.001")
    accepted_df = corpus_languages(spark, data_dir).filter("accepted")
    expected_counts = [
        read_corpus(spark, data_dir, name).count() for name in ("documents", "pages")
    ]
    assert (
        list(accepted_df.agg(F.count("doc_id"), F.count("page_id")).first())
        == expected_counts
    )
