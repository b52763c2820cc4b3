"""Test benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

import random

from signalbox.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from signalbox.llm.jobs import benchmark_contamination, read_corpus
from signalbox.llm.shared_wording import join_windows
from tests.compare import assert_rows_equal, collect_sorted_rows, sample_folder
from tests.llm.corpus import documents, random_text, table

QUESTION_TEMPLATE = (
    "{0} buys {2} of rice at the market and gives {3} of it to {1}. "
    "How much rice does {4} still have after meeting {5} there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", "Ben", "12 kg", "5 kg", "Ana", "Ben"
)
LONG_ITEM = random_text("item", 60, "abcdefghßé")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (3, LONG_ITEM),
    (2, LONG_ITEM),
]
BENCHMARK_ITEMS += [(4, "Name the largest moon of Saturn."), (5, "Yes or no?")]
BENCHMARK_ITEMS += [(6, None), (7, ""), (None, "2; 3; 5; 7; 11; 13; 17; 19; 23; 29")]
BENCHMARK_SCHEMA = "item_id long, text string"
UNCONTAMINATED_RESULT = (False, 0, None, False)


def embed_passage(passage: str, words: int = 30) -> str:
    return f"{random_text(1, words)}. {passage}\n{random_text(2, 30)}"


def test_flags_only_copies_and_consistent_template_variants(spark):
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "Éric", "1,250.5lbs", "two lbs", "Mary Ann", "Éric"
    )
    other_variant = QUESTION_TEMPLATE.format("Kim", "Jo", "3 g", "1 g", "Kim", "Jo")
    cases = {
        embed_passage(ORIGINAL_QUESTION): (True, 1, 1, False),
        embed_passage(ORIGINAL_QUESTION.upper().replace(" ", " ,\xa0")): (
            True,
            1,
            1,
            False,
        ),
        embed_passage(variant): (True, 1, 1, True),
        f"{variant} {other_variant}": (True, 1, 1, True),
        embed_passage(other_variant, words=200_000): (True, 1, 1, True),
        embed_passage(" ".join(LONG_ITEM.split()[20:33])): (True, 2, 2, False),
        embed_passage(LONG_ITEM.upper()): (True, 2, 2, False),
        embed_passage("Name the largest moon of Mars"): (True, 1, 4, True),
        "2 3 5 7 11 13 17 19 23 29": (True, 1, None, False),
        QUESTION_TEMPLATE.format(
            "Kim", "Jo", "3 g", "1 g", "Lee", "Sam"
        ): UNCONTAMINATED_RESULT,
        QUESTION_TEMPLATE.format(
            "Kim", "Kim", "3 g", "1 g", "Kim", "Kim"
        ): UNCONTAMINATED_RESULT,
        embed_passage(" ".join(LONG_ITEM.split()[20:30])): UNCONTAMINATED_RESULT,
        "1; 4; 9; 16; 25; 36; 49; 64; 81; 100": UNCONTAMINATED_RESULT,
        " ".join(LONG_ITEM.split()[:7]): UNCONTAMINATED_RESULT,
        " ".join(LONG_ITEM.split()[7:14]): UNCONTAMINATED_RESULT,
        "Yes or no?": UNCONTAMINATED_RESULT,
        "": UNCONTAMINATED_RESULT,
        None: UNCONTAMINATED_RESULT,
    }
    rows = [
        *enumerate(cases),
        (0, embed_passage(ORIGINAL_QUESTION)),
        (0, ""),
        (None, embed_passage(ORIGINAL_QUESTION)),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df).drop("coverage")
    assert_rows_equal(result_df, [(doc_id, *cases[text]) for doc_id, text in rows])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if cases[row[1]] == UNCONTAMINATED_RESULT],
    )


def test_shared_window_optimization_matches_plain_join(spark):
    rng = random.Random(4)

    def random_question() -> str:
        buyer, recipient = rng.sample(["Ana", "Ben", "Kim", "Jo"], 2)
        amounts = (f"{rng.randrange(2, 9)} kg" for _ in range(2))
        return QUESTION_TEMPLATE.format(
            buyer, recipient, *amounts, rng.choice([buyer, "Lee"]), recipient
        )

    item_texts = [
        f"{random_text('prompt', 15)} {random_text(n % 3, 9)} {random_text(n + 9, n % 20)}"
        for n in range(90)
    ]
    item_texts += [
        f"{random_text(n + 200, 3 + n)} {random_text('closing', 11)}" for n in range(20)
    ]
    item_texts += [random_question() for _ in range(70)]
    passages = [
        *item_texts[::3],
        *(random_question() for _ in range(20)),
        random_text("prompt", 15),
    ]
    for words in (rng.choice(item_texts).split() for _ in range(200)):
        start = rng.randrange(len(words) - 8)
        passages.append(" ".join(words[start : start + rng.randrange(8, 24)]))
    docs_df = documents(
        spark,
        enumerate(
            f"{random_text(-n, n % 7)} {passage}" for n, passage in enumerate(passages)
        ),
    )
    benchmark_df = table(spark, enumerate(item_texts), BENCHMARK_SCHEMA)

    plain_join_config = OverlapConfig(shared_from=10**6)
    baseline = (
        find_contamination(docs_df, benchmark_df, plain_join_config)
        .drop("n_items")
        .toArrow()
    )
    assert 100 < sum(baseline["contaminated"].to_pylist()) < len(passages) - 50
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df).drop("n_items"),
        collect_sorted_rows(baseline),
    )


def test_shared_window_is_matched_once_per_document(spark):
    def make_windows(id_col: str, count: int, unique_window_expr: str):
        explode_expr = f"posexplode(array(-1, {unique_window_expr})) AS ({id_col}_position, window)"
        return spark.range(count).selectExpr(
            f"id AS {id_col}", "false AS templated", explode_expr
        )

    item_windows_df = make_windows("item", 500, "id").selectExpr(
        "*", "9 AS n_tokens", "array(0L) AS item_slots"
    )
    matches_df = join_windows(make_windows("key", 1000, "id + 499"), item_windows_df, 8)
    shared_matches = [(key, 0, -1) for key in range(1000)]
    assert_rows_equal(
        matches_df.select("key", "item", "window"),
        [*shared_matches, (0, 499, -1), (0, 499, 499)],
    )


def test_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, LONG_ITEM)]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df.drop("coverage"), [(1, *UNCONTAMINATED_RESULT)])
    assert (
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_substring_search_on_sample_data(spark):
    data_dir = sample_folder("sf0.1")
    items = read_corpus(spark, data_dir, "benchmark").toArrow()["text"].to_pylist()
    items = [item.casefold() for item in items]
    docs = read_corpus(spark, data_dir, "documents").toArrow().to_pylist()
    texts = {doc["doc_id"]: doc["text"].casefold() for doc in docs}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        benchmark_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
