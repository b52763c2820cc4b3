"""Test PII detection and masking against a regex reference. All identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from signalbox.llm.jobs import personal_data_report
from signalbox.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_seed_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_regex_reference_on_random_fragments(spark, tmp_path):
    fragments = [
        "a@b.co",
        "_x@y.z",
        "10.0.0.7",
        "0000255",
        "256",
        "4111 1111 1111 1111",
        "1",
    ]
    fragments += ["+1 (555) 010-0199", "000000000000", *".. -+@\n\x01\x00é🚉"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(1500)
    ]
    rows += [(None, "a@b.co"), (7, None), rows[9], (9, "1.2.3.4")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = personal_data_report(spark, str(tmp_path)).toArrow()
    expected_rows, expected_spans = [], set()
    for doc_id, text in rows:
        spans = ",".join(":".join(map(str, span)) for span in find_seed_spans(text))
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected_rows.append(
            (doc_id, *(spans.count(kind) for kind in PII_PATTERNS), digest)
        )
        expected_spans.add((doc_id, spans))
    assert_rows_equal(report.drop_columns("spans"), expected_rows)
    for row in report.to_pylist():
        seed_spans = [
            span for span in row["spans"].split(",") if not span.startswith("id:")
        ]
        assert (row["doc_id"], ",".join(seed_spans)) in expected_spans


def test_bootstrapping_propagates_from_seeds_through_two_patterns(spark):
    texts = [f"login: user{n}@mail.example" for n in range(30)]
    texts += [f"login: QX-{n}000, badge = QX-{n}000" for n in range(6)]
    texts += ["Badge = ZZ99812", *(f"model AB{n}0000" for n in range(9))]
    texts += ["model x@y.example"] * 50
    docs_df = documents(spark, enumerate(texts))

    def collect_learned_ids(config: BootstrapConfig) -> set[str]:
        results = find_personal_data(docs_df, config).collect()
        return {
            texts[doc_id][s.start : s.end]
            for doc_id, spans in results
            for s in spans
            if s.kind == "id"
        }

    first_iteration_ids = {f"QX-{n}000" for n in range(6)}
    assert collect_learned_ids(
        BootstrapConfig(iterations=1, known=["AB00000"])
    ) == first_iteration_ids | {"AB00000"}
    assert collect_learned_ids(BootstrapConfig()) == first_iteration_ids | {"ZZ99812"}


def test_seed_phone_format_detects_national_and_adjacent_numbers(spark):
    cases = {f"+1 (555) 010-01{n:02}": "[PHONE]" for n in range(9)} | {
        "desk (555) 010-0150.": "desk [ID].",
        "+1 (555) 010-0151 192.168.100.200": "[ID] [IP]",
        "volume (1999) 120-135": "volume (1999) 120-135",
    }
    masked_df = mask_personal_data(documents(spark, enumerate(cases)))
    assert_rows_equal(
        masked_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_masking_preserves_other_content_and_handles_long_runs(spark):
    long_runs = "a" * 200_000 + " @ " + "1" * 200_000 + " x@" + "b." * 100_000
    cases = {
        "🚉 a@b.co\ufeff, 10.0.0.7": "🚉 [EMAIL]\ufeff, [IP]",
        "call +000 000 000 000.": "call [PHONE].",
        "10.0.0.7@b.co!": "[EMAIL]!",
        "nothing, version 2.0": "nothing, version 2.0",
        "é a@b.co " * 5000: "é [EMAIL] " * 5000,
        long_runs: long_runs[: long_runs.index("x@")] + "[EMAIL].",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [(doc_id, text, "mine") for doc_id, text in enumerate(cases.values())]
    assert_rows_equal(masked_df.select("doc_id", "text", "spans"), expected)


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
