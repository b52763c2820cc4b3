"""Test Avro, JSON, base64 and time handling. Email addresses and corrupt messages are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalbox.functions import avro, clock, values
from signalbox.operators.payloads import (
    decode_avro,
    decode_json,
    encode_json,
    split_malformed,
)
from signalbox.plans.risk.messages import (
    CUSTOMER_SCHEMA,
    parse_customer_birth_years,
    decode_zset_changes,
)
from signalbox.plans.topics.feeds import ARRIVALS, EVENT_KEY_SCHEMA, TURNSTILE, WEATHER
from signalbox.sources.tables import SCHEMAS
from tests import wire
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_rows import FRIDAY, change_event


def apply_column_function(
    spark, function, inputs: list, data_type: str = "string"
) -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, given {data_type}")
    return [
        value for _, value in collect_sorted_rows(df.select("place", function("given")))
    ]


def encode_rows(spark, record: avro.Record, rows: list[tuple]):
    schema = ", ".join(f"{field.name} {field.type}" for field in record.fields)
    return spark.createDataFrame(rows, schema).select(
        avro.encode_message(record).alias("msg_value")
    )


@pytest.mark.parametrize(
    ("record", "row", "body"),
    [
        (EVENT_KEY_SCHEMA, (1000,), "d00f"),
        (TURNSTILE.schema, (64, "Elm", "red"), "8001 06456c6d 06726564"),
        (WEATHER.schema, (70.0, "sunny"), "00008c42 0a73756e6e79"),
        (
            ARRIVALS.schema,
            (1, "X", "a", "", "ok", None, None),
            "02 0258 0261 00 046f6b 00 00",
        ),
        (
            ARRIVALS.schema,
            (1, "X", "a", "", "ok", 2, "b"),
            "02 0258 0261 00 046f6b 0204 020262",
        ),
    ],
)
def test_known_avro_bytes(spark, record, row, body):
    messages_df = encode_rows(spark, record, [row])
    assert_rows_equal(
        messages_df, [(bytes([0, 0, 0, 0, record.schema_id]) + bytes.fromhex(body),)]
    )
    assert_rows_equal(
        decode_avro(messages_df, record).drop("msg_value"), [(*row, None)]
    )


LONG_STRATEGY = st.integers(-(2**63), 2**63 - 1)
TEXT_STRATEGY = st.text() | st.just("é" * 9000)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            LONG_STRATEGY,
            *[TEXT_STRATEGY] * 4,
            st.none() | LONG_STRATEGY,
            st.none() | TEXT_STRATEGY,
        ),
        min_size=20,
    )
)
def test_arrival_avro_round_trip(spark, rows):
    rows = [*rows, (-(2**63), "", "", "", "", 2**63 - 1, "")]
    result_df = decode_avro(encode_rows(spark, ARRIVALS.schema, rows), ARRIVALS.schema)
    assert_rows_equal(
        result_df, [(wire.encode(wire.ARRIVAL, *row), *row, None) for row in rows]
    )


def test_null_required_field_encodes_to_null_message(spark):
    assert_rows_equal(
        encode_rows(spark, WEATHER.schema, [(None, "sunny"), (1.0, None)]),
        [(None,), (None,)],
    )


def test_fuzzed_avro_decoding_matches_reference_decoder(spark):
    rng = random.Random(3)
    valid_message = wire.encode(
        wire.ARRIVAL, 2**62, "Zug é", "a", "red", "ok", -300, "b"
    )
    messages = [None, *(valid_message[:size] for size in range(len(valid_message)))]
    for _ in range(3000):
        pos = rng.randrange(len(valid_message) + 1)
        patch = bytes(
            rng.choices([0, 1, 2, 4, 0x7F, 0x80, 0xC3, 0xFE, 0xFF], k=rng.randrange(12))
        )
        messages.append(
            valid_message[:pos]
            + patch
            + valid_message[pos + rng.choice([0, 1, len(patch)]) :]
        )
    expected = []
    for message in messages:
        decoded = wire.decode(wire.ARRIVAL, message)
        fields_and_reason = (
            [*decoded.values(), None]
            if isinstance(decoded, dict)
            else [*[None] * 7, decoded]
        )
        expected.append((message, *fields_and_reason))
    messages_df = spark.createDataFrame(
        [(message,) for message in messages], "msg_value binary"
    )
    assert_rows_equal(decode_avro(messages_df, ARRIVALS.schema), expected)


def test_json_must_be_one_complete_object(spark):
    texts = [
        "",
        " ",
        "nope",
        "null",
        "5",
        '"a"',
        '[{"n":1}]',
        '{"n":1',
        '{"n":1,"',
        '{"n":1} x',
    ]
    texts += [
        '{"n":1}{}',
        '{"n":1},{}',
        '{"n":1}]}',
        "{'n':1}",
        '{"n":NaN}',
        '{"n":1,}',
        '{"n":01}',
    ]
    texts += [
        '{"n":"x","other":[1,,2]}',
        '{"n":1}],"x":[1',
        '{"n":1}],"end":true} junk',
    ]
    messages_df = spark.createDataFrame([(text,) for text in texts], "msg_value string")
    assert_rows_equal(
        decode_json(messages_df, "n double"),
        [(text, None, "not_json") for text in texts],
    )


def test_json_with_duplicate_keys_and_type_mismatch_is_accepted(spark):
    text = '{"customer":"a","score":"1.5","x":1,"x":2}'
    messages_df = spark.createDataFrame([(text,)], "msg_value string")
    assert_rows_equal(
        decode_json(messages_df, "customer string, score double"),
        [(text, "a", None, None)],
    )


def test_fuzzed_json_validation_matches_strict_parser(spark):
    def get_expected_reason(text: str) -> str | None:
        try:
            return None if isinstance(json.loads(text), dict) else "not_json"
        except ValueError:
            return "not_json"

    rng = random.Random(8)
    valid_json = '{"text":"a\\n","n":1.5,"list":[1,{"a":null}],"more":{"b":[true,"c"]}}'
    fragments = [*'{}[]",:\\ \t0-.e', '"n":"x",', '"x":1,', "],", ',"x":[', "null"]
    texts = set()
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        texts.add(text)
    messages_df = spark.createDataFrame([(text,) for text in texts], "msg_value string")
    decoded_df = decode_json(messages_df, "text string, n double, list array<double>")
    assert_rows_equal(
        decoded_df.select("msg_value", "reason"),
        [(text, get_expected_reason(text)) for text in texts],
    )


def test_avro_int_uses_long_encoding_and_rejects_32_bit_overflow(spark):
    record = avro.Record(9, (avro.Field("n", "int"),))
    valid_ints = [0, -1, 2**31 - 1, -(2**31)]
    encoded = {
        n: wire.encode((9, {"n": "long"}), n)
        for n in [*valid_ints, 2**31, -(2**31) - 1]
    }
    assert_rows_equal(
        encode_rows(spark, record, [(n,) for n in valid_ints]),
        [(encoded[n],) for n in valid_ints],
    )
    messages_df = spark.createDataFrame(
        [(data,) for data in encoded.values()], "msg_value binary"
    )
    expected = [(n, None) if n in valid_ints else (None, "bad_body") for n in encoded]
    assert_rows_equal(decode_avro(messages_df, record).drop("msg_value"), expected)


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        ' {"text": "a\\u00e9", "n": 2, "more": {"n": 3}}\n': ("aé", 2, None, None),
        '{"text": 15, "n": "2", "list": [1, "2", null, 2.5]}': (
            "15",
            None,
            [1, None, None, 2.5],
            None,
        ),
        '{"list": {"a": [1]}, "n": 2.5, "text": {"a": true}}': (
            '{"a":true}',
            None,
            None,
            None,
        ),
        '{"n": 2147483648, "text": "", "list": []}': ("", None, [], None),
        '{"Text": "a", "n": [1], "N": 1}': (None, None, None, "missing_field"),
        None: (None, None, None, "no_value"),
    }
    messages_df = spark.createDataFrame([(text,) for text in cases], "msg_value string")
    decoded_df = decode_json(
        messages_df, "text string, n int, list array<double>", required=["text"]
    )
    assert_rows_equal(decoded_df, [(text, *fields) for text, fields in cases.items()])
    assert [df.count() for df in split_malformed(decoded_df)] == [4, 2]


def test_encode_json_preserves_numeric_types_and_nulls(spark):
    df = spark.sql(
        "SELECT 1 AS seq, 7 AS id, float(28.5) AS score, '1951' AS year, int(NULL) AS n"
    )
    messages_df = encode_json(
        df, "id", {"score": "score", "birthYear": "year", "order": "n"}
    )
    assert_rows_equal(
        messages_df, [(1, b"7", b'{"score":28.5,"birthYear":"1951","order":null}')]
    )


def test_decodes_zset_members_from_change_events(spark):
    ada = {"email": "ada@example.com", "birthDay": "1951-04-09"}
    bob = {"email": "bob@example.com", "birthDay": "unknown"}
    events = [
        ("Customer", ada, bob),
        ("Other", bob),
        ("Customer",),
        ("Staff", {"email": "x"}),
    ]
    rows = [(seq, FRIDAY, change_event(*event)) for seq, event in enumerate(events)]
    changes_df = spark.createDataFrame(rows, SCHEMAS["store_changes"])
    assert_rows_equal(
        parse_customer_birth_years(changes_df).select("seq", "birth_year"),
        [(0, "1951"), (1, "unknown")],
    )
    members_df = decode_zset_changes(
        changes_df, CUSTOMER_SCHEMA, store_key="Customer", all_entries=True
    )
    assert_rows_equal(members_df.select("seq", "member_no"), [(0, 0), (0, 1)])


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            values.base64_text,
            {"w6k=": "é", "": "", "w6k": None, "/w==": None, "w 6k": None},
        ),
        (
            values.slug,
            {"D'Arcy/Mill-End Rd": "darcy_and_mill_end_rd", "Süd’s.É": "süd’s.é"},
        ),
        (
            lambda text: values.strict_cast(text, "int"),
            {
                "-07": -7,
                "+1": 1,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "2147483648": None,
            },
        ),
        (
            clock.parse_us_date,
            {"02/29/2024": date(2024, 2, 29), "02/29/2023": None, "2/01/2024": None},
        ),
        (
            clock.parse_instant,
            {
                "2024-01-01T00:00:00.25-00:30": datetime(2024, 1, 1, 0, 30, 0, 250_000),
                "2024-01-01T00:00:00Z\n": None,
                "2024-01-01T24:00:00Z": None,
                "2024-01-01 00:00:00Z": None,
            },
        ),
    ],
    ids=["base64", "slug", "integer", "date", "instant"],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, list(cases)) == list(cases.values())


def test_pre_epoch_timestamps_round_down(spark):
    ts = F.timestamp_micros(F.lit(-1))
    result_df = spark.range(1).select(
        clock.to_utc_date(ts), clock.hour_of_day(ts), clock.hour_start(ts)
    )
    assert_rows_equal(result_df, [(date(1969, 12, 31), 23, datetime(1969, 12, 31, 23))])
