"""The message formats in plain Python, one value at a time, to check the column functions by."""

from __future__ import annotations

import io
import json
import re
import struct

KEY = (1, {"key_ms": "long"})
ARRIVAL = (
    2,
    {
        "station_id": "long",
        "train_id": "string",
        "direction": "string",
        "line": "string",
        "train_status": "string",
        "prev_station_id": "long?",
        "prev_direction": "string?",
    },
)
TURNSTILE = (3, {"station_id": "long", "station_name": "string", "line": "string"})
WEATHER = (4, {"temperature": "float", "status": "string"})
AVRO_FEEDS = {"arrival": ARRIVAL, "turnstile": TURNSTILE, "weather": WEATHER}
TOPICS = {
    "transit.station.turnstile.v1": "turnstile",
    "transit.weather.v1": "weather",
    "transit.stations.table.v1": "station",
    "TURNSTILE_SUMMARY": "count",
}


def get_feed_name(topic: str) -> str | None:
    return (
        "arrival"
        if re.fullmatch(r"(?s)transit\..+\.arrivals\.v1", topic)
        else TOPICS.get(topic)
    )


def encode(schema: tuple, *values: object) -> bytes:
    schema_id, fields = schema
    return struct.pack(">bi", 0, schema_id) + b"".join(
        map(_encode_field, fields.values(), values)
    )


def _encode_field(kind: str, value) -> bytes:
    if kind.endswith("?"):
        return b"\0" if value is None else b"\2" + _encode_field(kind[:-1], value)
    if kind == "float":
        return struct.pack("<f", value)
    if kind == "string":
        return _encode_field("long", len(value.encode())) + value.encode()
    rest = 2 * value if value >= 0 else -2 * value - 1
    written = []
    while rest > 127:
        rest, low = divmod(rest, 128)
        written.append(low + 128)
    return bytes([*written, rest])


def decode(schema: tuple, message: bytes | None) -> dict | str:
    """The fields of an Avro message, or the reason why it has none."""
    schema_id, fields = schema
    if message is None:
        return "no_value"
    stream = io.BytesIO(message)
    if stream.read(5) != struct.pack(">bi", 0, schema_id):
        return "bad_header"
    try:
        record = {name: _decode_field(kind, stream) for name, kind in fields.items()}
    except (ValueError, OverflowError, struct.error):
        return "bad_body"
    return "bad_body" if stream.read() else record


def _decode_field(kind: str, stream: io.BytesIO):
    if kind.endswith("?"):
        if (branch := _decode_field("long", stream)) not in (0, 1):
            raise ValueError("no such branch")
        return _decode_field(kind[:-1], stream) if branch else None
    if kind == "float":
        return struct.unpack("<f", stream.read(4))[0]
    if kind == "string":
        size = _decode_field("long", stream)
        if len(content := stream.read(size)) != size:
            raise ValueError("cut text")
        return content.decode()
    number = 0
    for place in range(10):
        (byte,) = stream.read(1)
        number += byte % 128 * 128**place
        if byte < 128 and number < 2**64:
            return -(number + 1) // 2 if number % 2 else number // 2
    raise ValueError("not a 64-bit number")


def decode_value(feed: str, message: bytes | None) -> dict | str:
    """The fields of a message of any feed, or the reason why it has none."""
    if feed in AVRO_FEEDS or message is None:
        return decode(AVRO_FEEDS.get(feed, KEY), message)
    try:
        document = json.loads(message.decode())
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    numbers = {name: value for name, value in document.items() if type(value) is int}
    if feed == "count":
        required = {"station_id": numbers.get("STATION_ID")}
        optional = {"entries": numbers.get("COUNT", 0)}
    else:
        required = {name: document.get(name) for name in ("station_name", "line")}
        required["station_id"] = numbers.get("station_id")
        optional = {"stop_order": numbers.get("order")}
    return "missing_field" if None in required.values() else required | optional
