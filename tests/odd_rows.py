"""Small edge-case tables: ties, nulls, boundary times, duplicates, hot keys and malformed payloads.

All people, addresses, phone numbers and corrupted messages here are synthetic test data.
"""

from __future__ import annotations

import base64
import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalbox.sources.tables import SCHEMAS
from tests import wire

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
FRIDAY = datetime(2024, 2, 23, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
STATIONS = [1, 1, 1, 1, 2, 3, 4, 5, 6, -7, 0, 2**40]
NAMES = ["Elm", "elm", "Elm ", "Oak", "D'Arcy/Mill-End Rd", "Éßİ Σ", "🚉", ""]
LINES = ["red", "red", "red", "blue", "green", "Red", "amber"]
STATUSES = ["in_service"] * 4 + ["broken_down", "broken_down", "out_of_service"]
EMAILS = ["desk@care.example"] * 6 + [f"c{n}@home.example" for n in range(9)]
EMAILS += ["C1@home.example", " c2@home.example ", "é@home.example", ""]


def write_tables(base_dir: Path, tables: dict[str, list[tuple]], part: int = 0) -> str:
    """Atomically add one Parquet file to each table, so streams never read a partial file."""
    for name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            (column, ARROW_TYPES[type_name]) for column, type_name in fields
        )
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_dir / "_pending")
        (table_dir / "_pending").rename(table_dir / f"part-{part}.parquet")
    return str(base_dir)


def read_rows(base_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table as dictionaries."""
    return pq.read_table(f"{base_dir}/{table_name}.parquet").to_pylist()


def b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def change_event(key: str, *members: dict) -> str:
    """Build the JSON change event for writing ``members`` to the sorted set ``key``."""
    entries = [{"element": b64(json.dumps(member)), "score": 0.0} for member in members]
    event = {"key": b64(key), "existType": "NONE", "ch": False, "incr": True}
    return json.dumps(event | {"zSetEntries": entries, "zsetEntries": entries})


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, in arbitrary order."""
    factory = _RowFactory(seed)
    return {
        "stops": factory.shuffled(
            [factory.stop(stop_id) for stop_id in range(-3, 60, 2)]
        ),
        "stop_file_lines": factory.stop_file_lines(),
        "turnstile_entries": factory.log(900, factory.entry),
        "train_arrivals": factory.log(700, factory.arrival),
        "train_positions": factory.log(120, factory.position),
        "gate_counts": factory.log(60, factory.gate_count),
        "weather_readings": factory.log(70, factory.reading),
        "ridership_months": factory.shuffled(
            [factory.month(row_no) for row_no in range(1, 40, 3)]
        ),
        "ridership_curve": [
            (hour, factory.ratio()) for hour in range(-1, 26) if hour != 8
        ],
        "broker_log": factory.log(500, factory.message),
        "store_changes": factory.log(320, factory.change),
        "risk_events": factory.log(400, factory.risk_event),
    }


class _RowFactory(random.Random):
    def any(self, *values):
        return self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def log(self, count: int, make_row) -> list[tuple]:
        rows = [
            (seq, *make_row()) for seq in self.sample(range(-(10**12), 10**14), count)
        ]
        return self.shuffled(
            rows + self.sample(rows, count // 10) + rows[:1] * (count // 20)
        )

    def instant(self, days: int = 5) -> datetime:
        hours = self.any(0, 7, 7, 8, 9, 23)
        minutes = self.any(0, 0, 2, 10, 20, 30, 50)
        micros = self.any(0, 0, 0, 1, -1, 1_500_000)
        return FRIDAY + timedelta(self.randrange(days), 0, micros, 0, minutes, hours)

    def times(self) -> tuple[datetime, datetime]:
        ts = self.instant()
        return ts, ts + timedelta(
            seconds=self.any(0, 0.0004, -0.0004, 600, 600.000001, 108_000)
        )

    def stop(self, stop_id: int) -> tuple:
        line_flags = [self.random() < 0.4 for _ in range(3)]
        stop_order = self.any(None, -1, 0, 1, 1, 2, 9, 2**31 - 1)
        station_id = self.any(*STATIONS, 8, 9)
        return (
            stop_id,
            "N",
            "Stop",
            self.choice(NAMES),
            "Hall",
            station_id,
            stop_order,
            *line_flags,
        )

    def stop_file_lines(self) -> list[tuple]:
        edge_cases_by_column = {
            0: ["", "x", "+5", "005", " 7", "9223372036854775808", "1", "1.0"],
            1: ["NE", "", "é", '""'],
            2: ["é" * 70, "é" * 71, '"a, ""b"""', " back\\slash ", "two,fields"],
            5: ["4x", "-4", "1e3"],
            6: ["", "2147483648", "-2147483648", "4.5"],
            7: ["yes", "1", "tRuE", " true", ""],
        }
        line_template = "{},N,Stop,Elm,Hall,1,1,TRUE,FALSE,false"
        csv_lines = [line_template.format(stop_id) for stop_id in range(40, 90)] + [
            "",
            "88,N",
        ]
        for column_index, values in edge_cases_by_column.items():
            for value in values:
                fields = line_template.format(100 + len(csv_lines)).split(",")
                csv_lines.append(
                    ",".join(
                        [*fields[:column_index], value, *fields[column_index + 1 :]]
                    )
                )
        csv_lines, rows = self.shuffled(csv_lines), []
        for start in range(0, len(csv_lines), 2):
            for line_no, text in enumerate(
                ["header", *csv_lines[start : start + 2]], start=1
            ):
                rows.append((len(rows), f"stops_{start:03}.csv", line_no, text))
        return self.shuffled(rows)

    def place(self) -> tuple:
        return tuple(
            self.maybe(self.choice(values)) for values in (STATIONS, NAMES, LINES)
        )

    def entry(self) -> tuple:
        if self.random() < 0.05:
            spike_ts = FRIDAY + timedelta(hours=12, seconds=self.randrange(3600))
            return spike_ts, spike_ts, 2, "Oak", "blue"
        return *self.times(), *self.place()

    def arrival_fields(self) -> tuple:
        train_id = self.any("X", "X", "Y", "y")
        direction = self.any("a", "a", "b", "A")
        prev_platform = self.maybe(self.any(*STATIONS, 99)), self.maybe(
            self.any("a", "b", "B", "")
        )
        line = self.choice(LINES)
        status = self.choice(STATUSES)
        return self.choice(STATIONS), train_id, direction, line, status, *prev_platform

    def arrival(self) -> tuple:
        return *self.times(), *self.arrival_fields()

    def position(self) -> tuple:
        station_id, name, line = self.place()
        train_id = self.maybe(self.any("X", "Y"))
        direction = self.any("a", "b")
        return (
            self.instant(),
            line,
            train_id,
            station_id,
            name,
            direction,
            self.choice(STATUSES),
        )

    def gate_count(self) -> tuple:
        pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
        ts = self.any(self.instant(), self.instant(), pre_epoch_ts)
        return ts, *self.place(), self.any(None, -2, 0, 1, 1, 3, 130)

    def reading(self) -> tuple:
        temperature = self.any(
            None, NAN, -INFINITY, -3.7, -0.0, 9.99, 10.0, self.uniform(-20, 90)
        )
        status = self.any(
            None, "partly_cloudy", "precipitation", "precipitation", "WINDY_day"
        )
        return *self.times(), temperature, status

    def month(self, row_no: int) -> tuple:
        rides = [
            self.any(None, NAN, INFINITY, 2.5, 3.5, -40.5, 0.0, 2400.49)
            for _ in range(3)
        ]
        name = self.any(None, "", ' a, "b" ', "Éß\\", "two\nlines")
        month = self.any(
            None, "02/29/2024", "02/30/2024", "2/1/2024", "2024-02-01", "01/01/2024 "
        )
        return (
            row_no,
            self.maybe(self.choice(STATIONS)),
            name,
            month,
            *rides,
            self.maybe(5),
        )

    def ratio(self) -> float | None:
        return self.any(None, NAN, -0.25, 0.0, 0.125, 0.125, 0.01, 0.3)

    def damaged(self, message: bytes) -> bytes | None:
        if self.random() < 0.75:
            return message
        truncated = message[: self.randrange(len(message))]
        padded = message + b"\0"
        bad_header = b"\1" + message[1:]
        return self.any(
            None, b"", truncated, padded, bad_header, message[:-1] + b"\xff", b"[1]"
        )

    def message(self) -> tuple:
        station_id = self.choice(STATIONS)
        name = self.choice(NAMES)
        line = self.choice(LINES)
        arrival = wire.encode(wire.ARRIVAL, *self.arrival_fields())
        station_payload = {
            "station_id": self.any(station_id, station_id, station_id, "1"),
            "line": line,
        }
        station_payload |= {
            "station_name": self.maybe(name),
            "order": self.any(None, 1, 2, "3"),
        }
        summary_payload = {self.any(*["STATION_ID"] * 5, "station_id"): station_id}
        summary_payload["COUNT"] = self.any(
            None, 4.5, self.randrange(99), self.randrange(99)
        )
        topic, value = self.any(
            ("transit.elm.arrivals.v1", arrival),
            ("transit.é.b.arrivals.v1", arrival),
            (
                self.any(
                    "transit..arrivals.v1",
                    "transitXa.arrivals.v1",
                    "Transit.a.arrivals.v1",
                ),
                arrival,
            ),
            (
                "transit.station.turnstile.v1",
                wire.encode(wire.TURNSTILE, station_id, name, line),
            ),
            (
                "transit.weather.v1",
                wire.encode(wire.WEATHER, self.any(NAN, -3.7, 1e-45), "sunny"),
            ),
            (
                "transit.stations.table.v1",
                json.dumps(station_payload, ensure_ascii=False).encode(),
            ),
            ("TURNSTILE_SUMMARY", json.dumps(summary_payload).encode()),
        )
        key = (
            wire.encode(wire.KEY, self.any(-1, 0, 2**62))
            if value[0] == 0
            else b"%d" % station_id
        )
        step = self.randrange(40)
        received_at = FRIDAY + timedelta(
            days=3, hours=6, minutes=5 * (step + self.randrange(4))
        )
        offset = step if step < 30 else step * 100_000
        return (
            topic,
            self.randrange(3),
            offset,
            received_at,
            self.damaged(key),
            self.damaged(value),
        )

    def garbled(self, text: str) -> str | None:
        if self.random() < 0.88:
            return text
        return self.any(
            None, "", " ", text[:-1], f"{text} x", text * 2, f"[{text}]", "null", "{}"
        )

    def customer(self) -> dict:
        birthdays = ["1951-04-09"] * 3 + [
            "1959",
            "1940-01-01",
            "1962-1",
            "",
            "19500-01-01",
            None,
        ]
        return {
            "email": self.maybe(self.choice(EMAILS)),
            "customerName": self.any("Ada", "Ada", "Ada", 'Ada "Pip" É', None),
            "phone": self.any(
                *[None, "n/a"] * 12, "5550001", "(555) 0001", 5550002, "555-0003"
            ),
            "birthDay": self.choice(birthdays),
        }

    def step_test(self) -> dict:
        start_ms = int(self.instant(20).timestamp()) * 1000
        step_millis = [self.randrange(600, 1200)] * self.any(0, 29, 30, 30, 30, 32)
        return {
            "customer": self.maybe(self.choice(EMAILS[:9])),
            "startTime": self.any(
                *[start_ms] * 6, int(FRIDAY.timestamp()) * 1000, str(start_ms), 1.5
            ),
            "stepMillis": self.any(*[step_millis] * 8, ["900", *step_millis], "many"),
        }

    def change(self) -> tuple:
        key = self.any("Customer", "Customer", "Archive", "Assessment", "Assessment")
        make_member = self.step_test if key == "Assessment" else self.customer
        event = json.loads(
            change_event(key, *(make_member() for _ in range(self.any(1, 1, 1, 1, 3))))
        )
        if self.random() < 0.15:
            invalid_elements = [
                None,
                "*not base64*",
                "QUJDR",
                "/w==",
                b64("visitor"),
                b64("[]"),
            ]
            invalid_entry = self.any(
                *({"element": element} for element in invalid_elements), {}, 5, None
            )
            event["zSetEntries"] = self.any(
                *[[invalid_entry, *event["zSetEntries"]]] * 4, [], "none", None
            )
            event |= self.any(
                {}, {"ch": "true"}, {"incr": 1}, {"existType": 7}, {"key": "?"}
            )
        return self.instant(20), self.garbled(json.dumps(event))

    def risk_event(self) -> tuple:
        ts = self.instant(20)
        non_utc_date = ts.astimezone(
            timezone(-timedelta(hours=3, minutes=30))
        ).isoformat()
        valid_dates = [ts.isoformat().replace("+00:00", "Z")] * 16 + [non_utc_date] * 4
        invalid_dates = [
            "2024-02-30T00:00:00Z",
            "2024-02-26",
            "2024-02-26T07:00:00",
            "pending",
            5,
            None,
        ]
        event = {
            self.any(*["customer"] * 20, "Customer"): self.maybe(
                self.any(*EMAILS, "C3@home.example")
            ),
            "score": self.any(
                *[self.randrange(-30, 30) / 2] * 12, 10, 0, "2.5", None, True
            ),
            "riskDate": self.any(*valid_dates, *invalid_dates),
        }
        return ts, self.garbled(json.dumps(event, indent=self.any(None, 1)))
