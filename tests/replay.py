"""Pure-Python reference consumer that processes messages one at a time to verify the Spark jobs."""

from __future__ import annotations

from tests import wire

LINES = ("red", "blue", "green")


def deduplicate_log(rows: list[dict]) -> list[dict]:
    """Deduplicate log rows by ``seq`` and return them in delivery order."""
    by_seq = {row["seq"]: row for row in rows}
    return [by_seq[seq] for seq in sorted(by_seq)]


def decode_valid_messages(messages: list[dict], *feeds: str) -> list[dict]:
    """Return the well-formed messages from ``feeds``, merged with their decoded fields."""
    return [
        message | fields | {"feed": feed}
        for message in messages
        if (feed := wire.get_feed_name(message["topic"])) in feeds
        and isinstance(fields := wire.decode_value(feed, message["msg_value"]), dict)
    ]


def replay_board(messages: list[dict]) -> list[tuple]:
    """Apply all messages in order and return the final status board rows."""
    board = {}

    def update_if_exists(line, station_id, field, value):
        if (line, station_id) in board:
            board[line, station_id][field] = value

    for msg in decode_valid_messages(
        deduplicate_log(messages), "station", "arrival", "count"
    ):
        if msg["feed"] == "count":
            for line in LINES:
                update_if_exists(line, msg["station_id"], "entries", msg["entries"])
        elif msg["feed"] == "arrival":
            if msg["prev_station_id"] and msg["prev_direction"]:
                update_if_exists(
                    msg["line"],
                    msg["prev_station_id"],
                    msg["prev_direction"] == "a",
                    (None, None),
                )
            train = msg["train_id"], msg["train_status"].replace("_", " ")
            update_if_exists(
                msg["line"], msg["station_id"], msg["direction"] == "a", train
            )
        elif msg["line"] in LINES:
            board[msg["line"], msg["station_id"]] = {
                "station": (msg["station_name"], msg["stop_order"])
            }
    empty_platform = None, None
    return [
        (
            *key,
            *row["station"],
            *row.get(True, empty_platform),
            *row.get(False, empty_platform),
            row.get("entries", 0),
        )
        for key, row in board.items()
    ]
