"""Maintain the live status board from decoded tables or directly from the raw topics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.keyed import latest_by_key, union_feeds, stack
from signalbox.operators.payloads import filter_well_formed
from signalbox.plans.board.platforms import to_platform_changes
from signalbox.plans.network.stations import LINES, classify_stops, line_roster
from signalbox.plans.topics.feeds import COUNTS, FEEDS, STATIONS
from signalbox.run import Run
from signalbox.sources.feeds import read_feeds
from signalbox.sources.stored import BatchTable, KeyedTable
from signalbox.sources.tables import DataSource, get_column_names, stream_table
from signalbox.sources.topics import read_topic
from signalbox.streaming.sinks import (
    RunningStream,
    await_streams,
    upsert_to_table,
    write_batches,
)

BOARD_KEY = ("line", "station_id")
BOARD_FEEDS = ("station", "arrival", "count")
_QUARANTINE_COLUMNS = (*get_column_names("broker_log"), "reason", "feed")


class MissingTopicError(LookupError):
    """Raised when a required topic has no messages yet."""


def to_station_changes(station_messages: DataFrame) -> DataFrame:
    """Map decoded station messages to the output schema of `classify_stops`."""
    return station_messages.selectExpr(
        "seq", "station_id", "station_name", "`order` AS stop_order", "line"
    )


def to_entry_totals(summaries: DataFrame) -> DataFrame:
    """Map decoded summary messages to ``entries`` per station, treating a null count as 0."""
    return summaries.selectExpr(
        "seq", "STATION_ID AS station_id", "nvl(`COUNT`, 0) AS entries"
    )


@dataclass(frozen=True)
class BoardFeeds:
    """The input DataFrames of the status board.

    ``counts`` holds either totals, as returned by `to_entry_totals`, or one row per rider with no
    ``entries`` column.
    """

    stations: DataFrame
    arrivals: DataFrame
    counts: DataFrame

    @classmethod
    def of_messages(cls, decoded_feeds: Mapping[str, DataFrame]) -> BoardFeeds:
        """Build the inputs from the well-formed messages of the decoded `BOARD_FEEDS`."""
        stations, arrivals, counts = (
            filter_well_formed(decoded_feeds[name]) for name in BOARD_FEEDS
        )
        return cls(to_station_changes(stations), arrivals, to_entry_totals(counts))


def route_messages(feeds: BoardFeeds, lines: Sequence[str] = LINES) -> DataFrame:
    """Union the feeds into one row per message and line. Entry totals fan out to every line."""
    return union_feeds(
        station=feeds.stations.select("seq", "line", "station_id", "station_name"),
        arrival=feeds.arrivals.select("seq", "line", "station_id", "train_id"),
        count=feeds.counts.withColumn("line", F.explode(F.lit(list(lines)))),
    ).filter(F.col("line").isin(*lines))


def join_station_entries(roster: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each station's latest entry total, or 0. Transfer stations repeat it on each line."""
    latest_totals = latest_by_key(totals, ["station_id"], ["seq"])
    entries = F.expr("nvl(entries, 0) AS entries")
    return roster.join(latest_totals, "station_id", "left").select(
        *roster.columns, entries
    )


def build_status_board(
    feeds: BoardFeeds, reset_on_update: bool = False, lines: Sequence[str] = LINES
) -> DataFrame:
    """Return the trains and entry count per line and station, from batch or streaming inputs.

    Spark cannot join streaming aggregates, so a single aggregation over all feeds keeps the latest
    value of each board cell. It groups by station only, because rider events make up most of the
    input and apply to all lines, so they should not be replicated per line.

    With ``reset_on_update``, a station message resets that station: only later events are shown.
    """
    return build_board_from_events(build_board_events(feeds), reset_on_update, lines)


def build_board_events(feeds: BoardFeeds) -> DataFrame:
    """Return one row per board update: a ``station``, a platform ``change``, or a count."""
    if "entries" in feeds.counts.columns:
        counts = feeds.counts.selectExpr("station_id", "struct(seq, entries) AS total")
    else:
        counts = feeds.counts.selectExpr("station_id", "true AS rider")
    return stack(
        feeds.stations.selectExpr(
            *BOARD_KEY, "struct(seq, station_name, stop_order) AS station"
        ),
        to_platform_changes(feeds.arrivals).selectExpr(
            *BOARD_KEY, "side", "struct(seq, phase, train_id, train_status) AS change"
        ),
        counts.filter("station_id IS NOT NULL"),
    )


def build_board_from_events(
    events: DataFrame, reset_on_update: bool, lines: Sequence[str] = LINES
) -> DataFrame:
    """Aggregate the output of `build_board_events` into the current status board."""
    if reset_on_update and "rider" in events.columns:
        raise ValueError(
            "Only published totals can be reset, not a count of single riders"
        )
    total_sql = (
        "struct(count(rider) AS entries)" if "rider" in events.columns else "max(total)"
    )

    def aggregate_line(line: str) -> Column:
        is_on_line = F.col("line") == line
        sides = [
            F.max(F.when(is_on_line & (F.col("side") == side), F.col("change")))
            for side in "ab"
        ]
        station = F.max(F.when(is_on_line, F.col("station"))).alias("station")
        return F.struct(
            F.lit(line).alias("line"), station, sides[0].alias("a"), sides[1].alias("b")
        )

    def build_field_sql(cell: str, field: str) -> str:
        field_path = f"{cell}.{field}"
        return (
            f"IF({cell}.seq > station.seq, {field_path}, NULL)"
            if reset_on_update
            else field_path
        )

    return (
        events.groupBy("station_id")
        .agg(
            F.expr(total_sql).alias("total"),
            F.array(*map(aggregate_line, lines)).alias("lines"),
        )
        .select("station_id", "total", F.inline("lines"))
        .filter("station IS NOT NULL")
        .selectExpr(
            *BOARD_KEY,
            "station.station_name",
            "station.stop_order",
            f"{build_field_sql('a', 'train_id')} AS train_a",
            f"replace({build_field_sql('a', 'train_status')}, '_', ' ') AS status_a",
            f"{build_field_sql('b', 'train_id')} AS train_b",
            f"replace({build_field_sql('b', 'train_status')}, '_', ' ') AS status_b",
            f"nvl({build_field_sql('total', 'entries')}, 0) AS entries",
        )
    )


def status_board_end_to_end(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Maintain the board from streams of stops, arrivals and individual turnstile entries."""
    feeds = BoardFeeds(
        classify_stops(stream_table(spark, data, "stops")),
        stream_table(spark, data, "train_arrivals"),
        stream_table(spark, data, "turnstile_entries"),
    )
    return await_streams(
        upsert_to_table(
            build_status_board(feeds), run or Run.fresh(spark), "board", BOARD_KEY
        )
    )


class TopicBoardConsumer:
    """Consume the board's raw topics with a single subscription, decoding each message once.

    The ``cells`` table holds the latest event from `build_board_events` for each board cell. If
    ``feeds`` includes weather, the latest reading is stored as an extra row. Malformed messages go
    to the ``quarantine`` table and never fail the job. Raises `MissingTopicError` if the station or
    summary topic has no messages yet.
    """

    CELL = ("station_id", "line", "side")

    def __init__(self, data: DataSource, run: Run, feeds: Sequence[str] = BOARD_FEEDS):
        for feed in (STATIONS, COUNTS):
            if read_topic(run.spark, data, feed.topic).isEmpty():
                raise MissingTopicError(
                    f"Start the job that publishes {feed.topic} first"
                )
        self.run = run
        self.messages = read_feeds(
            run.spark, data, {n: FEEDS[n] for n in feeds}, streaming=True
        )
        self.cells = run.keyed_table(
            "cells", self.CELL, self._events(self.messages).schema
        )

    def start(
        self, table: BatchTable | KeyedTable, build_output: Callable[[int], DataFrame]
    ) -> RunningStream:
        """Start the stream. Each micro-batch updates the cells, then commits to ``table``.

        ``build_output`` takes the batch ID and returns the rows to commit.
        """
        quarantine = self.run.table("quarantine")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self.cells.commit(
                    self._changed_cells(batch_df.persist(), batch_id), batch_id
                )
                malformed_df = batch_df.filter("reason IS NOT NULL")
                quarantine.commit(malformed_df.select(*_QUARANTINE_COLUMNS), batch_id)
            finally:
                batch_df.unpersist()
            table.commit(build_output(batch_id), batch_id)

        return write_batches(self.messages, self.run, table, process_batch)

    def _changed_cells(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        existing_df = self.cells.read(before=batch_id)
        latest_aggs = [
            F.max(name).alias(name)
            for name in existing_df.columns
            if name not in self.CELL
        ]
        grouped = union_feeds(held=existing_df, new=self._events(batch_df)).groupBy(
            *self.CELL
        )
        return (
            grouped.agg(*latest_aggs, F.max("kind").alias("kind"))
            .filter("kind = 'new'")
            .drop("kind")
        )

    @staticmethod
    def _events(messages: DataFrame) -> DataFrame:
        def select_feed(feed: str) -> DataFrame:
            return messages.filter(F.col("feed") == feed).select(
                "seq", f"{feed}_fields.*", "reason"
            )

        events = build_board_events(
            BoardFeeds.of_messages({feed: select_feed(feed) for feed in BOARD_FEEDS})
        )
        if "weather_fields" not in messages.columns:
            return events
        return stack(
            events,
            filter_well_formed(select_feed("weather")).selectExpr(
                "struct(*) AS weather"
            ),
        )


def status_board_from_topics(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    reset_on_update: bool = True,
) -> DataFrame:
    """Maintain the board from the raw station, arrival and summary topics.

    A `TopicBoardConsumer` reads the topics, and each micro-batch upserts the affected stations into
    the ``board`` table.
    """
    run = run or Run.fresh(spark)
    consumer = TopicBoardConsumer(data, run)

    def build_board_updates(batch_id: int) -> DataFrame:
        cells = consumer.cells.read(before=batch_id + 1)
        changed_cells = consumer.cells.changes(batch_id)
        return build_board_from_events(
            cells.join(changed_cells, "station_id", "left_semi"), reset_on_update
        )

    schema = build_board_from_events(
        consumer.cells.read(before=0), reset_on_update
    ).schema
    return await_streams(
        consumer.start(run.keyed_table("board", BOARD_KEY, schema), build_board_updates)
    )


def route_board_messages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Merge the station, arrival and summary topics, and route each message to its lines."""
    decoded_feeds = {name: FEEDS[name].read_all(spark, data) for name in BOARD_FEEDS}
    routed_df = route_messages(BoardFeeds.of_messages(decoded_feeds)).distinct()
    return routed_df.select(
        "seq", "line", "kind", "station_id", "station_name", "train_id", "entries"
    )


def station_entries_from_summaries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join the latest published entry total to each line's stations from the station topic."""
    roster = line_roster(to_station_changes(STATIONS.read(spark, data))).drop(
        "stop_order"
    )
    return join_station_entries(roster, to_entry_totals(COUNTS.read(spark, data)))
