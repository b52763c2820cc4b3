"""The end-to-end transit pipeline as a single job, with its stages connected by topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators.keyed import latest_by_key
from signalbox.operators.payloads import filter_well_formed
from signalbox.plans.board.live import (
    BOARD_KEY,
    BoardFeeds,
    to_entry_totals,
    build_status_board,
)
from signalbox.plans.network.polling import TOPIC_PREFIX, decode_stops, poll_table
from signalbox.plans.network.stations import classify_stops, start_station_table
from signalbox.plans.ridership.counts import start_turnstile_summary
from signalbox.plans.topics.feeds import ARRIVALS, COUNTS, EVENT_KEY_SCHEMA, TURNSTILE
from signalbox.plans.topics.publishing import (
    publish_arrivals,
    publish_turnstile_entries,
)
from signalbox.plans.trains.calls import TRAIN_KEYS
from signalbox.run import Run
from signalbox.sources.tables import DataSource, stream_table
from signalbox.sources.topics import read_topic
from signalbox.streaming.sinks import RunningStream, await_streams, upsert_to_table


def status_board_from_sensors(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Publish stops, train sightings and turnstile counts, then update the board from those topics.

    Each stage is incremental, so the job can be scheduled as often as the board should refresh.
    Stations are read from the stops topic rather than the station table's changelog, which lists
    a transfer station under only one of its lines.

    Sightings can arrive late, so the previous platform in a message may be stale. Each train is
    instead shown at its latest sighting by event time, unless another train at that platform was
    seen more recently. Each run overwrites the ``board`` table.
    """
    run = run or Run.fresh(spark)
    if run.every:
        raise ValueError(
            "This job runs its steps in turn; schedule it instead of an interval"
        )
    stops_run, trains_run, turnstile_run, summary_run = map(
        run.step, ("stops", "trains", "gates", "summary")
    )
    poll_table(spark, data, stops_run)
    publish_arrivals(spark, data, trains_run)
    publish_turnstile_entries(spark, data, turnstile_run)

    new_stops = decode_stops(
        read_topic(spark, stops_run.topics(), f"{TOPIC_PREFIX}stops", streaming=True)
    )
    messages = stream_table(spark, trains_run.topics(), "broker_log")
    sightings = filter_well_formed(
        ARRIVALS.decode(messages, EVENT_KEY_SCHEMA)
    ).selectExpr(
        *TRAIN_KEYS,
        "struct(key_ms, seq) AS seq",
        "station_id",
        "direction",
        "train_status",
    )
    roster_stream = _upsert_latest(classify_stops(new_stops), run, "roster", BOARD_KEY)
    positions = await_streams(
        _upsert_latest(sightings, run, "positions", TRAIN_KEYS),
        roster_stream,
        start_turnstile_summary(
            TURNSTILE.read(spark, turnstile_run.topics(), streaming=True), summary_run
        ),
        start_station_table(new_stops, run.step("stations")),
    )
    totals = to_entry_totals(COUNTS.read(spark, summary_run.topics(), streaming=True))
    feeds = BoardFeeds(
        roster_stream.table.read(),
        positions.selectExpr(
            "*", "bigint(NULL) prev_station_id", "string(NULL) prev_direction"
        ),
        await_streams(_upsert_latest(totals, run, "totals", ["station_id"])),
    )
    return run.table("board").add(build_status_board(feeds))


def _upsert_latest(
    stream_df: DataFrame, run: Run, table_name: str, keys: Sequence[str]
) -> RunningStream:
    return upsert_to_table(
        latest_by_key(stream_df, keys, ["seq"]), run, table_name, keys
    )
