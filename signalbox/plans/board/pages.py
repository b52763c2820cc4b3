"""The rendered status board page and historical board snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import HOUR, hour_start, add_micros
from signalbox.functions.values import finite_or_null
from signalbox.operators.keyed import latest_by_key, stack
from signalbox.operators.ordered import slice_by_range
from signalbox.plans.board.live import (
    BOARD_FEEDS,
    BOARD_KEY,
    BoardFeeds,
    TopicBoardConsumer,
    build_board_from_events,
    build_status_board,
)
from signalbox.plans.board.platforms import PLATFORM_KEY, to_platform_changes
from signalbox.plans.board.weather import get_current_weather
from signalbox.plans.network.stations import classify_stops, line_roster
from signalbox.plans.ridership.counts import (
    count_hourly_entries,
    count_entries_by_station,
)
from signalbox.run import Run
from signalbox.session import materialize, repartition_for_explode
from signalbox.sources.tables import DataSource, read_table
from signalbox.streaming.sinks import await_streams

# Colour of each line. Key order determines the display order on the page.
LINE_COLOURS = {"blue": "#1E90FF", "green": "#32CD32", "red": "#DC143C"}
NO_TRAIN_PLACEHOLDER = "---"
PAGE_SCHEMA = """
    line string, station_id bigint, row_no bigint, colour string, station_name string,
    train_a string, train_b string, entries bigint, temperature int, weather string"""


def build_board_page(board: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the page rows, numbered by line and stop order, and add the single-row ``weather``."""
    with_sort_keys = board.withColumns(
        {
            "line_no": F.array_position(F.lit(list(LINE_COLOURS)), F.col("line")).cast(
                "int"
            ),
            "unordered": F.isnull("stop_order"),
        }
    )
    sliced, line_window = slice_by_range(
        with_sort_keys, ["line_no"], ["unordered", "stop_order", "station_id"]
    )
    line_offsets = [F.count_if(F.col("line_no") <= i) for i in range(len(LINE_COLOURS))]
    numbered = line_window.row_number(sliced, "place").withColumns(
        {
            "above": sliced.agg(F.array(*line_offsets)).scalar(),
            "now": weather.select(F.struct("*")).scalar(),
        }
    )
    return numbered.select(
        *BOARD_KEY,
        F.expr("element_at(above, line_no) + place AS row_no"),
        F.element_at(F.lit(list(LINE_COLOURS.values())), F.col("line_no")).alias(
            "colour"
        ),
        "station_name",
        *(
            F.coalesce(train_col, F.lit(NO_TRAIN_PLACEHOLDER)).alias(train_col)
            for train_col in ("train_a", "train_b")
        ),
        "entries",
        F.col("now.temperature").try_cast("int").alias("temperature"),
        F.expr("initcap(replace(now.status, '_', ' ')) AS weather"),
    )


def board_report(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Write the status page as a sorted table. Each refresh fully replaces the current page."""
    run = run or Run.fresh(spark)
    feeds = BoardFeeds(
        classify_stops(read_table(spark, data, "stops")),
        read_table(spark, data, "train_arrivals"),
        count_entries_by_station(
            read_table(spark, data, "turnstile_entries")
        ).withColumn("seq", F.lit(0)),
    )
    readings = read_table(spark, data, "weather_readings")
    weather = get_current_weather(
        readings.withColumn("temperature", finite_or_null("temperature"))
    )
    return run.table("board_report").add(
        build_board_page(build_status_board(feeds), weather).orderBy("row_no")
    )


def status_page_from_topics(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    reset_on_update: bool = True,
) -> DataFrame:
    """Maintain the full status page from the raw weather, station, arrival and summary topics.

    A `TopicBoardConsumer` reads the topics. A new station renumbers the rows after it and the
    weather appears in every row, so each batch replaces the current page in ``status_page``.
    """
    run = run or Run.fresh(spark)
    consumer = TopicBoardConsumer(data, run, [*BOARD_FEEDS, "weather"])
    page_table = run.table("status_page", PAGE_SCHEMA)

    def build_page(batch_id: int) -> DataFrame:
        cells = consumer.cells.read(before=batch_id + 1)
        weather = get_current_weather(cells.select("weather.*"))
        return build_board_page(
            build_board_from_events(cells, reset_on_update), weather
        ).orderBy("row_no")

    await_streams(consumer.start(page_table, build_page))
    return page_table.current()


def board_hourly_snapshots(spark: SparkSession, data: DataSource) -> DataFrame:
    """Replay history by event time to snapshot the board at the end of every hour with riders.

    Both feeds are pre-aggregated by hour, so the window that forward-fills hours without events
    processes at most three rows per hour, regardless of the station's event volume.
    """
    hourly = count_hourly_entries(read_table(spark, data, "turnstile_entries"))
    hourly = materialize(
        hourly.withColumn("as_of", add_micros("hour_start", HOUR)).drop("hour_start")
    )
    roster = line_roster(classify_stops(read_table(spark, data, "stops"))).select(
        *BOARD_KEY
    )
    snapshots = (
        repartition_for_explode(roster, *BOARD_KEY)
        .withColumn("hours", hourly.agg(F.collect_set("as_of")).scalar())
        .select(*BOARD_KEY, F.explode("hours").alias("as_of"))
        .join(hourly, ["station_id", "as_of"], "left")
    )

    changes = to_platform_changes(read_table(spark, data, "train_arrivals"), "ts").drop(
        "train_status"
    )
    changes = changes.withColumn("as_of", add_micros(hour_start("ts"), HOUR))
    latest_per_hour = latest_by_key(
        changes, [*PLATFORM_KEY, "as_of"], ["ts", "seq", "phase"]
    )

    cumulative_window = (
        Window.partitionBy("station_id", "line")
        .orderBy("as_of", F.asc_nulls_last("side"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill_train_id(side: str) -> Column:
        change = F.when(F.col("side") == side, F.struct("train_id"))
        return F.last(change, ignorenulls=True).over(cumulative_window)["train_id"]

    return (
        stack(snapshots, latest_per_hour.select(*PLATFORM_KEY, "as_of", "train_id"))
        .withColumns(
            {
                "train_a": forward_fill_train_id("a"),
                "train_b": forward_fill_train_id("b"),
                "entries": F.coalesce(
                    F.sum("entries").over(cumulative_window), F.lit(0)
                ),
            }
        )
        .filter("side IS NULL")
        .select(*BOARD_KEY, "as_of", "train_a", "train_b", "entries")
    )
