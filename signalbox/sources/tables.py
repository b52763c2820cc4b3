"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalbox.sources import folders, kafka

# Tables whose first column is `seq` are message logs. `seq` gives the delivery order, and a
# redelivered message is an exact duplicate row. `ts` is event time; `received_at` is delivery time.
SCHEMAS = {
    "stops": """
        stop_id bigint, direction_id string, stop_name string, station_name string,
        station_descriptive_name string, station_id bigint, stop_order int,
        red boolean, blue boolean, green boolean""",
    "stop_file_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "turnstile_entries": """
        seq bigint, ts timestamp, received_at timestamp,
        station_id bigint, station_name string, line string""",
    "train_arrivals": """
        seq bigint, ts timestamp, received_at timestamp, station_id bigint, train_id string,
        direction string, line string, train_status string,
        prev_station_id bigint, prev_direction string""",
    "train_positions": """
        seq bigint, ts timestamp, line string, train_id string, station_id bigint,
        station_name string, direction string, train_status string""",
    "gate_counts": """
        seq bigint, ts timestamp, station_id bigint, station_name string, line string,
        riders int""",
    "weather_readings": """
        seq bigint, ts timestamp, received_at timestamp, temperature float, status string""",
    "ridership_months": """
        row_no bigint, station_id bigint, stationame string, month_beginning string,
        avg_weekday_rides double, avg_saturday_rides double, avg_sunday_holiday_rides double,
        monthtotal bigint""",
    "ridership_curve": "hour_of_day bigint, ridership_ratio double",
    "broker_log": """
        seq bigint, topic string, partition_id int, msg_offset bigint, received_at timestamp,
        msg_key binary, msg_value binary""",
    "store_changes": "seq bigint, received_at timestamp, msg_value string",
    "risk_events": "seq bigint, received_at timestamp, msg_value string",
}


def get_column_names(table_name: str) -> list[str]:
    """Return the column names from the table's declared schema."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


@dataclass(frozen=True)
class Sources:
    """Locations and reader options for the input tables.

    A table is read from ``<folder>/<name>.parquet`` unless ``locations`` overrides it with one or
    more Parquet paths separated by ``;``, or with a ``kafka://`` URL for the raw message logs.
    ``options`` are passed to the Spark reader, e.g. ``maxFilesPerTrigger`` or ``failOnDataLoss``.
    """

    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, data: DataSource) -> Sources:
        """Convert a directory path to `Sources`, or return an existing instance unchanged."""
        return data if isinstance(data, cls) else cls(str(data))

    def locate(self, table_name: str) -> str:
        """Resolve the location of an input table."""
        if table_name in self.locations:
            return self.locations[table_name]
        if self.folder is None:
            raise ValueError(f"No location is given for the table {table_name}")
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"


DataSource = str | Sources


def read_table(spark: SparkSession, data: DataSource, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return open_table(spark, data, table_name, streaming=False)


def stream_table(spark: SparkSession, data: DataSource, table_name: str) -> DataFrame:
    """Read an input table as a stream, starting from its earliest row."""
    return open_table(spark, data, table_name, streaming=True)


def open_table(
    spark: SparkSession,
    data: DataSource,
    table_name: str,
    streaming: bool,
    topic_pattern: str = ".*",
) -> DataFrame:
    """Read a table with its declared schema. ``topic_pattern`` narrows a Kafka subscription."""
    sources = Sources.of(data)
    location = sources.locate(table_name)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    reader = spark.readStream if streaming else spark.read
    if kafka.is_kafka_url(location):
        options = kafka.chosen_options(
            location, topic_pattern, sources.options, streaming
        )
        return kafka.from_kafka_records(
            reader.format(kafka.FORMAT).options(**options).load(), schema
        )
    reader, paths = reader.options(**sources.options), location.split(";")
    if streaming:
        paths = [_to_streaming_path(spark, path) for path in paths]
    dfs = [
        reader.schema(schema).parquet(path).selectExpr(*schema.names) for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the file source watches directories and globs."""
    if not folders.is_file(spark, path):
        return path
    return re.sub(r"([^/]+)$", r"{\1}", path)
