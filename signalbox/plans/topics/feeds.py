"""The five transit feeds: their topics, and the schemas that producers and consumers share."""

from signalbox.functions.avro import Field, Record
from signalbox.sources.feeds import Feed

# The key of every Avro message: its event time in epoch milliseconds.
EVENT_KEY_SCHEMA = Record(1, (Field("key_ms", "long"),))

ARRIVALS = Feed(
    "transit.{}.arrivals.v1",
    Record(
        2,
        (
            Field("station_id", "long"),
            Field("train_id", "string"),
            Field("direction", "string"),
            Field("line", "string"),
            Field("train_status", "string"),
            Field("prev_station_id", "long", optional=True),
            Field("prev_direction", "string", optional=True),
        ),
    ),
)

TURNSTILE = Feed(
    "transit.station.turnstile.v1",
    Record(
        3,
        (
            Field("station_id", "long"),
            Field("station_name", "string"),
            Field("line", "string"),
        ),
    ),
)
TURNSTILE_PARTITIONS = 6

WEATHER = Feed(
    "transit.weather.v1",
    Record(4, (Field("temperature", "float"), Field("status", "string"))),
)

STATIONS = Feed(
    "transit.stations.table.v1",
    "station_id bigint, station_name string, `order` int, line string",
    required=("station_id", "station_name", "line"),
)

COUNTS = Feed(
    "TURNSTILE_SUMMARY", "STATION_ID bigint, `COUNT` bigint", required=("STATION_ID",)
)

FEEDS = {
    "arrival": ARRIVALS,
    "turnstile": TURNSTILE,
    "weather": WEATHER,
    "station": STATIONS,
    "count": COUNTS,
}
