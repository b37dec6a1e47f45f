"""Input and output schemas of the library, as Spark DDL strings."""

PRICES = ("open", "high", "low", "close")

# The two return types stored in the history and tracked in the statistics.
SIDES = ("open", "close")

# One delivery from the message queue. A redelivery duplicates the whole row. A row without a
# message_id is a heartbeat: it only signals that queue time has advanced to published_at.
MESSAGE_SCHEMA = (
    "message_id bigint, published_at timestamp, routing_key string, payload binary"
)

# One archived price bar, not yet validated. Rows with the same tick_id are duplicates.
ARCHIVED_TICK_SCHEMA = (
    "tick_id bigint, symbol string, ts timestamp, "
    "open double, high double, low double, close double, volume double"
)

# One line of a CSV file of historical returns.
HISTORY_LINE_SCHEMA = "symbol string, file_name string, line_no bigint, line string"

# One version of a symbol's returns for one day. The highest return_id is the current version.
DAILY_RETURN_SCHEMA = (
    "return_id bigint, symbol string, trade_date date, "
    "open_return double, close_return double, loaded_at timestamp"
)

# One entry in the time-series store's write log. A higher write_id overrides a lower one.
POINT_WRITE_SCHEMA = (
    "write_id bigint, measurement string, tag string, point_time timestamp, "
    "fields array<struct<name: string, value: double>>"
)

# One time-series point. `tag` is the value of its only tag, or '' if it is untagged.
POINT_SCHEMA = (
    "measurement string, tag string, point_time timestamp, fields map<string, double>"
)
POINT_KEY = ("measurement", "tag", "point_time")
