"""Line protocol serialization: `measurement,tag=value field=1.5,other=2.0 <nanoseconds>`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    concat_ws,
    lit,
    map_entries,
    map_keys,
    map_values,
    replace,
    sort_array,
    substring_index,
    transform,
    unix_micros,
    when,
)

# Characters that must be backslash-escaped in line protocol.
_MEASUREMENT_SPECIAL_CHARS = ", "
_NAME_SPECIAL_CHARS = ", ="

_NAME_PATTERN = r"(?:[^\\, =]++|\\.)++"
_MEASUREMENT_PATTERN = r"(?:[^\\, ]++|\\(?!,tag=).)++"
_LINE_PATTERN = rf"\A{_MEASUREMENT_PATTERN}(?:,tag={_NAME_PATTERN})? (?:{_NAME_PATTERN}=[^, ]++,?)++ -?[0-9]++\z"


def _escape(text: Column, special_chars: str) -> Column:
    for char in special_chars:
        text = replace(text, lit(char), lit("\\" + char))
    return text


def series_key(measurement: Column, tag: Column) -> Column:
    """Build the escaped series key from the measurement and tag, omitting a null or empty tag."""
    tag_part = when(tag != "", concat(lit("tag="), _escape(tag, _NAME_SPECIAL_CHARS)))
    return concat_ws(",", _escape(measurement, _MEASUREMENT_SPECIAL_CHARS), tag_part)


def field_names(fields: Column) -> Column:
    """Return the keys of the `fields` map, sorted by code point, escaped and comma-separated."""
    names = sort_array(map_keys(fields))
    return array_join(
        transform(names, lambda name: _escape(name, _NAME_SPECIAL_CHARS)), ","
    )


def epoch_nanoseconds(timestamp: Column) -> Column:
    """Return epoch nanoseconds as a decimal, since a bigint would overflow for some timestamps."""
    return unix_micros(timestamp).cast("decimal(19,0)") * 1000


def to_line_protocol(
    measurement: Column, tag: Column, fields: Column, timestamp: Column
) -> Column:
    """Serialize a point to line protocol, with fields sorted by name.

    Null fields are omitted. The result is null if all fields are null.
    """

    def format_field(entry: Column) -> Column:
        name = _escape(entry["key"], _NAME_SPECIAL_CHARS)
        return concat(name, lit("="), entry["value"].cast("string"))

    field_set = array_join(
        transform(sort_array(map_entries(fields)), format_field), ","
    )
    parts = (
        series_key(measurement, tag),
        field_set,
        epoch_nanoseconds(timestamp).cast("string"),
    )
    has_value = array_max(map_values(fields)).isNotNull()
    return when(has_value, concat_ws(" ", *parts))


def is_valid_line(line: Column) -> Column:
    """Return whether a database would parse `line` back into the point it was serialized from.

    Line protocol cannot escape line breaks and treats a leading '#' as a comment. A literal
    backslash in a name escapes the separator after it, and timestamps must fit in a 64-bit integer.
    """
    is_malformed = line.rlike(r"[\r\n]|\A[#, ]|\\\\[, =]") | ~line.rlike(_LINE_PATTERN)
    return ~is_malformed & substring_index(line, " ", -1).try_cast("bigint").isNotNull()
