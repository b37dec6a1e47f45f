"""Parsing of CSV lines whose field count is not known in advance.

Spark's CSV reader applies one schema to a whole directory, but each history file defines its own
column count in its header. Lines are therefore read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, trim, when

# Matches a double-quoted field. Group 1 captures its content if it contains no commas or quotes;
# otherwise group 2 captures its opening quote.
_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"([^",]*+)"|(")(?:[^"]++|"")*+")(?![^,])'


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only spaces."""
    return trim(text) == ""


def numeric_cells(line: Column) -> Column:
    """Split `line` into an array of fields, suitable for counting fields and parsing numbers.

    Enclosing quotes are removed. A quoted field that contains a comma or a quote cannot be
    numeric, so it is replaced with a single quote character (`"`).
    """
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1$2")
    )
    return split(unquoted.otherwise(line), ",")
