"""Column expressions for parsing and formatting edge-list lines.

Fields are delimited by one or more spaces, tabs or carriage returns. A line with no fields is blank, and a line whose
first field starts with ``#`` is a comment. Any other line is an edge if its first two fields are 64-bit integers
(extra fields are ignored), and malformed otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "blank"
COMMENT = "comment"
EDGE = "edge"
MALFORMED = "malformed"

_SEPARATOR = r"[ \t\r]"
_INTEGER = r"([+-]?[0-9]++)"
_TWO_INTEGERS = (
    rf"\A{_SEPARATOR}*+{_INTEGER}{_SEPARATOR}++{_INTEGER}(?:{_SEPARATOR}|\z)"
)


def parse_vertex_id(line: Column, field: int) -> Column:
    """Parse the id in field 1 or 2. Return null unless the line starts with two integers and the id fits in 64 bits."""
    return F.regexp_extract(line, _TWO_INTEGERS, field).try_cast("bigint")


def classify_line(line: Column, first_id: Column, second_id: Column) -> Column:
    """Classify a line as edge, blank, comment or malformed, given its two parsed ids."""
    return (
        F.when(first_id.isNotNull() & second_id.isNotNull(), EDGE)
        .when(line.rlike(rf"\A{_SEPARATOR}*+\z"), BLANK)
        .when(line.rlike(rf"\A{_SEPARATOR}*+#"), COMMENT)
        .otherwise(MALFORMED)
    )


def format_id_list(ids_col: str) -> Column:
    """Format an array column of ids as a space-separated string of decimal integers."""
    return F.array_join(F.col(ids_col).cast("array<string>"), " ")
