"""Column expressions that validate and split a raw ledger text line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the export may put around and between fields: space, tab, CR, LF.
_WS = "[ \\t\\r\\n]"

# A whole well-formed line: customer id, yyyymmdd date, quantity and a price with an
# optional point and one or two decimals, all in ASCII digits. \A and \z anchor the
# whole input, so no other character (sign, currency, letter, non-ASCII digit or a
# Unicode line terminator) can slip through.
LEDGER_LINE_PATTERN = (
    f"\\A{_WS}*([0-9]+){_WS}+([0-9]{{8}}){_WS}+([0-9]+){_WS}+([0-9]+(?:\\.[0-9]{{1,2}})?){_WS}*\\z"
)


def line_matches(line: Column) -> Column:
    """True when the line has the four-field shape; false (never null) otherwise."""
    return F.coalesce(line.rlike(LEDGER_LINE_PATTERN), F.lit(False))


def line_fields(line: Column) -> Column:
    """The four fields of a line that has the ledger shape, as an array; null for other lines."""
    return F.when(line_matches(line), F.split(F.btrim(line, F.lit(" \t\r\n")), f"{_WS}+"))
