"""Date parsing that turns bad codes into nulls instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(code: Column | str) -> Column:
    """Date named by an integer or string ``yyyymmdd`` code, else null.

    Only eight-digit codes that name a real calendar day parse; a null, a
    six-digit ``yyyymm``, 30 February, month 13 or 31 April give null. Runs as a
    built-in expression, so it stays inside whole-stage codegen and is safe under
    ANSI mode.
    """
    text = F.trim(F.col(code).cast("string") if isinstance(code, str) else code.cast("string"))
    return F.when(
        text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd")
    ).cast("date")


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")
