"""Column expressions for ids, times and money.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import INVOICE_DATE_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_customer(c: Column | str = "CustomerID") -> Column:
    """True where the float customer id is absent: null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def cast_customer_id(c: Column | str = "CustomerID") -> Column:
    """Truncate the staged float id toward zero to a 32-bit int.

    NaN becomes null.  A value outside the int range fails the job instead
    of wrapping, whatever the session's ANSI setting.
    """
    c = _col(c)
    in_range = c.between(F.lit(-(2**31)).cast("double"), F.lit(2**31 - 1).cast("double"))
    checked = F.when(c.isNull() | F.isnan(c) | in_range, c).otherwise(
        F.raise_error(F.concat(F.lit("customer id outside the int range: "), c.cast("string")))
    )
    return F.when(F.isnan(c), F.lit(None)).otherwise(checked).cast(T.IntegerType())


#: Times in the usual pattern, which a cast reads much faster than a pattern does.
_PLAIN_TIME = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_invoice_time(c: Column | str = "InvoiceDate", pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """Read invoice-time text as a timestamp without zone.

    Unreadable text fails the job: ``to_timestamp_ntz`` is strict under ANSI
    mode, and the explicit ``raise_error`` keeps it strict without it.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(pattern))
    strict = F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable invoice time: "), c))
    ).cast(T.TimestampNTZType())
    if pattern != INVOICE_DATE_PATTERN:
        return strict
    return F.coalesce(F.when(c.rlike(_PLAIN_TIME), c.try_cast(T.TimestampNTZType())), strict)


def timestamp_to_date(c: Column | str = "invoicedate") -> Column:
    """Calendar date of a timestamp, with the time of day dropped."""
    return F.to_date(_col(c))


def date_parts(c: Column | str = "invoicedate") -> dict[str, Column]:
    """Year, month (1-12) and quarter (1-4) of a timestamp or date."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "quarter": F.quarter(c)}


def weekday_name(c: Column | str = "date_id") -> Column:
    """English day name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def line_revenue(quantity: Column | str = "quantity", unitprice: Column | str = "unitprice") -> Column:
    """Exact, unrounded ``quantity * unitprice`` as decimal(29,4)."""
    q = _col(quantity).cast(T.DecimalType(10, 0))
    return (q * _col(unitprice)).cast(T.DecimalType(29, 4))


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal sum to ``scale`` places with halves away from zero."""
    return F.round(_col(c), scale).cast(T.DecimalType(38, scale))
