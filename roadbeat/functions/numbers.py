"""Numeric parsing for raw strings. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from roadbeat.functions import ColumnOrName, as_column

# A cast alone would also accept 'NaN', 'Infinity', '1.5d' and hexadecimal notation.
_DECIMAL_PATTERN = r"\A *+[-+.0-9eE]++ *+\z"


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring leading and trailing spaces."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def any_double(text: ColumnOrName) -> Column:
    """Parse like `parse_double`, but also accept 'NaN', 'Infinity' and '-Infinity', as emitted by JSON writers."""
    text = as_column(text)
    return when(
        text.isin("NaN", "Infinity", "-Infinity"), text.try_cast("double")
    ).otherwise(parse_double(text))


def finite_or_null(number: ColumnOrName) -> Column:
    """Return `number`, or null if it is NaN or infinite (e.g. parsed from '1e999')."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_int(text: ColumnOrName) -> Column:
    """Parse a decimal string as an int, truncating toward zero. Return null on overflow."""
    return parse_double(text).try_cast("int")


def cast_numerics(alert: ColumnOrName) -> dict[str, Column]:
    """Parse a raw alert's coordinates and votes into numeric columns, keyed by output column name."""
    alert = as_column(alert)
    return {
        "lat": parse_double(alert["latitude"]),
        "lng": parse_double(alert["longitude"]),
        "numofthumbsup": parse_int(alert["numofthumbsup"]),
    }
