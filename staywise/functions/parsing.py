"""Lenient parsers for dirty data: invalid values become null instead of raising errors.

Each parser maps one Spark SQL expression to another. SQL strings can be stored in module constants and sent to
the JVM in one call per table, whereas ``Column`` arithmetic takes a dozen calls per operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from staywise.functions.literals import quoted, sql_literal

WHITESPACE = " \t\r\n"

# Stricter than a cast, which would also accept "30d", "NaN" and hexadecimal.
_NUMBER_PATTERN = rf"\A[{WHITESPACE}]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[{WHITESPACE}]*+\z"
_EIGHT_DIGITS_PATTERN = rf"\A[{WHITESPACE}]*+[0-9]{{8}}[{WHITESPACE}]*+\z"

# Dates outside this year range are sentinel values such as 99991231.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261
_SECONDS_PER_DAY = 86_400


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {sql_literal(WHITESPACE)})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {_is_finite(number)} THEN {number} END"


def number_text(text: str) -> str:
    """Parse a decimal string as a finite double, so that ``41``, ``041`` and `` 41.0`` compare equal."""
    number = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE {sql_literal(_NUMBER_PATTERN)} AND {_is_finite(number)} THEN {number} END"


def parse_number(df: DataFrame, col_name: str) -> str:
    """Parse the named column as a finite double, regardless of its data type."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return number_text(quoted(col_name))
    number = f"double({quoted(col_name)})"
    return number if isinstance(data_type, IntegralType) else finite_or_null(number)


def day_code(code: str) -> str:
    """Convert a ``yyyyMMdd`` integer to a date. Uses arithmetic because string parsing would dominate log scans."""
    year = f"int({code} div 10000)"
    month = f"int({code} div 100 % 100)"
    day = f"{code} % 100"
    date = f"date_add(add_months(DATE '2000-01-01', ({year} - 2000) * 12 + {month} - 1), {day} - 1)"
    is_valid = f"{year} BETWEEN {_FIRST_YEAR} AND {_LAST_YEAR} AND {month} BETWEEN 1 AND 12 AND day({date}) = {day}"
    return f"CASE WHEN {is_valid} THEN {date} END"


def parse_eight_digits(text: str) -> str:
    """Parse exactly eight digits as an integer, ignoring surrounding whitespace."""
    return f"CASE WHEN {text} RLIKE {sql_literal(_EIGHT_DIGITS_PATTERN)} THEN try_cast({text} AS int) END"


def churn_label(value: str) -> str:
    """Map Yes/1 to 1, No/0 to 0 and anything else to null. Case-sensitive; ignores surrounding whitespace."""
    text = trim_whitespace(f"string({value})")
    return (
        f"CASE WHEN {text} IN ('No', '0') THEN 0 WHEN {text} IN ('Yes', '1') THEN 1 END"
    )


def utc_date(instant: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {_SECONDS_PER_DAY})))"
    )


def truncate_to_utc_month(instant: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_date(instant)}, 'month')"


def _is_finite(number: str) -> str:
    return f"abs({number}) < double('inf')"
