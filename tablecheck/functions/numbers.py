"""Reading numbers out of text columns.

Landed files carry every field as text. A value holds a number when, after
removing outer ASCII whitespace, it is a plain decimal: optional sign,
digits with an optional point, optional exponent. Anything else (NaN,
Infinity, hex, digit separators, non-ASCII digits, currency text) holds no
number and yields NULL. The check is a regular expression evaluated in the
JVM, so the parse stays inside whole-stage code generation and never throws
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Space, tab, line feed, carriage return, vertical tab and form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# A plain decimal (sign, digits with an optional point, optional exponent),
# surrounded by optional ASCII whitespace, captured as group 1, as Java
# regular-expression text. One match both checks and extracts the number's
# text. It ends with \z, since $ would also accept a final line end.
PADDED_DECIMAL = (r"^[ \t\n\r\x0B\f]*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)"
                  r"[ \t\n\r\x0B\f]*\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: str | Column) -> Column:
    """The double held by a text value, or NULL when it holds none.

    The regular expression extracts the decimal, or '' when there is none,
    which the cast turns into NULL, so each value is matched once."""
    return F.regexp_extract(_col(c), PADDED_DECIMAL, 1).try_cast("double")


def numeric(c: str | Column, data_type: DataType | None = None) -> Column:
    """A column as a double: text is parsed with `number`, numbers are cast."""
    if data_type is None or isinstance(data_type, StringType):
        return number(c)
    if isinstance(data_type, NumericType):
        return _col(c).cast("double")
    return number(_col(c).cast("string"))


def number_sql(column: str) -> str:
    """SQL text of `number` for a column name, for use inside SQL filters.
    Backslashes are doubled because SQL string literals unescape them."""
    quoted = "`" + column.replace("`", "``") + "`"
    pattern = PADDED_DECIMAL.replace("\\", "\\\\")
    return f"try_cast(regexp_extract({quoted}, '{pattern}', 1) AS DOUBLE)"


def numeric_sql(column: str, data_type: DataType | None = None) -> str:
    """SQL text of `numeric` for a column name."""
    if data_type is None or isinstance(data_type, StringType):
        return number_sql(column)
    quoted = "`" + column.replace("`", "``") + "`"
    if isinstance(data_type, NumericType):
        return f"CAST({quoted} AS DOUBLE)"
    return number_sql(column).replace(quoted, f"CAST({quoted} AS STRING)")
