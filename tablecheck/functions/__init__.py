"""Column functions shared by rules, profiles and comparisons."""

from tablecheck.functions.numbers import number, number_sql, numeric
from tablecheck.functions.text import ascii_trim, space_trim, canonical_id
from tablecheck.functions.time import utc_date, utc_midnight

__all__ = ["number", "number_sql", "numeric", "ascii_trim", "space_trim", "canonical_id", "utc_date", "utc_midnight"]
