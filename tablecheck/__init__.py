"""tablecheck: validate and reconcile tables with Spark DataFrames.

Rules are declared once and evaluated in a single aggregation pass; tables
are normalised and compared with built-in Spark expressions only.

    from tablecheck import verify, is_complete, in_range, numbered
    verify(df, numbered([is_complete("ID"), in_range("AGE", 0, 100)]))
"""

from tablecheck.operators.compare import is_column_equal, symmetric_difference
from tablecheck.operators.rules import (Rule, all_null, equals_value, in_range, in_range_double, in_registry,
                                        is_blank, is_complete, is_contained_in, is_non_negative, is_null,
                                        is_positive, is_trimmed, is_uppercase, load_rule_set, numbered,
                                        satisfies)
from tablecheck.operators.verify import failed_ordinals, verify, violations

__all__ = [
    "Rule", "verify", "violations", "failed_ordinals", "numbered", "load_rule_set",
    "is_complete", "is_contained_in", "in_registry", "is_non_negative", "is_positive", "in_range",
    "in_range_double", "is_uppercase", "is_trimmed", "is_blank", "is_null", "all_null", "equals_value",
    "satisfies", "symmetric_difference", "is_column_equal",
]
