"""Effects of a changed rule set on made-up and on stored deliveries."""

import pytest

from tablecheck.operators import rules as R
from tablecheck.operators.changes import rule_changes
from tablecheck.plans import validation
from tests.reference import assert_same, duck


def test_changes_by_row_and_delivery(spark):
    rows = [("a", "5"), ("a", "50"), ("b", "90"), ("b", "90"), ("c", None), ("d", "5"), ("d", "x")]  # made up
    df = spark.createDataFrame(rows, "file string, age string")
    current = R.numbered([R.in_range("age", 0, 60), R.is_complete("age"), R.is_complete("gone"), R.is_complete("age")])
    proposed = R.numbered([R.in_range("age", 10, 100), R.is_complete("age"), R.is_complete("age")])

    def changes(old, new):
        return [tuple(r) for r in rule_changes(df, old, new, deliveries=["file"]).orderBy("ordinal").collect()]

    # File a loses its pass by the row of 5, b gains one; c and d hold values that are no numbers.
    # A rule that cannot run never passes, and one that is left out always does.
    assert changes(current, proposed) == [(0, 2, 2, 1, 1), (1, 0, 0, 0, 0), (2, 1, 0, 0, 3), (3, 0, 1, 0, 1)]
    assert changes(proposed, current) == [(o, b, a, d, c) for o, a, b, c, d in changes(current, proposed)]
    assert changes(current, current) == [(o, 0, 0, 0, 0) for o in range(4)]
    empty = rule_changes(df.limit(0), current, proposed, deliveries=["file"])
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_changes_equal_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(validation.rule_change_impact(spark, folder), duck(folder), validation.RULE_CHANGES_SQL)
