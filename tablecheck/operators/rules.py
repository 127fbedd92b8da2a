"""Declarative data-quality rules.

A `Rule` names what must hold for each row of a table: a kind (complete,
contained_in, in_range, ...), the column it checks, its arguments, a label
and an optional scope filter. Rules are plain values; `verify` turns a list
of them into boolean Spark columns when it sees the table's schema, because
reading a number out of a column depends on the column's type.

Semantics per kind (a row passes only when the predicate is TRUE):

============== =============================================================
complete        value is not NULL ('' and spaces pass)
contained_in    NULL, or exactly one of the allowed values (case-sensitive)
in_registry     NULL, or exactly an id of the reference table
non_negative    number >= 0; NULL and text without a number count as 0
positive        NULL, or number > 0; '' and text without a number fail
in_range        number between the two bounds, inclusive
in_range_double same as in_range with fractional bounds
uppercase       NULL, or equal to its full Unicode upper case
trimmed         NULL, or no leading or trailing U+0020
blank           NULL or ''
is_null         NULL
all_null        every listed column is NULL
equals          number equals the constant
satisfies       the caller's SQL predicate (or Column) is TRUE
============== =============================================================

The scope filter limits a rule to rows where it is TRUE; a NULL filter puts
the row out of scope. In SQL filters a text column compared with a number
literal is compared by its number, so ``AGE < 15`` means "AGE's number is
below 15" and never throws on dirty text under ANSI mode. For all other SQL on
such columns `satisfies` takes their names, as in ``satisfies("AGE + 1 < 15",
"young", numbers=["AGE"])``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablecheck.functions.numbers import number_sql, numeric_sql

KINDS = (
    "complete", "contained_in", "in_registry", "non_negative", "positive",
    "in_range", "in_range_double", "uppercase", "trimmed", "blank", "is_null",
    "all_null", "equals", "satisfies",
)

# Name of the per-row flag column that `verify` adds for in_registry rules.
REGISTRY_FLAG = "__in_registry__"


def registry_flag(column: str) -> str:
    return REGISTRY_FLAG + column


@dataclass(frozen=True)
class Rule:
    """One data-quality rule. Build it with the constructors below."""

    kind: str
    column: str | None = None
    args: tuple = ()
    label: str | None = None
    filter_sql: str | None = None
    filter_col: Column | None = field(default=None, compare=False, repr=False)
    predicate_col: Column | None = field(default=None, compare=False, repr=False)
    ordinal: int = 0
    rule_id: int | None = None
    check: str = "check"
    dataset: str | None = None
    #: Text columns that stand for their number wherever the rule's SQL names them.
    numbers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        if self.kind == "all_null" and not self.args:
            raise ValueError("all_null needs at least one column")

    # -- builders -----------------------------------------------------------
    def where(self, condition: str | Column) -> "Rule":
        """A copy of the rule limited to rows where `condition` is TRUE."""
        if isinstance(condition, str):
            return replace(self, filter_sql=condition, filter_col=None)
        return replace(self, filter_sql=None, filter_col=condition)

    def at(self, ordinal: int, check: str | None = None) -> "Rule":
        return replace(self, ordinal=ordinal, check=check or self.check)

    # -- introspection ------------------------------------------------------
    @property
    def text(self) -> str:
        """The rule's label, or a constraint description when none is set."""
        return self.label if self.label is not None else self.constraint_text()

    def columns(self) -> list[str]:
        """Columns the rule reads, apart from those inside SQL text."""
        if self.kind == "all_null":
            return list(self.args)
        return [self.column] if self.column else []

    def constraint_text(self) -> str:
        """Metric-style description: ``Completeness(c,None)`` or
        ``Compliance(label,predicate,filter)``."""
        flt = f"Some({self.filter_sql})" if self.filter_sql else "None"
        c = self.column
        if self.kind == "complete":
            return f"Completeness({c},{flt})"
        if self.kind == "contained_in":
            listed = ",".join(self.args)
            quoted = ",".join("'" + a.replace("'", "''") + "'" for a in self.args)
            return (f"Compliance({c} contained in {listed},`{c}` IS NULL OR "
                    f"`{c}` IN ({quoted}),{flt})")
        if self.kind == "non_negative":
            return (f"Compliance({c} is non-negative,COALESCE(CAST({c} AS "
                    f"DECIMAL(20,10)), 0.0) >= 0,{flt})")
        return f"Compliance({self.label or c or self.kind},{self.predicate_text()},{flt})"

    def predicate_text(self) -> str:
        c, a, k = self.column, self.args, self.kind
        if k == "in_registry":
            return f"{c} IS NULL OR {c} IN registry"
        if k == "positive":
            return f"COALESCE({c}, 1.0) > 0"
        if k in ("in_range", "in_range_double"):
            return f"{c} between {a[0]} and {a[1]}"
        if k == "uppercase":
            return f"UPPER({c}) = {c}"
        if k == "trimmed":
            return f"TRIM({c}) = {c}"
        if k == "blank":
            return f"NULLIF({c}, '') IS NULL"
        if k == "is_null":
            return f"ISNULL({c})"
        if k == "all_null":
            return " AND ".join(f"ISNULL({x})" for x in a)
        if k == "equals":
            return f"{c} == {float(a[0])}"
        if k == "satisfies":
            return a[0] if a else "<column>"
        return k

    # -- compilation --------------------------------------------------------
    def numeric_columns(self) -> list[str]:
        """Columns whose number the rule reads."""
        if self.kind in ("non_negative", "positive", "in_range", "in_range_double", "equals"):
            return [self.column, *self.numbers]
        return list(self.numbers)

    def _bound(self, sql: str, schema: StructType, numbers: dict[str, str] | None) -> str:
        """The rule's SQL with text columns read as numbers where it says so, or compares them with one."""
        types = {f.name: f.dataType for f in schema.fields}
        named = {c: _quote(numbers[c]) if c in (numbers or {}) else numeric_sql(c, types[c]) for c in self.numbers if c in types}
        return bind_numeric_comparisons(replace_columns(sql, named), schema, numbers)

    def predicate_sql(self, schema: StructType, numbers: dict[str, str] | None = None) -> str:
        """SQL text that is TRUE where the row passes the rule.

        `numbers` maps a column to a column already holding its number, so
        that a number is parsed once per row however many rules read it."""
        types = {f.name.lower(): f.dataType for f in schema.fields}
        numbers = numbers or {}

        def text(name: str) -> str:
            dt = types.get(name.lower())
            q = _quote(name)
            return q if isinstance(dt, StringType) or dt is None else f"CAST({q} AS STRING)"

        def num(name: str) -> str:
            if name in numbers:
                return _quote(numbers[name])
            return numeric_sql(name, types.get(name.lower()))

        c, a, k = self.column, self.args, self.kind
        qc = _quote(c) if c else None
        if k == "complete":
            return f"({qc} IS NOT NULL)"
        if k == "contained_in":
            listed = ", ".join(sql_string(v) for v in a)
            return f"({qc} IS NULL OR {text(c)} IN ({listed}))" if a else f"({qc} IS NULL)"
        if k == "in_registry":
            return f"({qc} IS NULL OR {_quote(registry_flag(c))})"
        if k == "non_negative":
            return f"(COALESCE({num(c)}, 0.0D) >= 0)"
        if k == "positive":
            return f"({qc} IS NULL OR {num(c)} > 0)"
        if k in ("in_range", "in_range_double"):
            return f"({num(c)} BETWEEN {float(a[0])!r}D AND {float(a[1])!r}D)"
        if k == "uppercase":
            return f"({qc} IS NULL OR {text(c)} = upper({text(c)}))"
        if k == "trimmed":
            return f"({qc} IS NULL OR {text(c)} = trim({text(c)}))"
        if k == "blank":
            return f"({qc} IS NULL OR {text(c)} = '')"
        if k == "is_null":
            return f"({qc} IS NULL)"
        if k == "all_null":
            return "(" + " AND ".join(f"{_quote(x)} IS NULL" for x in a) + ")"
        if k == "equals":
            return f"({num(c)} = {float(a[0])!r}D)"
        if k == "satisfies":
            return f"({self._bound(a[0], schema, numbers)})"
        raise ValueError(k)

    def scope_sql(self, schema: StructType, numbers: dict[str, str] | None = None) -> str | None:
        """SQL text that is TRUE for rows in scope, or None for all rows."""
        if self.filter_sql:
            return f"({self._bound(self.filter_sql, schema, numbers)})"
        return None

    def predicate(self, schema: StructType) -> Column:
        """Boolean column that is TRUE where the row passes the rule."""
        if self.predicate_col is not None:
            return self.predicate_col
        return F.expr(self.predicate_sql(schema))

    def scope(self, schema: StructType) -> Column | None:
        """Boolean column that is TRUE for rows in the rule's scope, or None
        when every row is in scope."""
        if self.filter_col is not None:
            return self.filter_col
        text = self.scope_sql(schema)
        return None if text is None else F.expr(text)


def sql_string(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_NUMBER_LITERAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_OPERATOR = r"<=>|<=|>=|<>|!=|==|=|<|>"


_STRING_LITERAL = r"('(?:[^'\\]|\\.)*')"


def replace_columns(sql: str, values: dict[str, str]) -> str:
    """SQL text with each column named in `values` replaced, except inside string literals."""
    if not values:
        return sql
    by_name = {name.lower(): value for name, value in values.items()}
    listed = "|".join(re.escape(name) for name in sorted(values, key=len, reverse=True))
    column = re.compile(rf"`({listed})`|(?<![\w`.])({listed})(?![\w`])", re.IGNORECASE)
    parts = re.split(_STRING_LITERAL, sql)
    parts[::2] = [column.sub(lambda m: by_name[(m[1] or m[2]).lower()], part) for part in parts[::2]]
    return "".join(parts)


def bind_numeric_comparisons(sql: str, schema: StructType,
                              numbers: dict[str, str] | None = None) -> str:
    """Rewrite ``col <op> <number>`` (and the mirrored form) and ``col [NOT]
    BETWEEN <number> AND <number>`` so that a text column is compared by its number. String literals and all other SQL
    are left untouched."""
    text_columns = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    numbers = numbers or {}
    parts = re.split(_STRING_LITERAL, sql)
    for i in range(0, len(parts), 2):
        out = parts[i]
        for name in sorted(text_columns, key=len, reverse=True):
            ident = rf"(?:`{re.escape(name)}`|(?<![\w`.]){re.escape(name)}(?![\w`]))"
            repl = _quote(numbers[name]) if name in numbers else number_sql(name)
            out = re.sub(rf"{ident}(\s*(?:{_OPERATOR})\s*{_NUMBER_LITERAL}(?![\w.]))",
                         lambda m: repl + m.group(1), out, flags=re.IGNORECASE)
            out = re.sub(rf"{ident}(\s+(?:NOT\s+)?BETWEEN\s+{_NUMBER_LITERAL}\s+AND\s+{_NUMBER_LITERAL}(?![\w.]))",
                         lambda m: repl + m.group(1), out, flags=re.IGNORECASE)
            out = re.sub(rf"((?<![\w.]){_NUMBER_LITERAL}\s*(?:{_OPERATOR})\s*){ident}",
                         lambda m: m.group(1) + repl, out, flags=re.IGNORECASE)
        parts[i] = out
    return "".join(parts)


# -- constructors for rules declared in code -------------------------------

def is_complete(column: str, label: str | None = None) -> Rule:
    return Rule("complete", column, label=label)


def is_contained_in(column: str, values: Sequence[str], label: str | None = None) -> Rule:
    return Rule("contained_in", column, tuple(values), label=label)


def in_registry(column: str, label: str | None = None) -> Rule:
    return Rule("in_registry", column, label=label)


def is_non_negative(column: str, label: str | None = None) -> Rule:
    return Rule("non_negative", column, label=label)


def is_positive(column: str, label: str | None = None) -> Rule:
    return Rule("positive", column, label=label)


def in_range(column: str, low: int, high: int, label: str | None = None) -> Rule:
    return Rule("in_range", column, (str(int(low)), str(int(high))), label=label)


def in_range_double(column: str, low: float, high: float, label: str | None = None) -> Rule:
    return Rule("in_range_double", column, (str(float(low)), str(float(high))), label=label)


def is_uppercase(column: str, label: str | None = None) -> Rule:
    return Rule("uppercase", column, label=label)


def is_trimmed(column: str, label: str | None = None) -> Rule:
    return Rule("trimmed", column, label=label)


def is_blank(column: str, label: str | None = None) -> Rule:
    return Rule("blank", column, label=label)


def is_null(column: str, label: str | None = None) -> Rule:
    return Rule("is_null", column, label=label)


def all_null(columns: Sequence[str], label: str | None = None) -> Rule:
    return Rule("all_null", None, tuple(columns), label=label)


def equals_value(column: str, value: float, label: str | None = None) -> Rule:
    return Rule("equals", column, (repr(float(value)),), label=label)


def satisfies(predicate: str | Column, label: str, numbers: Sequence[str] = ()) -> Rule:
    """Any labelled row predicate, as SQL text or as a Column.

    Text columns named in `numbers` stand for the number they hold, also in the rule's
    scope. A value without one is NULL there, so it never stops the run."""
    if isinstance(predicate, str):
        return Rule("satisfies", None, (predicate,), label=label, numbers=tuple(numbers))
    return Rule("satisfies", None, (), label=label, predicate_col=predicate)


def numbered(rules: Iterable[Rule], check: str = "check") -> list[Rule]:
    """Give rules consecutive ordinals in declared order."""
    return [r.at(i, check) for i, r in enumerate(rules)]


# -- rule sets declared in a table ------------------------------------------

def load_rule_set(rules_df: DataFrame, dataset: str) -> list[Rule]:
    """Read the rules of one dataset from a rule-catalog table.

    The catalog (rule_id, dataset, check_name, ordinal, kind, column_name,
    args, label, filter_sql) is configuration, a few rows per dataset, so it
    is read to the driver to build the aggregation.
    """
    rows = (rules_df.where(F.col("dataset") == dataset)
            .select("rule_id", "dataset", "check_name", "ordinal", "kind",
                    "column_name", "args", "label", "filter_sql")
            .orderBy("check_name", "ordinal").collect())
    return [rule_from_row(r) for r in rows]


def rule_from_row(r) -> Rule:
    return Rule(kind=r["kind"], column=r["column_name"], args=tuple(r["args"] or ()),
                label=r["label"], filter_sql=r["filter_sql"], ordinal=int(r["ordinal"]),
                rule_id=r["rule_id"], check=r["check_name"], dataset=r["dataset"])
