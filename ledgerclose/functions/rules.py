"""Evaluate named validation rules, each an SQL condition that is true when the rule fails."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_failed_rules(rules: Mapping[str, Column | str]) -> Column:
    """Return the names of all rules that a row fails, in definition order."""
    return F.array_compact(F.array(_rule_failure_columns(rules)))


def first_failed_rule(rules: Mapping[str, Column | str]) -> Column:
    """Return the name of the first rule that a row fails, or null if all rules pass."""
    return F.coalesce(*_rule_failure_columns(rules))


def _rule_failure_columns(rules: Mapping[str, Column | str]) -> list[Column]:
    return [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, name)
        for name, condition in rules.items()
    ]
