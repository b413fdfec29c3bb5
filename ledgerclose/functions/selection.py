"""Include/exclude filters on code columns, for reporting on a subset of the ledger."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}
SUPPORTED_OPERATORS = (*COMPARISONS, "between", "like")


@dataclass(frozen=True)
class Term:
    """A single predicate on a code. Codes are compared by code point and are not trimmed.

    ``Term("eq", "121020")`` is an exact match, ``Term("gt", "690000")`` a comparison,
    ``Term("between", "110000", "299999")`` an inclusive range and
    ``Term("like", "61%")`` an SQL LIKE pattern.
    """

    test: str
    value: str
    upper: str | None = None

    def __post_init__(self) -> None:
        if self.test not in SUPPORTED_OPERATORS:
            raise ValueError(
                f"Unknown test {self.test!r}; choose from {', '.join(SUPPORTED_OPERATORS)}"
            )
        if (self.test == "between") != (self.upper is not None):
            raise ValueError(
                "'between' takes two values and every other test takes one"
            )

    def matches(self, code: Column) -> Column:
        if self.test == "between":
            return code.between(self.value, self.upper)
        if self.test == "like":
            return code.like(self.value)
        return COMPARISONS[self.test](code, self.value)


@dataclass(frozen=True)
class Selection:
    """A filter for codes that match an include term (if any are given) and no exclude term."""

    include: Sequence[Term] = ()
    exclude: Sequence[Term] = ()

    def passes(self, column: str) -> Column:
        code = F.col(column)

        def matches_any(terms: Sequence[Term]) -> Column:
            return reduce(operator.or_, (term.matches(code) for term in terms))

        is_included = matches_any(self.include) if self.include else F.lit(True)
        return is_included & ~matches_any(self.exclude) if self.exclude else is_included


SELECT_ALL = Selection()
