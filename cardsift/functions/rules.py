"""Validation rules for rows entering the silver layer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

from cardsift.functions.values import all_of, first_match
from cardsift.schema import AMOUNT, LABEL


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A row-level check with a data quality metric name (``counter``) and a quarantine reason (``reason``).

    A row passes only if ``holds`` is true, but counts as a violation only if it is false. A null value
    therefore counts against the column's not-null rule rather than its range rule.
    """

    counter: str
    reason: str
    holds: Column


def required(column: str, name: str) -> ValidationRule:
    return ValidationRule(name, name, col(column).isNotNull())


def one_of(column: str, values: Sequence[object], name: str) -> ValidationRule:
    return ValidationRule(name, name, col(column).isin(*values))


def at_least(column: str, minimum: float, counter: str, reason: str) -> ValidationRule:
    """Require the column to be at least ``minimum``, or NaN.

    The NaN check is explicit because Parquet statistics omit NaN, so predicate pushdown could skip those rows.
    """
    return ValidationRule(counter, reason, (col(column) >= minimum) | isnan(column))


def amount_rules(amount: str = AMOUNT) -> list[ValidationRule]:
    return [
        required(amount, "null_amount"),
        at_least(amount, 0, counter="invalid_amount", reason="negative_amount"),
    ]


def transaction_rules(amount: str = AMOUNT, label: str = LABEL) -> list[ValidationRule]:
    """Return the rules for labelled transactions: a non-negative amount and a label of 0 or 1."""
    return [
        *amount_rules(amount),
        required(label, "null_class"),
        one_of(label, (0, 1), "invalid_class"),
    ]


def passes_all_rules(rules: Sequence[ValidationRule]) -> Column:
    return all_of(rule.holds for rule in rules)


def violation_conditions(rules: Sequence[ValidationRule]) -> dict[str, Column]:
    """Map each rule's counter name to its violation condition."""
    return {rule.counter: ~rule.holds for rule in rules}


def rejection_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason for the first rule a row does not pass, or null for a valid row."""
    return first_match({rule.reason: ~rule.holds.eqNullSafe(True) for rule in rules})
