"""Detection of single-edit typos between two digit strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each pattern matches "<expected> <actual>" when exactly one edit of that type turns expected into actual.
TYPO_PATTERNS = {
    "INSERTED": r"^(\d*)(\d*) \1\d\2\z",
    "DROPPED": r"^(\d*)\d(\d*) \1\2\z",
    "REPLACED": r"^(\d*)(\d)(\d*) \1(?!\2)\d\3\z",
    "SWAPPED": r"^(\d*)(\d)(?!\2)(\d)(\d*) \1\3\2\4\z",
}


def is_typo(typo_type: str, expected: Column, actual: Column) -> Column:
    return F.concat(expected, F.lit(" "), actual).rlike(TYPO_PATTERNS[typo_type])


def classify_typo(expected: Column, actual: Column) -> Column:
    """Return the type of the single typo that explains the difference, or null if there is none."""
    return F.coalesce(
        *[
            F.when(is_typo(typo_type, expected, actual), typo_type)
            for typo_type in TYPO_PATTERNS
        ]
    )


def deletion_variants(digits: Column) -> Column:
    """Return the string and its distinct single-digit deletions. Strings one typo apart share a variant."""
    positions = F.sequence(F.lit(1), F.length(digits) + 1)
    return F.array_distinct(
        F.transform(positions, lambda pos: F.overlay(digits, F.lit(""), pos, 1))
    )
