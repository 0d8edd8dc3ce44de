"""Primary key, not-null and accepted-value constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, xxhash64

from factfold.functions.aggregates import total


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints."""


@dataclass(frozen=True)
class Constraints:
    """A primary key, additional not-null columns, and accepted values for string columns."""

    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.key or self.not_null or self.labels)

    def row_rules(self) -> dict[str, Column]:
        """Map each declared row-level rule to a predicate that is true for violating rows."""
        checks = {
            "null_key": [isnull(name) for name in self.key],
            "null_value": [isnull(name) for name in self.not_null],
            "bad_label": [
                ~col(name).isin(*labels) for name, labels in self.labels.items()
            ],
        }
        return {
            rule: reduce(or_, predicates)
            for rule, predicates in checks.items()
            if predicates
        }


def count_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one ``rule, violations`` row per declared rule, using a single scan.

    ``null_key``, ``null_value`` and ``bad_label`` count rows. ``duplicate_key`` counts the fully
    non-null keys that occur more than once.
    """
    if not constraints:
        raise ValueError("no constraint to check")
    rules = constraints.row_rules()
    counts_by_key = df.groupBy(*constraints.key).agg(
        count("*").alias("_rows"),
        *(count_if(is_violation).alias(rule) for rule, is_violation in rules.items()),
    )
    totals = [total(rule).alias(rule) for rule in rules]
    if constraints.key:
        is_duplicate = ~rules["null_key"] & (col("_rows") > 1)
        totals.append(count_if(is_duplicate).alias("duplicate_key"))
    return counts_by_key.agg(*totals).unpivot([], None, "rule", "violations")


def enforce_constraints(
    df: DataFrame, constraints: Constraints, table_name: str
) -> None:
    """Raise ``ConstraintError`` if ``df`` violates any constraint."""
    if not constraints or not _may_violate_constraints(df, constraints):
        return
    violations = dict(
        count_constraint_violations(df, constraints).filter("violations > 0").collect()
    )
    if violations:
        raise ConstraintError(f"{table_name}: {violations}")


def _may_violate_constraints(df: DataFrame, constraints: Constraints) -> bool:
    """Run a pre-check with no false negatives, shuffling a 96-bit hash instead of each key."""
    is_violation = reduce(or_, constraints.row_rules().values())
    if not constraints.key:
        return not df.filter(is_violation).isEmpty()
    by_hash = df.groupBy(xxhash64(*constraints.key), F.hash(*constraints.key))
    may_violate = (count("*") > 1) | bool_or(is_violation)
    return not by_hash.agg(may_violate.alias("_suspect")).filter("_suspect").isEmpty()
