"""Declarative column tests: not null, uniqueness, referential integrity and custom SQL rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.quality.verdict import CheckResult


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    column: str


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated value in each group defined by the ``within`` columns.

    Nulls are ignored; use ``NotNull`` to check for them.
    """

    name: ClassVar[str] = "unique"
    column: str
    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    """Counts one failure per row whose non-null value is missing from that column in ``parent``."""

    name: ClassVar[str] = "relationships"
    column: str
    parent: str


@dataclass(frozen=True)
class Rule:
    """Counts one failure per row where a SQL condition is false. A null result passes."""

    column: str
    name: str
    condition: str


RowTest = NotNull | Relationship | Rule
ColumnTest = RowTest | Unique


def run_column_tests(
    df: DataFrame,
    tests: Sequence[ColumnTest],
    group_column: str,
    parent_tables: Mapping[str, DataFrame],
) -> CheckResult:
    """Run every test for each value of ``group_column``, reporting both passes and failures.

    Row-level tests run in the same pass as the first uniqueness test.
    """
    row_tests = [test for test in tests if not isinstance(test, Unique)]
    first_unique, *remaining_unique = [
        test for test in tests if isinstance(test, Unique)
    ] or [None]
    reports = [
        _count_failures(
            _with_failure_flags(df, row_tests, parent_tables),
            row_tests,
            first_unique,
            group_column,
        )
    ]
    reports += [
        _count_failures(df, [], test, group_column) for test in remaining_unique
    ]
    report_df = reduce(DataFrame.unionByName, reports).select(
        group_column, F.inline("outcomes")
    )
    return CheckResult(
        "column tests", report_df.withColumn("passed", F.col("failures") == 0), "passed"
    )


def _with_failure_flags(
    df: DataFrame, tests: Sequence[RowTest], parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one flag column per test, set to 1 for rows that fail it."""
    flagged_df = df
    for i, test in enumerate(tests):
        match test:
            case NotNull(column):
                is_failure = F.isnull(column)
            case Rule(condition=condition):
                is_failure = ~F.expr(condition)
            case Relationship(column, parent):
                match_column = f"_found_{i}"
                parent_keys_df = (
                    parent_tables[parent]
                    .select(column, F.lit(True).alias(match_column))
                    .distinct()
                )
                flagged_df = join_dimension(
                    flagged_df, parent_keys_df, column, "left", skewed_like=df
                )
                is_failure = F.isnotnull(column) & F.isnull(match_column)
            case _:
                raise TypeError(f"{test!r} is not a column test")
        flagged_df = flagged_df.withColumn(f"_faults_{i}", is_failure.cast("int"))
    return flagged_df


def _count_failures(
    df: DataFrame,
    row_tests: Sequence[RowTest],
    unique_test: Unique | None,
    group_column: str,
) -> DataFrame:
    flag_columns = [f"_faults_{i}" for i in range(len(row_tests))]
    results = [
        _build_result_struct(test, F.zeroifnull(F.sum(name)))
        for test, name in zip(row_tests, flag_columns)
    ]
    if unique_test:
        flag_sums = (F.sum(name).alias(name) for name in flag_columns)
        grouped = df.groupBy(group_column, *unique_test.within, unique_test.column)
        df = grouped.agg(F.count(unique_test.column).alias("_copies"), *flag_sums)
        results.append(
            _build_result_struct(unique_test, F.count_if(F.col("_copies") > 1))
        )
    return df.groupBy(group_column).agg(F.array(*results).alias("outcomes"))


def _build_result_struct(test: ColumnTest, failure_count: Column) -> Column:
    return F.struct(
        F.lit(test.name).alias("test_name"),
        F.lit(test.column).alias("column_name"),
        failure_count.alias("failures"),
    )
