"""Result and error types for data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame


class QualityError(RuntimeError):
    """Raised when a data quality check fails."""


@dataclass(frozen=True)
class CheckResult:
    """The result of a data quality check.

    If ``passed_column`` names a boolean column, ``report`` contains every test result.
    Otherwise it contains only failures.
    """

    check: str
    report: DataFrame
    passed_column: str | None = None

    @property
    def failures(self) -> DataFrame:
        """The report's rows for failed tests."""
        return (
            self.report.filter(f"not {self.passed_column}")
            if self.passed_column
            else self.report
        )

    @cached_property
    def passed(self) -> bool:
        """Whether there are no failures. The first access runs the check."""
        return self.failures.isEmpty()

    def raise_if_failed(self) -> None:
        """Raise ``QualityError`` with a sample of any failures, for use as a quality gate."""
        if sample_failures := self.failures.take(3):
            raise QualityError(f"{self.check} failed, for example: {sample_failures}")
