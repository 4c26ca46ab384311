"""Combining differently typed inputs into one output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def merge_streams(
    left: DataFrame,
    right: DataFrame,
    *,
    left_verdict: Column,
    right_verdict: Column,
    columns: list[str],
    verdict: str,
) -> DataFrame:
    """Map each input with its own rule to one shape and union them, keeping
    duplicates: ``columns`` plus the boolean ``verdict`` computed per side."""
    return left.select(*columns, left_verdict.alias(verdict)).unionByName(
        right.select(*columns, right_verdict.alias(verdict))
    )
