"""Shared column expressions over whole texts. A word is a longest run of
characters other than the six ASCII blanks (space and U+0009 to U+000D)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """All words of a text in order; an empty array for NULL or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def with_results(packed: DataFrame, results: list[str], row: str = "row") -> DataFrame:
    """Unpack ``row`` and append ``results``; a result takes the place of an
    input column that has its name.

    The rows pass through a generator, below which the optimizer pushes no
    filter: one on a result would otherwise compute the result again."""
    taken = {name.lower() for name in results}
    kept = [F.col(row).getField(f.name).alias(f.name) for f in packed.schema[row].dataType.fields
            if f.name.lower() not in taken]
    return packed.select(F.inline(F.array(F.struct(row, *results)))).select(*kept, *results)
