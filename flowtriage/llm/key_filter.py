"""Joins that pick or drop a few rows of a large table without shuffling the others.

The hashes of the wanted keys are marked in a bitmap of fixed size, which every task gets.
Rows whose place is not marked have no such key and stay where they are.  The rest, the rows in question and a
few more, are joined as usual, so the result is exact however full the bitmap is.

Null keys equal no other key.  Repeated rows stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Rows of the bitmap, each with 64 places.
MARK_ROWS = 1 << 19


def _marks(wanted: DataFrame, key: str) -> tuple[DataFrame, Column, Column]:
    """The bitmap of the keys in ``wanted``, and a key's row and bit in it."""
    place = F.xxhash64(key)
    row, bit = F.pmod(place, F.lit(MARK_ROWS)), F.shiftrightunsigned(place, 58).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = wanted.select(row.alias("mark_row"), mark.alias("mark")).groupBy("mark_row").agg(F.bit_or("mark").alias("marks"))
    return F.broadcast(marks), row, mark


def _marked(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``rows`` with their part of the bitmap, and whether their own place in it is marked."""
    marks, row, mark = _marks(wanted, key)
    found = rows.join(marks, row == F.col("mark_row"), "left")
    return found, F.coalesce(F.col("marks").bitwiseAND(mark) != 0, F.lit(False))


def _in_question(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose place in the bitmap is marked."""
    marks, row, mark = _marks(wanted, key)
    return rows.join(marks, (row == F.col("mark_row")) & (F.col("marks").bitwiseAND(mark) != 0), "left_semi")


def rows_with(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with the much smaller table ``wanted`` on ``key``."""
    return _in_question(rows, wanted, key).join(wanted, key)


def rows_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in the much smaller table ``wanted``.

    Which of the marked rows are there by chance is found from their keys alone, so their other columns stay in place.
    """
    found = _in_question(rows.where(F.col(key).isNotNull()), wanted, key)
    return rows_without(found, found.select(key).join(wanted, key, "left_anti"), key)


def rows_without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is not in the much smaller table ``unwanted``."""
    found, marked = _marked(rows, unwanted, key)
    doubtful = found.where(marked).select(*rows.columns).join(unwanted, key, "left_anti")
    return found.where(~marked).select(*rows.columns).unionByName(doubtful.select(*rows.columns))
