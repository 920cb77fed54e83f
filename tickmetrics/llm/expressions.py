"""Column expressions that several operators on texts use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """The sum up to and with each number, in blocks: extending an array copies it."""

    def within(block: Column, before: Column) -> Column:
        return F.aggregate(block, F.array(before), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    def total(n: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(n))).cast("int")

        def block(done: Column, i: Column) -> Column:
            return with_value(within(F.slice(n, i * width + 1, width), done["total"]), lambda sums: F.struct(
                F.element_at(sums, -1).alias("total"), F.array_append(done["blocks"], F.slice(sums, F.lit(2), width)).alias("blocks"),
            ))

        start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("blocks"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / width).cast("int")), start, block)["blocks"])

    return with_value(numbers.cast("array<long>"), lambda n: F.when(F.size(n) > 0, total(n)).otherwise(n))
