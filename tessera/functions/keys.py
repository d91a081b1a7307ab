"""Order-dependent, collision-free attribute keys (first free numeric suffix)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.binding import bound


def unique_keys(entries: Column, reserved: list[str] | Column, sep: str = "_") -> Column:
    """Give every (key, value) entry of an array a distinct key, keeping all values.

    Entries are taken in order: a key keeps its name if it is neither
    reserved nor taken earlier, otherwise it becomes ``key + sep + i`` for
    the smallest ``i >= 1`` that is free.  So ``a, a, a_1`` gives
    ``a, a_1, a_1_1`` and ``a_1, a, a`` gives ``a_1, a, a_2``.  ``reserved``
    may be an array column, so that every row has names of its own.  The fold
    is a single ``aggregate`` over the array, evaluated row by row in the JVM.
    Returns an array of (raw_key, final_key, value).
    """
    fixed = reserved if isinstance(reserved, Column) else F.array(*map(F.lit, reserved)).cast("array<string>")

    def step(acc, e):
        taken, key = acc["taken"], e["key"]
        numbered = F.concat(key, F.lit(sep))
        # There is one suffix more than names that could have taken one.
        limit = F.size(F.filter(taken, lambda name: name.startswith(numbered))) + 1
        free = F.filter(F.sequence(F.lit(1), limit),
                        lambda i: ~F.array_contains(taken, F.concat(numbered, i.cast("string"))))
        final = F.when(~F.array_contains(taken, key), key).otherwise(
            F.concat(numbered, F.get(free, 0).cast("string")))
        return bound(final, lambda name: F.struct(
            F.concat(taken, F.array(name)).alias("taken"),
            F.concat(acc["out"], F.array(F.struct(
                key.alias("raw_key"), name.alias("final_key"), e["value"].alias("value")))).alias("out")))

    # Reserved names count as taken from the start, so they are worked out once per row.
    init = F.struct(
        fixed.alias("taken"),
        F.array().cast("array<struct<raw_key:string,final_key:string,value:string>>").alias("out"))
    return F.aggregate(entries, init, step, lambda acc: acc["out"])
