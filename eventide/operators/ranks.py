"""How many earlier rows of a key have a larger value, without bringing a key's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.scan import CHUNK, time_chunk

#: Values are compared digit by digit in this base, by shifts of ``BITS``.
BITS = 4
BASE = 1 << BITS


def larger_before(rows: DataFrame, row_id: str, keys: list[str], time: str, value: str, chunk_seconds: int,
                  name: str = "larger") -> DataFrame:
    """``row_id, name``: the number of rows of the same keys with a smaller time and a larger value.

    ``value`` is a whole number from 0 up; no column may be null. A value is larger than another if,
    at the first digit in which they differ, its digit is larger. So each row is counted once per digit
    among those that agree in all digits before. These groups are cut by time as in
    :mod:`eventide.operators.scan`; only the number of rows by digit crosses the cuts.
    """
    largest = rows.agg(F.max(value)).first()[0] or 0
    places = range(max(1, -(-int(largest).bit_length() // BITS)))
    digit = F.explode(F.array(*[F.struct(
        F.lit(p).alias("_place"), F.shiftright(value, BITS * (p + 1)).alias("_leading"),
        F.shiftright(value, BITS * p).bitwiseAND(F.lit(BASE - 1)).cast("int").alias("_digit")) for p in places]))
    digits = (rows.select(row_id, *keys, micros(time).alias("_t"), time_chunk(time, chunk_seconds).alias(CHUNK),
                          digit.alias("_d")).select(row_id, *keys, "_t", CHUNK, "_d.*"))

    group = [*keys, "_place", "_leading"]
    above = [F.count(F.when(F.col("_digit") > d, 1)) for d in range(BASE - 1)]
    earlier = Window.partitionBy(*group, CHUNK).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    near = digits.withColumns({f"_near{d}": c.over(earlier) for d, c in enumerate(above)})
    cuts = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    far = (digits.groupBy(*group, CHUNK).agg(*[c.alias(f"_far{d}") for d, c in enumerate(above)])
           .select(*group, CHUNK, *[F.sum(f"_far{d}").over(cuts).alias(f"_far{d}") for d in range(BASE - 1)]))
    own = F.coalesce(*[F.when(F.col("_digit") == d, F.col(f"_near{d}") + F.coalesce(f"_far{d}", F.lit(0)))
                       for d in range(BASE - 1)], F.lit(0))
    return near.join(far, [*group, CHUNK]).groupBy(row_id).agg(F.sum(own).alias(name))
