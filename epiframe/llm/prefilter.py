"""Leave out rows that can't find a partner before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter in all, and of each of its rows: at most 8192 rows of 4 KB.
BITS, ROW_BITS = 2 ** 28, 2 ** 15


def probably_in(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` is among the values of the only column of ``wanted``, and a few others.

    Values are marked in a bitmap of fixed size, which every task can hold
    whatever the input. No wanted row is lost; the more values there are, the
    more other rows pass, so an exact join has to follow.
    """
    place = F.pmod(F.xxhash64(F.col(wanted.columns[0])), F.lit(BITS))
    # places are much smaller than the bitmaps that each task would send on otherwise
    marks = (wanted.select(place.alias("place")).distinct()
             .withColumn("_part", F.floor(F.col("place") / ROW_BITS)).repartition("_part").groupBy("_part")
             .agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("_bits")))
    own = F.pmod(F.xxhash64(key), F.lit(BITS))
    inside = own % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(inside / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.floor(own / ROW_BITS) == F.col("_part"))
            .filter(F.getbit(byte, (inside % 8).cast("int")) == 1).select(*rows.columns))
