"""Find the first of equal rows.

Few rows have copies, so counts of row hashes first set apart the rows that may have some. Among these,
groups are formed with a partial (map-side) aggregate and the winner is joined back, rather than sorting
each group in a window: a group of copies holding a large share of all rows is then split by adaptive
skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.staging import saved


def first_of_groups(df: DataFrame, keys: list[str], order: list[str], prefix: str = "first_") -> DataFrame:
    """Add, for each row, the order columns of the first row of its group.

    Rows are grouped by ``keys`` with nulls equal to nulls; "first" is the
    smallest ``order`` tuple.  The result has every input row plus columns
    ``prefix + c`` for each order column.  Rows are dealt out by the first key,
    which should tell most groups apart.
    """
    near, every = F.hash(keys[0]), F.hash(*keys)
    # Both hashes fit one number. That is all the counts move and keep of a row, however many rows a task reads.
    both = F.shiftleft(near.cast("long"), 32).bitwiseOR(every.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    repeated = df.groupBy(both.alias("_both")).agg(F.count("*").alias("_n")).where("_n > 1")
    # Per first key, one bit for each hash that repeats: most rows beside a copy are told from it.
    repeated = repeated.groupBy(F.shiftright("_both", 32).cast("int").alias("_near")).agg(F.bit_or(_bit(F.col("_both"))).alias("_bits"))
    marked = df.join(repeated.hint("shuffle_hash"), near == F.col("_near"), "left")
    marked = saved(marked.withColumn("_repeated", F.coalesce(F.col("_bits").bitwiseAND(_bit(every)) != 0, F.lit(False))).drop("_near", "_bits"))
    alone = marked.where(~F.col("_repeated")).select(*df.columns, *[F.col(c).alias(prefix + c) for c in order])
    return alone.unionByName(_first_of_copies(marked.where("_repeated").drop("_repeated"), keys, order, prefix))


def _bit(number: Column) -> Column:
    """A long with one bit set, chosen by the number's last six bits."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def _first_of_copies(df: DataFrame, keys: list[str], order: list[str], prefix: str) -> DataFrame:
    # Structs are equal where their fields are, nulls included. As one key they serve the groups and the join,
    # so that the groups are not shuffled again. The hash before them makes sorting quick.
    keyed = df.select(F.hash(*keys).alias("_hash"), F.struct(*keys).alias("_key"), *[c for c in df.columns if c not in keys or c in order])
    joined = keyed.join(keyed.groupBy("_hash", "_key").agg(F.min(F.struct(*order)).alias("_first")), ["_hash", "_key"])
    return joined.select(
        *[F.col("_key")[c].alias(c) if c in keys else F.col(c) for c in df.columns],
        *[F.col("_first")[c].alias(prefix + c) for c in order])
