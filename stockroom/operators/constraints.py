"""Warehouse constraints applied as column rules and joins before a bulk append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.contracts import INT_MAX, INT_MIN, NAME_MAX, MasterContract
from stockroom.operators.dedup import first_of_groups
from stockroom.operators.master import ORDER_COLUMNS


def split_by_constraints(rows: DataFrame, contract: MasterContract, existing_keys: DataFrame | None,
                       parent_keys: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (inserted, skipped) by the table's constraints, first failing reported.

    Constraints in order: not_null, length, range, primary_key (key already in the
    table or earlier in this append), foreign_key (parent absent).  ``skipped``
    has source_id and constraint.
    """
    null = F.lit(False)
    for c in contract.columns:
        null = null | F.col(c).isNull()
    long_name = F.lit(False)
    for c in contract.names:
        long_name = long_name | (F.length(c) > NAME_MAX)
    out_of_range = F.lit(False)
    for c in {*contract.columns} - {*contract.names, *contract.numerics, *contract.dates} | {*contract.int_columns}:
        out_of_range = out_of_range | (F.col(c) < INT_MIN) | (F.col(c) > INT_MAX)
    t = rows.withColumn("constraint", F.when(null, F.lit("not_null")).when(long_name, F.lit("length"))
                        .when(out_of_range, F.lit("range")))

    key = contract.key
    ok = t.where(F.col("constraint").isNull())
    firsts = first_of_groups(ok, [key], ORDER_COLUMNS)
    repeat = ~(F.col("first_source_file").eqNullSafe(F.col("source_file"))
               & F.col("first_source_row").eqNullSafe(F.col("source_row")))
    ok = firsts.withColumn("constraint", F.when(repeat, F.lit("primary_key"))).drop(
        "first_source_file", "first_source_row")
    if existing_keys is not None:
        ek = existing_keys.select(F.col("key_value").alias("_present")).distinct()
        ok = ok.join(ek, ok[key] == ek["_present"], "left").withColumn(
            "constraint", F.when(F.col("constraint").isNull() & F.col("_present").isNotNull(),
                                 F.lit("primary_key")).otherwise(F.col("constraint"))).drop("_present")
    if contract.parent is not None and parent_keys is not None:
        pk = parent_keys.select(F.col("key_value").alias("_parent")).distinct()
        ok = ok.join(pk, ok[contract.parent[0]] == pk["_parent"], "left").withColumn(
            "constraint", F.when(F.col("constraint").isNull() & F.col("_parent").isNull(),
                                 F.lit("foreign_key")).otherwise(F.col("constraint"))).drop("_parent")
    judged = ok.unionByName(t.where(F.col("constraint").isNotNull()))
    inserted = judged.where(F.col("constraint").isNull()).drop("constraint")
    skipped = judged.where(F.col("constraint").isNotNull()).select(F.col(key).alias("source_id"), "constraint")
    return inserted, skipped
