"""Cleaning of extracted order-feed rows: typing, value rules, dedup, key checks.

Every operator tags rows instead of dropping them: ``reason`` stays null
while a row is clean and takes the first failing reason in stage order, so
extracted = clean + rejected holds by construction.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.contracts import (
    ALREADY_LOADED, CONSTRAINT_VIOLATION, DUPLICATE_ROW, FEED_NUMERICS, FEED_REQUIRED, FEED_TARGETS,
    FORBIDDEN_VALUE, INT_MAX, INT_MIN, ORDER_NUMBER_MAX, ORPHAN_KEY,
)
from stockroom.functions.parse import below_zero, date_of, decimal_of, id_of, parse_date, parse_decimal, round_half_away
from stockroom.functions.text import no_token, null_if_token, strip_edges
from stockroom.operators.dedup import first_of_groups
from stockroom.staging import saved

# Columns compared by the exact-duplicate check, besides lineage.
DEDUP_COLUMNS = ["order_number", "order_date", "reseller_id", "product_id", "quantity", "unit_price",
                 "region_text", "extra_text"]
ARRIVAL = ["file_name", "file_id", "row_number"]

EXTRA_TEXT = "array<struct<key:string,value:string>>"

TYPED_COLUMNS = ["file_id", "file_name", "modified_at", "row_number", "order_number", "order_date",
                 "reseller_id", "product_id", "quantity", "unit_price"]


def _lit_date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def type_feed(rows: DataFrame) -> DataFrame:
    """Trim cells, null the missing-value tokens and type each column by contract.

    Keeps lineage and adds neg_quantity / neg_unit_price (sign of the text before
    rounding), region_text and extra_text (normalised, for the dedup check).
    """
    cell = {c: F.col(c) for c in FEED_TARGETS}
    # Each cell is trimmed once, in a step of its own: nested in all that is asked of it, the trimming would be
    # repeated, and the code for a row grow beyond what the JVM compiles.
    rows = rows.withColumns({c: strip_edges(F.col(c)) for c in FEED_TARGETS})
    rows = rows.withColumns({c: no_token(F.col(c)) for c in FEED_TARGETS})
    extra_text = F.map_entries(F.transform_values("extra", lambda k, v: F.lower(null_if_token(v))))
    extra_text = F.when(F.size("extra") > 0, F.sort_array(extra_text)).when(F.col("extra").isNotNull(), F.array().cast(EXTRA_TEXT))
    return rows.select(
        "file_id", "file_name", "modified_at", "row_number",
        F.lower(cell["order_number"]).alias("order_number"),
        date_of(cell["order_date"]).alias("order_date"),
        id_of(cell["reseller_id"]).alias("reseller_id"),
        id_of(cell["product_id"]).alias("product_id"),
        decimal_of(cell["quantity"]).alias("quantity"),
        decimal_of(cell["unit_price"]).alias("unit_price"),
        below_zero(cell["quantity"]).alias("neg_quantity"),
        below_zero(cell["unit_price"]).alias("neg_unit_price"),
        F.lower(cell["region_id"]).alias("region_text"),
        extra_text.alias("extra_text"),
    )


def format_errors(rows: DataFrame, *also: str) -> DataFrame:
    """One bad_format row per extracted row and typed column that is null after parsing, with the columns ``also``."""
    typed = rows.select(
        "file_id", "file_name", "row_number", *also,
        F.array_compact(F.array(
            F.when(parse_date(F.col("order_date")).isNull(), F.lit("order_date")),
            F.when(parse_decimal(null_if_token(F.col("quantity"))).isNull(), F.lit("quantity")),
            F.when(parse_decimal(null_if_token(F.col("unit_price"))).isNull(), F.lit("unit_price")),
        )).alias("cols"))
    return typed.select(
        "file_id", "file_name", "row_number", *also, F.explode("cols").alias("column_name"),
        F.lit("bad_format").alias("event_type"))


def _value_faults(as_of) -> tuple[Column, Column, Column]:
    """Whether a typed row lacks a required value, has a negative number, is dated after the run."""
    missing = reduce(or_, [F.col(c).isNull() for c in FEED_REQUIRED])
    negative = F.coalesce(F.col("neg_quantity"), F.lit(False)) | F.coalesce(F.col("neg_unit_price"), F.lit(False))
    return missing, negative, F.coalesce(F.col("order_date") > _lit_date(as_of), F.lit(False))


def value_reasons(typed: DataFrame, as_of) -> DataFrame:
    """Add ``reasons``: sorted subset of missing_required, negative, future_date."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEED_REQUIRED]))
    lacking, negative, future = _value_faults(as_of)
    reasons = F.array_compact(F.array(
        F.when(lacking, F.lit("missing_required")),
        F.when(negative, F.lit("negative")),
        F.when(future, F.lit("future_date")),
    ))
    return typed.withColumn("missing", F.array_sort(missing)).withColumn("reasons", F.array_sort(reasons))


def negative_columns(typed: DataFrame) -> Column:
    return F.array_compact(F.array(
        *[F.when(F.coalesce(F.col("neg_" + c), F.lit(False)), F.lit(c)) for c in FEED_NUMERICS]))


def tag_value_rules(typed: DataFrame, as_of) -> DataFrame:
    v = value_reasons(typed, as_of)
    return v.withColumn("reason", F.when(reduce(or_, _value_faults(as_of)), F.lit(FORBIDDEN_VALUE)))


def tag_already_loaded(tagged: DataFrame, loaded_orders: DataFrame | None) -> DataFrame:
    """Mark still-clean rows whose order number is already in the warehouse."""
    if loaded_orders is None:
        return tagged
    known = loaded_orders.select(F.col("order_number").alias("_known")).distinct()
    j = tagged.join(known, tagged["order_number"] == known["_known"], "left")
    return j.withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_known").isNotNull(), F.lit(ALREADY_LOADED))
        .otherwise(F.col("reason"))).drop("_known")


def tag_duplicates(tagged: DataFrame, *within: str) -> DataFrame:
    """Mark still-clean rows equal to an earlier clean row; add first_file_id, first_row_number.

    Rows that differ in a column of ``within`` are never copies of each other.
    """
    clean = tagged.where(F.col("reason").isNull())
    rest = tagged.where(F.col("reason").isNotNull()).select(
        "*", F.lit(None).cast("bigint").alias("first_file_id"), F.lit(None).cast("int").alias("first_row_number"))
    firsts = first_of_groups(clean, [*DEDUP_COLUMNS, *within], ARRIVAL)
    is_first = (F.col("first_file_id") == F.col("file_id")) & (F.col("first_row_number") == F.col("row_number"))
    judged = firsts.select(
        *[F.col(c) for c in clean.columns if c != "reason"],
        F.when(~is_first, F.lit(DUPLICATE_ROW)).alias("reason"),
        F.when(~is_first, F.col("first_file_id")).alias("first_file_id"),
        F.when(~is_first, F.col("first_row_number")).alias("first_row_number"),
    )
    return judged.unionByName(rest)


def unknown_keys(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct values of a column that are not valid keys (column key_value), staged."""
    found = rows.select(F.col(column).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return saved(found.join(known, "key_value", "left_anti"))


def tag_orphans(tagged: DataFrame, resellers: DataFrame, products: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Mark still-clean rows whose reseller, else product, is not a valid key; add failed_key.

    ``rows`` are staged rows that hold all keys of ``tagged``, where that is costly to read twice. Unknown keys
    are few beside the valid ones, so that looking them up seldom moves the rows.
    """
    rows = tagged if rows is None else rows
    r = unknown_keys(rows, "reseller_id", resellers).select(F.col("key_value").alias("_r"))
    p = unknown_keys(rows, "product_id", products).select(F.col("key_value").alias("_p"))
    j = tagged.join(r, tagged["reseller_id"] == r["_r"], "left").join(p, F.col("product_id") == p["_p"], "left")
    clean = F.col("reason").isNull()
    failed = (F.when(clean & (F.col("reseller_id").isNull() | F.col("_r").isNotNull()), F.lit("reseller_id"))
              .when(clean & (F.col("product_id").isNull() | F.col("_p").isNotNull()), F.lit("product_id")))
    return (j.withColumn("failed_key", failed)
            .withColumn("reason", F.when(F.col("failed_key").isNotNull(), F.lit(ORPHAN_KEY))
                        .otherwise(F.col("reason")))
            .drop("_r", "_p"))


def tag_constraints(tagged: DataFrame) -> DataFrame:
    """Mark still-clean rows the warehouse cannot hold: long order numbers, out-of-range quantities."""
    q = round_half_away(F.col("quantity"))
    bad = (F.length("order_number") > ORDER_NUMBER_MAX) | (q < INT_MIN) | (q > INT_MAX)
    return tagged.withColumn(
        "reason", F.when(F.col("reason").isNull() & bad, F.lit(CONSTRAINT_VIOLATION)).otherwise(F.col("reason")))


def clean_feed(rows: DataFrame, as_of, resellers: DataFrame, products: DataFrame,
               loaded_orders: DataFrame | None = None) -> DataFrame:
    """Judge every extracted row; ``reason`` is null for clean rows.

    ``resellers`` and ``products`` are valid key domains (column key_value);
    ``loaded_orders`` holds the order numbers already committed.
    """
    t = tag_value_rules(type_feed(rows), as_of).select(*TYPED_COLUMNS, "region_text", "extra_text", "reason")
    # The duplicate check reads its rows several times; parse them once.
    typed = saved(tag_already_loaded(t, loaded_orders))
    t = tag_duplicates(typed).drop("region_text", "extra_text")
    return tag_constraints(tag_orphans(t, resellers, products, typed))


def clean_feed_runs(rows: DataFrame, run: Column, as_of, resellers: DataFrame, products: DataFrame,
                    loaded_orders: DataFrame) -> DataFrame:
    """Judge the rows of many successive runs at once, as if each had followed the runs before it.

    ``run`` orders the runs; the result has it as column ``run``. An order number loads in the first run
    that holds a row of it which passes the value, key and storage rules, so later runs find it loaded.
    """
    t = tag_value_rules(type_feed(rows).withColumn("run", run), as_of)
    t = saved(tag_already_loaded(t, loaded_orders))
    fit = tag_constraints(tag_orphans(t.where(F.col("reason").isNull()), resellers, products, t)).where(F.col("reason").isNull())
    loads = fit.groupBy(F.col("order_number").alias("_number")).agg(F.min("run").alias("_loads"))
    t = t.join(loads, t["order_number"] == loads["_number"], "left")
    t = t.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_loads") < F.col("run")), F.lit(ALREADY_LOADED))
                     .otherwise(F.col("reason"))).drop("_number", "_loads")
    t = saved(t)
    return tag_constraints(tag_orphans(tag_duplicates(t, "run"), resellers, products, t))


def loadable_quantity(c: Column) -> Column:
    """Quantity as the warehouse stores it: rounded half away from zero to an int."""
    return round_half_away(c).cast("int")
