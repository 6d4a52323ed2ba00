"""Cleaning of master-data rows by table contract, parents first."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockroom.contracts import (
    ALREADY_LOADED, COLUMNS_RENAMED, CONSTRAINT_VIOLATION, DUPLICATE_KEY, FORBIDDEN_VALUE, INT_MAX, INT_MIN,
    MASTER_CONTRACTS, MISSING_COLUMNS, NAME_MAX, ORPHAN_KEY, TABLE_RENAMED, MasterContract,
)
from stockroom.functions.parse import numeric_is_negative, numeric_to_decimal, parse_date, parse_id
from stockroom.functions.text import normalize_text
from stockroom.operators.dedup import first_of_groups
from stockroom.staging import saved

ORDER_COLUMNS = ["source_file", "source_row"]


def missing_columns(df: DataFrame, contract: MasterContract) -> list[str]:
    """Contract columns absent from a source table, sorted."""
    return sorted(set(contract.columns) - set(df.columns))


def with_source_order(df: DataFrame) -> DataFrame:
    """Add source_file and source_row, the table order of Parquet rows; other sources are staged as Parquet first."""
    if "source_file" in df.columns:
        return df
    try:
        return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                         F.col("_metadata.row_index").alias("source_row"))
    except AnalysisException:  # rows that come from no file
        return with_source_order(saved(df))


def _as_id(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, StringType):
        return parse_id(F.col(c))
    return F.col(c).try_cast("bigint")


def type_master(df: DataFrame, contract: MasterContract) -> DataFrame:
    """Type a source table by its contract; adds a ``negative`` flag for the value rules."""
    df = with_source_order(df)
    out, neg = [], F.lit(False)
    for c in contract.columns:
        dtype = df.schema[c].dataType
        if c in contract.names:
            out.append(normalize_text(F.col(c).cast("string")).alias(c))
        elif c in contract.numerics:
            out.append(numeric_to_decimal(F.col(c), dtype).alias(c))
            neg = neg | F.coalesce(numeric_is_negative(F.col(c), dtype), F.lit(False))
        elif c in contract.dates:
            out.append(parse_date(F.col(c).cast("string")).alias(c))
        else:
            out.append(_as_id(df, c).alias(c))
    return df.select(*out, neg.alias("negative"), *ORDER_COLUMNS)


def bad_formats(df: DataFrame, contract: MasterContract) -> DataFrame:
    """One bad_format row per master row and typed column null after parsing."""
    typed = type_master(df, contract)
    cols = list(contract.numerics) + list(contract.dates)
    if not cols:
        return typed.select(F.col(contract.key).alias("source_id"), F.lit(None).cast("string").alias("column_name")).limit(0)
    arr = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return typed.select(F.col(contract.key).alias("source_id"), F.explode(arr).alias("column_name"))


def value_rule_failed(contract: MasterContract, as_of) -> Column:
    """A typed row breaks a value rule: a null required value, a negative number or a future date."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    failed = F.col("negative")
    for c in contract.columns:
        failed = failed | F.col(c).isNull()
    for c in contract.dates:
        failed = failed | F.coalesce(F.col(c) > F.lit(as_of), F.lit(False))
    return failed


def judge_table(typed: DataFrame, contract: MasterContract, as_of, loaded_keys: DataFrame | None,
                parent_keys: DataFrame | None) -> DataFrame:
    """Tag each typed row with its first failing reason (null when accepted).

    ``loaded_keys`` are this table's keys already in the warehouse; ``parent_keys``
    the accepted keys of the parent table (batch plus warehouse), column key_value.
    Adds ``passed_values``: true when the row passed the value and duplicate checks.
    """
    t = typed.withColumn("reason", F.when(value_rule_failed(contract, as_of), F.lit(FORBIDDEN_VALUE)))

    key = contract.key
    clean = t.where(F.col("reason").isNull())
    firsts = first_of_groups(clean, [key], ORDER_COLUMNS)
    is_first = F.col("first_source_file").eqNullSafe(F.col("source_file")) & \
        F.col("first_source_row").eqNullSafe(F.col("source_row"))
    judged = firsts.withColumn("reason", F.when(~is_first, F.lit(DUPLICATE_KEY))).drop(
        "first_source_file", "first_source_row")
    t = judged.unionByName(t.where(F.col("reason").isNotNull()))

    if loaded_keys is not None:
        lk = loaded_keys.select(F.col("key_value").alias("_loaded")).distinct()
        t = t.join(lk, t[key] == lk["_loaded"], "left")
        t = t.withColumn("reason", F.when(F.col("reason").isNull() & F.col("_loaded").isNotNull(),
                                          F.lit(ALREADY_LOADED)).otherwise(F.col("reason"))).drop("_loaded")
    t = t.withColumn("passed_values", F.col("reason").isNull())

    if contract.parent is not None and parent_keys is not None:
        pcol = contract.parent[0]
        pk = parent_keys.select(F.col("key_value").alias("_parent")).distinct()
        t = t.join(pk, t[pcol] == pk["_parent"], "left")
        t = t.withColumn("reason", F.when(F.col("reason").isNull() & F.col("_parent").isNull(),
                                          F.lit(ORPHAN_KEY)).otherwise(F.col("reason"))).drop("_parent")

    bad = F.lit(False)
    for c in contract.names:
        bad = bad | (F.length(c) > NAME_MAX)
    for c in contract.int_columns:
        bad = bad | (F.col(c) < INT_MIN) | (F.col(c) > INT_MAX)
    return t.withColumn("reason", F.when(F.col("reason").isNull() & bad, F.lit(CONSTRAINT_VIOLATION))
                        .otherwise(F.col("reason")))


def conformity_events(sources: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(event type, source table, message) for the names each table and its columns take in the warehouse,
    and for each table that is rejected whole because it lacks columns of its contract."""
    out = []
    for c in MASTER_CONTRACTS:
        if c.source in sources:
            missing = missing_columns(sources[c.source], c)
            known = [name for name in c.columns if name not in missing]
            out.append((TABLE_RENAMED, c.source, c.table))
            out.append((COLUMNS_RENAMED, c.source, ", ".join(f"{name} to {c.table}.{name}" for name in known)))
            if missing:
                out.append((MISSING_COLUMNS, c.source, ", ".join(missing)))
    return out


def clean_masters(sources: dict[str, DataFrame], as_of,
                  warehouse_keys: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Judge every master table, parents first.

    ``sources`` maps source table names to DataFrames (absent tables are skipped);
    ``warehouse_keys`` maps warehouse table names to committed keys (key_value).
    Returns warehouse table name -> tagged rows (typed columns, reason, passed_values).
    """
    warehouse_keys = warehouse_keys or {}
    judged: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for contract in MASTER_CONTRACTS:
        df = sources.get(contract.source)
        loaded = warehouse_keys.get(contract.table)
        if df is not None and not missing_columns(df, contract):
            parent_keys = None
            if contract.parent is not None:
                ptable = contract.parent[1]
                parts = [d for d in (accepted.get(ptable), warehouse_keys.get(ptable)) if d is not None]
                parent_keys = _union_keys(parts, df.sparkSession)
            j = judge_table(type_master(df, contract), contract, as_of, loaded, parent_keys)
            judged[contract.table] = j
            accepted[contract.table] = j.where(F.col("reason").isNull()).select(
                F.col(contract.key).alias("key_value"))
    return judged


def _union_keys(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], "key_value bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
