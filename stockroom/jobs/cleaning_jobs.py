"""Jobs over the cleaning stages, judged against an empty warehouse unless stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import (
    FORBIDDEN_VALUE, MASTER_CONTRACTS, ORPHAN_KEY,
)
from stockroom.jobs.common import DEFAULT_AS_OF, clean_batch, domains, masters, scan
from stockroom.operators.feed import (
    tag_orphans,
    format_errors, negative_columns, tag_already_loaded, tag_duplicates, tag_value_rules, type_feed,
)
from stockroom.operators.master import (
    clean_masters, missing_columns,
)
from stockroom.functions.parse import parse_date
from stockroom.functions.text import normalize_text
from stockroom.staging import saved

# Landing date splitting the example inbox into an already-loaded part and a new batch.
# Landing times have no time zone, so the session's must not matter.
LOADED_BEFORE = "2025-01-01 00:00:00"


def _typed_rows(spark, source_dir):
    return type_feed(scan(spark, source_dir).rows)


def parsed_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _typed_rows(spark, source_dir)
    return t.select("file_id", "row_number", "quantity", "unit_price")


def parsed_production_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production dates as they came, and as parsed."""
    raw = F.col("production_date")
    return masters(spark, source_dir)["production_runs"].select(
        "production_id", raw.alias("production_date_raw"), parse_date(raw.cast("string")).alias("production_date"))


def format_error_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_errors(scan(spark, source_dir).rows)


def negative_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _typed_rows(spark, source_dir)
    t = t.select("file_id", "row_number", F.array_sort(negative_columns(t)).alias("negative_columns"))
    return t.where(F.size("negative_columns") > 0)


def missing_required_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    v = tag_value_rules(_typed_rows(spark, source_dir), DEFAULT_AS_OF)
    return v.where(F.size("missing") > 0).select("file_id", "row_number", "missing")


def future_dated_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _typed_rows(spark, source_dir)
    return t.where(F.col("order_date") > F.lit(as_of)).select("file_id", "row_number", "order_date")


def value_rule_split(spark: SparkSession, source_dir: str) -> DataFrame:
    v = tag_value_rules(_typed_rows(spark, source_dir), DEFAULT_AS_OF)
    return v.select("file_id", "row_number", "reasons", (F.size("reasons") == 0).alias("clean"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tag_duplicates(saved(tag_value_rules(_typed_rows(spark, source_dir), DEFAULT_AS_OF)))
    return t.where(F.col("first_file_id").isNotNull()).select(
        "file_id", "row_number", "first_file_id", "first_row_number")


def already_loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the later files whose order number an earlier part of the inbox already loaded.

    The warehouse is taken to hold every order number of the accepted files that
    landed before the split date; the later files form the batch.
    """
    rows = _typed_rows(spark, source_dir)
    early = F.col("modified_at") < F.lit(LOADED_BEFORE).cast("timestamp_ntz")
    loaded = rows.where(early & F.col("order_number").isNotNull()).select("order_number")
    batch = tag_value_rules(rows.where(~early), DEFAULT_AS_OF)
    batch = batch.where(F.col("reason").isNull())
    t = tag_already_loaded(batch, loaded)
    return t.where(F.col("reason").isNotNull()).select("file_id", "row_number", "order_number")


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    cb = clean_batch(spark, source_dir)
    # Keys that only break a storage limit are valid parents here, though never loaded.
    d = domains(cb.judged, storable=False)
    t = cb.tagged.where(F.col("reason") == ORPHAN_KEY).withColumn("reason", F.lit(None).cast("string")).drop("failed_key")
    t = tag_orphans(t, d["reseller"], d["product"]).where(F.col("reason") == ORPHAN_KEY)
    return t.select("file_id", "row_number", "failed_key",
                    F.when(F.col("failed_key") == "reseller_id", F.col("reseller_id"))
                    .otherwise(F.col("product_id")).alias("failed_value"))


def key_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    judged = clean_masters(masters(spark, source_dir), DEFAULT_AS_OF)
    d = domains(judged, storable=False)
    out = None
    for name, df in d.items():
        part = df.select(F.lit(name).alias("domain"), "key_value")
        out = part if out is None else out.unionByName(part)
    return out


def feed_judgement(spark: SparkSession, source_dir: str) -> DataFrame:
    cb = clean_batch(spark, source_dir)
    return cb.tagged.select("file_id", "row_number", "order_number", "order_date", "reseller_id",
                            "product_id", "quantity", "unit_price", "reason")


def master_judgement(spark: SparkSession, source_dir: str) -> DataFrame:
    judged = clean_masters(masters(spark, source_dir), DEFAULT_AS_OF)
    out = None
    for c in MASTER_CONTRACTS:
        part = judged[c.table].select(F.lit(c.source).alias("source_table"),
                                      F.col(c.key).alias("source_id"), "reason")
        out = part if out is None else out.unionByName(part)
    return out


def first_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows kept by the duplicate-key check among rows passing the value rules."""
    judged = clean_masters(masters(spark, source_dir), DEFAULT_AS_OF)
    out = None
    for c in MASTER_CONTRACTS:
        j = judged[c.table].where(~F.col("reason").isin(FORBIDDEN_VALUE, "duplicate_key") | F.col("reason").isNull())
        part = j.select(F.lit(c.source).alias("source_table"), F.col(c.key).alias("source_id"))
        out = part if out is None else out.unionByName(part)
    return out


def structure_of_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    ms = masters(spark, source_dir)
    rows = []
    for c in MASTER_CONTRACTS:
        df = ms.get(c.source)
        miss = missing_columns(df, c) if df is not None else sorted(c.columns)
        rows.append((c.source, miss, not miss))
    return spark.createDataFrame(rows, "source_table string, missing array<string>, accepted boolean")


def schema_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source-to-warehouse column mapping of the columns each source table carries."""
    ms = masters(spark, source_dir)
    rows = []
    for c in MASTER_CONTRACTS:
        df = ms.get(c.source)
        if df is None:
            continue
        for col in c.columns:
            if col in df.columns:
                rows.append((c.source, col, c.table, col))
    return spark.createDataFrame(rows, "source_table string, source_column string, target_table string, "
                                       "target_column string")


def normalized_resellers(spark: SparkSession, source_dir: str) -> DataFrame:
    ms = masters(spark, source_dir)
    r = ms["reseller_master"].select("reseller_id", normalize_text(F.col("reseller_name")).alias("reseller_name"),
                                     "region_id")
    g = ms["region_master"].groupBy("region_id").agg(F.min(normalize_text(F.col("region_name"))).alias("region_name"))
    return r.join(g, "region_id", "left").select("reseller_id", "reseller_name", "region_name")
