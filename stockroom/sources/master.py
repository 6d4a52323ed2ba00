"""Master-data sources, read incrementally above a stored high-water mark."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import MASTER_CONTRACTS, SOURCE_FAILED, SOURCE_UNAVAILABLE
from stockroom.operators.master import with_source_order


@dataclass
class MasterScan:
    tables: dict[str, DataFrame]
    problems: list[tuple[str, str, str]] = field(default_factory=list)  # (event, source, message)


def read_master_tables(spark: SparkSession, paths: dict[str, str]) -> MasterScan:
    """Read each source table from Parquet; a table that cannot be read is skipped and noted."""
    out, problems = {}, []
    for c in MASTER_CONTRACTS:
        path = paths.get(c.source)
        if path is None:
            continue
        try:
            out[c.source] = with_source_order(spark.read.parquet(path))
        except Exception as e:  # a missing or unreadable source is logged, the others continue
            kind = SOURCE_UNAVAILABLE if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) else SOURCE_FAILED
            problems.append((kind, c.source, str(e).splitlines()[0]))
    return MasterScan(out, problems)


def read_master_jdbc(spark: SparkSession, url: str, properties: dict[str, str]) -> MasterScan:
    """Read the four source tables over JDBC; the mark filter is pushed into the source query."""
    out, problems = {}, []
    for c in MASTER_CONTRACTS:
        try:
            out[c.source] = spark.read.jdbc(url, c.source, properties=properties)
        except Exception as e:
            problems.append((SOURCE_FAILED, c.source, str(e).splitlines()[0]))
    return MasterScan(out, problems)


def above_marks(tables: dict[str, DataFrame], marks: dict[str, int | None]) -> dict[str, DataFrame]:
    """Rows whose key is strictly above the table's mark; no mark reads every row."""
    out = {}
    for c in MASTER_CONTRACTS:
        df = tables.get(c.source)
        if df is None:
            continue
        m = marks.get(c.source)
        # A table without its key column is read whole, then rejected for its structure.
        out[c.source] = df if m is None or c.key not in df.columns else df.where(F.col(c.key) > F.lit(m))
    return out
