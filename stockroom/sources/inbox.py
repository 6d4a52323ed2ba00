"""The order inbox: a listing of landed files and the text of their lines.

An inbox is two DataFrames, ``files`` (file_id, file_name, size_bytes,
modified_at) and ``lines`` (file_id, line_no, line).  ``read_inbox_tables``
loads them from Parquet.  Everything downstream works on these two frames.

A block is a fixed run of a file's line numbers.  Per-file facts (field counts,
encoding) are aggregated from blocks where the lines are read.  Then the data
lines are shuffled once, on (file_id, block): their row numbers are a prefix sum
over blocks plus a row_number inside each block, so a file holding a large share
of all lines is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.contracts import (
    DOUBLED_COLUMNS, FEED_REQUIRED, FEED_TARGETS, MISSING_COLUMNS, alias_pairs,
)
from stockroom.functions.csv import clean_line, split_cells, unquote, unquote_all
from stockroom.functions.text import fold_header
from stockroom.staging import saved

# Lines per numbering block; bounds the rows one window partition sorts.
BLOCK_LINES = 1 << 16

FILE_COLUMNS = ["file_id", "file_name", "size_bytes", "modified_at"]
LINE_COLUMNS = ["file_id", "line_no", "line"]


@dataclass(frozen=True)
class Inbox:
    files: DataFrame
    lines: DataFrame

    def only_files(self, files: DataFrame) -> "Inbox":
        """The same inbox restricted to the given listing rows (semi-join on file_id)."""
        keep = files.select("file_id")
        return Inbox(files, self.lines.join(keep, "file_id", "left_semi"))


def read_inbox_tables(spark: SparkSession, files_path: str, lines_path: str) -> Inbox:
    files = spark.read.parquet(files_path).select(*FILE_COLUMNS)
    lines = spark.read.parquet(lines_path).select(*LINE_COLUMNS)
    return Inbox(files, lines)


def is_csv_name(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def blocked_lines(inbox: Inbox) -> DataFrame:
    """Lines, unique by (file_id, line_no), with their block and cleaned.

    Columns: file_id, block, line_no, text (no CR, no BOM on line 1), is_blank,
    is_data (non-blank after line 1), valid_utf8.
    """
    lines = inbox.lines.select(
        "file_id", F.floor(F.col("line_no") / BLOCK_LINES).cast("long").alias("block"), "line_no",
        clean_line(F.col("line"), F.col("line_no")).alias("text"), F.is_valid_utf8("line").alias("valid_utf8"))
    return lines.withColumn("is_blank", F.col("text") == "").withColumn("is_data", (F.col("line_no") > 1) & ~F.col("is_blank"))


def block_stats(blocked: DataFrame) -> DataFrame:
    """Per (file_id, block): data rows, non-blank lines, bad lines and widest data row."""
    return blocked.groupBy("file_id", "block").agg(
        F.count_if("is_data").alias("data_rows"),
        F.count_if(~F.col("is_blank")).alias("nonblank"),
        F.count_if(~F.col("valid_utf8")).alias("bad_lines"),
        F.max(F.when(F.col("is_data"), F.size(split_cells(F.col("text"))))).alias("max_cells"),
    )


def block_offsets(stats: DataFrame) -> DataFrame:
    """Data rows in earlier blocks of the same file: the numbering offset of each block."""
    w = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        "file_id", "block", F.coalesce(F.sum("data_rows").over(w), F.lit(0)).alias("row_offset"))


def _alias_frame(spark: SparkSession) -> DataFrame:
    # Fixed list of a few dozen aliases: a broadcast of bounded size.
    return F.broadcast(spark.createDataFrame(alias_pairs(), "folded_cell string, target string"))


def header_cells(manifest_headers: DataFrame) -> DataFrame:
    """One row per header cell: file_id, position (1-based), raw_cell, folded_cell, target."""
    spark = manifest_headers.sparkSession
    cells = manifest_headers.where(F.col("header").isNotNull()).select(
        "file_id", F.posexplode(unquote_all(split_cells(F.col("header")))).alias("pos", "raw_cell"))
    cells = cells.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_cell",
        fold_header(F.col("raw_cell")).alias("folded_cell"))
    return cells.join(_alias_frame(spark), "folded_cell", "left").select(
        "file_id", "position", "raw_cell", "folded_cell", "target")


def file_manifest(inbox: Inbox, blocked: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """One row per listed file with its status and, for CSV files, its column layout.

    Columns: file_id, file_name, size_bytes, modified_at, is_csv, header, data_rows,
    status (ignored, unreadable, missing_columns, doubled_columns, accepted),
    unreadable_reason, missing, doubled, positions (target -> cell position),
    extra_keys, extra_positions.
    """
    blocked = blocked if blocked is not None else blocked_lines(inbox)
    stats = stats if stats is not None else block_stats(blocked)
    stats = stats.groupBy("file_id").agg(
        F.sum("data_rows").alias("data_rows"),
        F.sum("nonblank").alias("nonblank"),
        F.sum("bad_lines").alias("bad_lines"),
        F.max("max_cells").alias("max_cells"),
    )
    headers = blocked.where("line_no = 1").groupBy("file_id").agg(F.max("text").alias("header"))
    files = inbox.files.join(stats, "file_id", "left").join(headers, "file_id", "left")
    empty = (F.col("size_bytes") == 0) | (F.coalesce(F.col("nonblank"), F.lit(0)) == 0)
    files = files.select(
        *FILE_COLUMNS,
        is_csv_name(F.col("file_name")).alias("is_csv"),
        F.when(~empty, F.col("header")).alias("header"),
        F.when(empty, F.lit(0)).otherwise(F.coalesce("data_rows", F.lit(0))).cast("long").alias("data_rows"),
        empty.alias("is_empty"),
        (F.coalesce("bad_lines", F.lit(0)) > 0).alias("bad_encoding"),
        F.col("max_cells"),
    )
    cells = header_cells(files.where("is_csv"))
    layout = _layout(cells)
    files = files.join(layout, "file_id", "left")
    n_header = F.coalesce(F.col("header_width"), F.lit(0))
    unreadable = (
        F.when(F.col("is_empty"), F.lit("empty"))
        .when(F.col("bad_encoding"), F.lit("bad_encoding"))
        .when(F.coalesce(F.col("max_cells"), F.lit(0)) > n_header, F.lit("too_many_fields"))
    )
    required = F.array(*[F.lit(t) for t in FEED_REQUIRED])
    none = F.array().cast("array<string>")
    mapped = F.concat(F.coalesce(F.map_keys("positions"), none), F.coalesce(F.col("doubled"), none))
    missing = F.array_sort(F.array_except(required, mapped))
    doubled = F.coalesce(F.col("doubled"), none)
    files = files.withColumn("unreadable_reason", F.when(F.col("is_csv"), unreadable))
    files = files.withColumn("missing", F.when(F.col("is_csv") & F.col("unreadable_reason").isNull(), missing))
    files = files.withColumn("doubled", F.when(F.col("is_csv") & F.col("unreadable_reason").isNull(), doubled))
    status = (
        F.when(~F.col("is_csv"), F.lit("ignored"))
        .when(F.col("unreadable_reason").isNotNull(), F.lit("unreadable"))
        .when(F.size("missing") > 0, F.lit(MISSING_COLUMNS))
        .when(F.size("doubled") > 0, F.lit(DOUBLED_COLUMNS))
        .otherwise(F.lit("accepted"))
    )
    return files.withColumn("status", status).select(
        *FILE_COLUMNS, "is_csv", "header", "data_rows", "status", "unreadable_reason",
        "missing", "doubled", "header_width", "positions", "extra_keys", "extra_positions",
    )


def _layout(cells: DataFrame) -> DataFrame:
    """Per file: header width, single-cell target positions, doubled targets, extra columns."""
    per_target = cells.where(F.col("target").isNotNull()).groupBy("file_id", "target").agg(
        F.count("*").alias("n"), F.min("position").alias("position"))
    targets = per_target.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") == 1, F.struct("target", "position"))))
        .alias("positions"),
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("target")))).alias("doubled"),
    )
    # Unknown cells become extra columns keyed by their folded name; a repeated
    # name keeps its first cell.
    extra = cells.where(F.col("target").isNull()).groupBy("file_id", "folded_cell").agg(
        F.min("position").alias("position"))
    extras = extra.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "folded_cell"))).alias("e"))
    width = cells.groupBy("file_id").agg(F.max("position").alias("header_width"))
    out = width.join(targets, "file_id", "left").join(extras, "file_id", "left")
    return out.select(
        "file_id", "header_width",
        F.coalesce("positions", F.create_map().cast("map<string,int>")).alias("positions"),
        F.coalesce("doubled", F.array().cast("array<string>")).alias("doubled"),
        F.coalesce(F.transform("e", lambda s: s["folded_cell"]), F.array().cast("array<string>"))
        .alias("extra_keys"),
        F.coalesce(F.transform("e", lambda s: s["position"]), F.array().cast("array<int>"))
        .alias("extra_positions"),
    )


def _cell_at(cells: Column, position: Column) -> Column:
    """Exact text of the cell at a 1-based position; missing and empty cells are null."""
    v = unquote(F.get(cells, position - 1))
    return F.when(v != "", v)


def data_rows(manifest: DataFrame, blocked: DataFrame, stats: DataFrame | None = None,
              statuses=("accepted",)) -> DataFrame:
    """Data rows of files with the given statuses, numbered 1.. in line order per file.

    Columns: file_id, file_name, modified_at, row_number, line_no, cells, the cell
    position of each feed column as at_<column>, extra_keys, extra_positions.
    """
    places = ["at_" + t for t in FEED_TARGETS]
    files = manifest.where(F.col("status").isin(list(statuses))).select(
        "file_id", "file_name", "modified_at", *[F.col("positions")[t].alias("at_" + t) for t in FEED_TARGETS],
        "extra_keys", "extra_positions")
    stats = stats if stats is not None else block_stats(blocked)
    offsets = block_offsets(stats).join(files, "file_id")
    parts = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = blocked.where("is_data").select("file_id", "block", "line_no", "text").repartition(parts, "file_id", "block")
    rows = rows.join(offsets, ["file_id", "block"])
    in_block = F.row_number().over(Window.partitionBy("file_id", "block").orderBy("line_no"))
    return rows.select(
        "file_id", "file_name", "modified_at",
        (F.col("row_offset") + in_block).cast("int").alias("row_number"),
        "line_no", split_cells(F.col("text")).alias("cells"), *places, "extra_keys", "extra_positions",
    )


def extract_feed(rows: DataFrame) -> DataFrame:
    """Place each row's cells under their mapped column; unknown columns go to ``extra``."""
    # Step by step, so that no cell is looked up or unquoted more than once.
    rows = rows.withColumns({t: F.get("cells", F.col("at_" + t) - 1) for t in FEED_TARGETS})
    rows = rows.withColumns({t: unquote(F.col(t)) for t in FEED_TARGETS})
    picked = [F.when(F.col(t) != "", F.col(t)).alias(t) for t in FEED_TARGETS]
    extra_values = F.transform("extra_positions", lambda p: _cell_at(F.col("cells"), p))
    return rows.select(
        "file_id", "file_name", "modified_at", "row_number", "line_no", *picked,
        F.map_from_arrays("extra_keys", extra_values).alias("extra"),
    )


@dataclass(frozen=True)
class FeedScan:
    """Everything the extract stage derives from one inbox."""

    manifest: DataFrame
    rows: DataFrame   # extracted feed rows of accepted files


def scan_inbox(inbox: Inbox) -> FeedScan:
    """Manifest and extracted rows of an inbox.

    The facts about blocks and files are staged, being small beside the lines.
    Lines of files outside the listing are passed over.
    """
    blocked = blocked_lines(inbox)
    stats = saved(block_stats(blocked))
    manifest = saved(file_manifest(inbox, blocked, stats))
    rows = extract_feed(data_rows(manifest, blocked, stats))
    return FeedScan(manifest, rows)


def scanned_lines(inbox: Inbox) -> DataFrame:
    """Lines of every CSV file in the listing: file_id, file_name, line_no, line."""
    files = inbox.files.where(is_csv_name(F.col("file_name"))).select("file_id", "file_name")
    return inbox.lines.join(files, "file_id").select(
        "file_id", "file_name", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("line"))
