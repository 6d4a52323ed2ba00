"""French-locale CSV export of a report: ';' separator, decimal comma, UTF-8 with BOM."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from stockroom.functions.text import BOM


def period_tag(start=None, end=None) -> str | None:
    """File-name tag of a period: <start>_<end>, sup_<start>, inf_<end>, or None for all time."""
    if start and end:
        return f"{start}_{end}"
    if start:
        return f"sup_{start}"
    if end:
        return f"inf_{end}"
    return None


def export_name(report: str, tag: str | None, when: dt.datetime) -> str:
    stamp = when.strftime("%Y-%m-%d_%H-%M")
    return f"{report}_{tag}_{stamp}.csv" if tag else f"{report}_{stamp}.csv"


def localize(df: DataFrame) -> DataFrame:
    """Decimals as text with a decimal comma and every digit of their scale; other values unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DecimalType, DoubleType, FloatType)):
            cols.append(F.translate(F.col(f.name).cast("string"), ".", ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_locale_csv(df: DataFrame, folder: str, file_name: str) -> str | None:
    """Write a report-sized DataFrame as one CSV file named ``file_name`` in ``folder``.

    Returns the file path, or None (and writes nothing) when the report is empty.
    The BOM is written as the first character of the first column name.
    """
    spark: SparkSession = df.sparkSession
    if df.isEmpty():
        return None
    out = localize(df)
    first = out.columns[0]
    out = out.withColumnRenamed(first, BOM + first)
    scratch = f"{folder.rstrip('/')}/_writing_{uuid.uuid4().hex}"
    (out.coalesce(1).write.option("sep", ";").option("header", True).option("quote", '"')
        .option("escape", '"').option("emptyValue", "").option("nullValue", "")
        .option("lineSep", "\n").option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(scratch))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(scratch)
    fs = src_dir.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")][0]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target) or not fs.rename(part, target):
        raise FileExistsError(f"{target.toString()} could not be written; the export is in {scratch}")
    fs.delete(src_dir, True)  # the scratch folder this call created
    return target.toString()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written export: line_no (1 = header) and line, without BOM or line end.

    Lines are numbered inside each block of the file, after a count of the blocks before it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("block").count().select("block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("block").orderBy("place"))
    numbered = lines.join(blocks, "block").select(number.cast("int").alias("line_no"), "value")
    return numbered.select("line_no", F.when(F.col("line_no") == 1, F.ltrim("value", F.lit(BOM))).otherwise(F.col("value")).alias("line"))
