"""From raw documents to a clean, encoded training corpus, stage by stage.

`run(spark, folder)` reads the tables documents, labels and benchmark in `folder`. Each stage's result is
written as Parquet to the shared work folder and read by the next, so that a lost executor costs no more
than its own tasks. Document ids must be unique.

Documents whose text is null or empty are kept (near-duplicate removal keeps one of each kind), an empty
table gives an empty one, and columns beside those of documents pass through unchanged, whatever their
names; only `pieces` and `restored` are replaced. Without usable labels no document counts as toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import decontamination, personal_data, pieces, simhash, toxicity
from stockroom.llm.common import table
from stockroom.staging import saved


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    # The saved ids have a known size, so that the planner spares the texts a shuffle where it can.
    gone = saved(ids.select("doc_id"))
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labels, doesn't judge toxic."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id of each group of near-duplicates: 3-word shingles, 3 differing bits."""
    return _without(docs, simhash.near_duplicates(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark."""
    return _without(docs, decontamination.contamination(docs, table(spark, folder, "benchmark")).where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars counts the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their pieces, and whether these spell the text again."""
    return pieces.encode(docs, restored="restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
