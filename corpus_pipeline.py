"""From raw documents to training batches.

Toxic documents go first, then repeated lines, then near-copies, then documents
that contain benchmark questions; what is left is packed into batches.  Each
stage reads what the one before it wrote.

Rows that share an id or have none are documents of their own: of equal rows one
stays, and a document never goes because another one has its id.  Lines are the
exception: rows that share an id count as one document, and rows without id keep
all their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import (decontamination, line_dedup, ngram_join, packing,
                          toxicity)
from cadastra.llm.components import settled, stored
from cadastra.session import new_work_path


#: Column that tells the rows of a stage's input apart.
ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own for each row, whatever their ids.

    It is a 64-bit hash of the row's file and place there, the same each time the
    table is read, also after an executor was lost.
    """
    return docs.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents (numbered) but for the given rows."""
    return docs.join(rows.select(ROW), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity score rejects."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = _numbered(docs)
    return _without(docs, toxicity.toxicity_scores(docs, model, ROW).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, but for the last one."""
    index = line_dedup.LineIndex(spark, new_work_path(spark, "line-index"))
    index.add(docs)
    kept = line_dedup.without_repeated_lines(docs, index)
    changed = F.col("lines.n_dropped") > 0
    new = {"text": F.col("lines.text"),
           "n_chars": F.when(changed, F.length("lines.text")).otherwise(F.col("doc.n_chars"))
           if "n_chars" in docs.columns else None}
    return kept.select(*[
        (new[c] if new.get(c) is not None else F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType)
        .alias(c) for c in docs.columns])


def _near_copies(docs: DataFrame) -> tuple[DataFrame]:
    """The rows of each group of near-copies but for the one with the smallest id."""
    classes = ngram_join.shingle_classes(docs, ROW)
    grouped = stored(classes.join(classes.where(F.col(ROW) != F.col("component_id"))
                                  .select("component_id").distinct(), "component_id")
                     .join(docs.select(ROW, "doc_id"), ROW), "copies")
    first = grouped.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("first"))
    return (grouped.join(first, "component_id").where(F.col(ROW) != F.col("first")).select(ROW),)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest id."""
    docs = _numbered(docs)
    [copies] = settled(_near_copies, docs)
    return _without(docs, copies)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    docs = _numbered(docs)
    return _without(docs, decontamination.leaks(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents that are left into batches."""
    return packing.packed_batches(docs, packing.word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
