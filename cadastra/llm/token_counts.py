"""Token counts from a cache of content digests.

Counting tokens is dear, and most texts come back in later versions of a
corpus.  Counts are therefore stored under the digest of the text and of the
tokenizer; only texts without a stored count are encoded, each once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored
from cadastra.session import new_work_path

#: Documents with more tokens are marked.
LIMIT = 512
#: Words whose counts one task remembers.
REMEMBERED = 300_000

_BESIDE = re.compile(r"^ | $|\s | \s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens as the tokenizer in ``content`` (a file's bytes) gives them."""

    def __init__(self, content: bytes, is_json: bool):
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}
        self.by_word = False
        if is_json:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            rules = json.loads(content)
            before = rules.get("pre_tokenizer") or {}
            # Such a tokenizer never joins what stands before a lone space with what follows.
            self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                            and not before.get("add_prefix_space") and not rules.get("normalizer")
                            and not any(" " in x["content"] or x["lstrip"] or x["rstrip"]
                                        or x["single_word"] for x in rules["added_tokens"]))
            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: [
                len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor
            processor = SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]

    def _learn(self, known: dict[str, int], words: set[str], before: str) -> None:
        new = [w for w in words if w not in known]
        known.update(zip(new, self.encode([before + w for w in new])))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.by_word:
            return self.encode(texts)
        if len(self.later) > REMEMBERED:
            self.first, self.later = {}, {}
        words = [(_BETWEEN.split(x) if _BESIDE.search(x) else x.split(" ")) for x in texts]
        self._learn(self.first, {x[0] for x in words}, "")
        self._learn(self.later, set().union(*(x[1:] for x in words)), " ")
        return [self.first[x[0]] + sum(map(self.later.__getitem__, x[1:])) for x in words]


def _encoded(content, is_json: bool):
    """Task: tokens of each text."""
    def run(batches):
        counter = TokenCounter(content.value, is_json)
        for batch in batches:
            counts: list[int] = []
            texts = batch.column(1)
            for first, last, _, _ in text_bytes.blocks(texts):
                counts += counter.counts(texts.slice(first, last - first).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(counts, np.int64))], ["digest", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is a tokenizers .json or sentencepiece .model file that the
    calling process can read; ``cache`` is a folder for counts, which may not
    exist yet and gets the new counts added.  Null texts count as empty; rows
    that repeat an id are counted one by one.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))
    digests = stored(keyed.select("id", "digest", F.octet_length("text").cast("long")
                                  .alias("n_bytes")), "digests")
    schema = "digest binary, n_tokens long, tokenizer string"
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        spark.createDataFrame([], schema).write.parquet(cache)
    known = spark.read.schema(schema).parquet(cache).where(F.col("tokenizer") == version)
    # Each text that has no count yet is encoded from one of its rows.
    missing = digests.groupBy("digest").agg(F.min(F.coalesce("id", F.lit(-1))).alias("id")).join(
        known, "digest", "left_anti")
    rows = keyed.withColumn("id", F.coalesce("id", F.lit(-1))).join(
        missing, ["id", "digest"], "left_semi")
    (rows.select("digest", "text").mapInArrow(
        _encoded(spark.sparkContext.broadcast(content), tokenizer.endswith(".json")),
        "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache))
    counts = (spark.read.schema(schema).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))
    return digests.join(counts, "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens of all documents with the tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), path,
                        new_work_path(spark, "token-counts")).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
