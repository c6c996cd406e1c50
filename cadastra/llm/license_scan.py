"""Find licence notices in documents by diagonal voting.

All runs of words of a text are joined with those of known notices.  Each match
votes for an offset between text and notice; where many votes share an offset,
or lie on neighbouring ones because a word was added or left out, the notice
stands in the text.  A notice counts only if enough of its words are covered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Phrases that mark a licence wherever their words stand together, with labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Wordings of common notices, with labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: Words of a run; shorter phrases are one run.
RUN = 3
#: Offsets at most so far apart belong to one notice.
NEAR = 2
#: Share of a notice's runs that must be found.
COVERED = 0.7

_PLAIN = text_bytes.plain_words()


def _template_runs() -> list[tuple[int, int, int, int]]:
    """(run hash, notice number, place in the notice, runs of the notice)."""
    rows = []
    for number, wording in enumerate([*PHRASES, *NOTICES]):
        data = np.frombuffer(wording.encode(), np.uint8)
        words, text = text_bytes.word_hashes(data, np.array([0, len(data)]), _PLAIN)
        runs, first = text_bytes.word_runs(words, text, min(RUN, len(words)))
        rows += [(int(run), number, int(place), len(runs))
                 for run, place in zip(runs.view(np.int64), first)]
    return rows


def _scan(known: np.ndarray):
    """Task: words of each text, and its runs that occur in any notice."""
    lengths = sorted({min(RUN, len(wording.split())) for wording in [*PHRASES, *NOTICES]})
    may = np.zeros(1 << 16, bool)
    may[known >> np.uint64(48)] = True

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_bytes.blocks(batch.column(1)):
                words, text = text_bytes.word_hashes(data, offsets, _PLAIN)
                starts = np.searchsorted(text, np.arange(last - first + 1))
                hashes, places = [], []
                for k in lengths:
                    runs, place = text_bytes.word_runs(words, text, k)
                    own = np.flatnonzero(may[runs >> np.uint64(48)])
                    own = own[np.isin(runs[own], known)]
                    hashes.append(runs[own])
                    places.append(place[own])
                hashes, places = np.concatenate(hashes), np.concatenate(places)
                order = np.argsort(places, kind="stable")
                hashes, places = hashes[order].view(np.int64), places[order]
                ends = np.searchsorted(text[places], np.arange(last - first + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(hashes), pa.array(places - starts[text[places]])], ["run", "place"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(starts)),
                     pa.ListArray.from_arrays(pa.array(ends), found)], ["id", "n_words", "found"])
    return run


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """One row per document with the licences it names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number, first and
    last start of the fixed phrases, words counted from 0, null without any);
    ``base_labels`` (of these phrases) and ``labels`` (of notices too), sorted and
    joined by commas; ``score``, the best covered share of a notice.  Null and
    empty texts have no words and no labels.  Rows that repeat an id are scanned
    one by one.
    """
    spark = docs.sparkSession
    runs = _template_runs()
    known = np.unique(np.array([r[0] for r in runs], np.int64).view(np.uint64))
    scanned = stored(
        docs.select(F.col(id_column).cast("long").alias("id"), text_column)
        .mapInArrow(_scan(known), "id long, n_words long, found array<struct<run: long, place: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "scanned")
    # The notices above are all there is to broadcast.
    notices = F.broadcast(spark.createDataFrame(
        runs, "run long, notice int, offset long, n_runs long"))
    labels = F.array(*[F.lit(x) for x in [*PHRASES.values(), *NOTICES.values()]])
    votes = (scanned.select("row", F.explode("found").alias("hit"))
             .select("row", "hit.run", "hit.place").join(notices, "run")
             .groupBy("row", "notice", "n_runs", (F.col("place") - F.col("offset")).alias("diagonal"))
             .agg(F.collect_set("offset").alias("offsets")))
    by_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    base = F.col("notice") < len(PHRASES)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > NEAR, F.lit(False))
    spans = (votes.withColumn("apart", (apart | base).cast("int"))
             .withColumn("span", F.sum("apart").over(by_notice))
             .groupBy("row", "notice", "n_runs", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("held"),
                  F.min("diagonal").alias("start"))
             .withColumn("share", F.col("held") / F.col("n_runs"))
             .where((F.col("share") >= COVERED) & (~base | (F.col("share") == 1)))
             .withColumn("label", labels[F.col("notice")]))
    found = spans.groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Scan all documents for licence notices."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
