"""Audit of how far the sources of a corpus differ in their words.

Tasks point at every word of their texts where it lies, and sort the pointers by
the words behind them, eight letters at a time; only words that are still alike
are looked at further.  Runs of equal words then give the documents and the
occurrences of a term for each source, without a string being built for every word.
From these counts each source gets a smoothed distribution over its language's
common terms, and is compared with the other sources and the language as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions.rounding import integral_div
from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Documents of its language that a common term stands in, and count added to each.
MIN_DOCUMENTS, SMOOTHING = 30, 5
#: Shares are counted in parts of this.
UNIT = 1_000_000_000
#: Terms reported for a source.
TERMS = 50
#: Bytes of text whose pointers are sorted together, and letters compared in groups of
#: eight before the few long words left are compared as a whole.
SLICE_BYTES, GROUPS = 8 << 20, 8
#: Numbers that one task compares at once, or the square of the number of sources.
CELLS = 1 << 16

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A"):ord("Z") + 1] += 32
_KEPT = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def letters() -> np.ndarray:
    """Byte classes for words of ASCII letters and all characters beyond ASCII."""
    inside = text_bytes.plain_words()
    inside[ord("0"):ord("9") + 1] = False
    return inside


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each place differs from the one before it."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def sorted_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words data[start:end], and whether each differs from the one
    before.  Equal words keep the order in which they came."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    open_at = order.copy()
    for group in range(GROUPS):
        if not len(open_at):
            return order, new
        words = order[open_at]
        at, left = starts[words] + 8 * group, ends[words] - starts[words] - 8 * group
        key = eights[np.minimum(at, len(data))].astype(np.uint64) & _KEPT[np.clip(left, 0, 8)]
        run = np.cumsum(new)[open_at]
        ranked = np.lexsort((key, run)) if group else np.argsort(key, kind="stable")
        order[open_at], key, left = words[ranked], key[ranked], left[ranked]
        fresh = _starts(run, key)
        new[open_at] |= fresh
        # Go on with words that go on themselves and share what was compared with another.
        alone = fresh & np.append(fresh[1:], True)
        open_at = open_at[(left >= 8) & ~alone]
    for own in np.split(open_at, np.flatnonzero(new[open_at])):
        words = sorted(order[own], key=lambda w: data[starts[w]:ends[w]].tobytes())
        whole = [data[starts[w]:ends[w]].tobytes() for w in words]
        order[own] = words
        new[own[1:]] |= np.array([a != b for a, b in zip(whole, whole[1:])], bool)
    return order, new


def _counted(batches):
    """Task: documents and occurrences of each term, by language and source."""
    inside = letters()
    for batch in batches:
        groups = pa.table([batch.column("lang"), batch.column("source")], ["lang", "source"])
        kinds = groups.group_by(["lang", "source"]).aggregate([])
        names = {x: i for i, x in enumerate(zip(*(c.to_pylist() for c in kinds.columns)))}
        group = np.array([names[x] for x in zip(*(c.to_pylist() for c in groups.columns))], np.int64)
        for first, _, data, offsets in text_bytes.blocks(batch.column("text"), SLICE_BYTES):
            starts, ends, text = text_bytes.word_spans(data, offsets, inside)
            if not len(starts):
                continue
            data = _LOWERED[data]
            order, new = sorted_words(data, starts, ends)
            term = np.cumsum(new) - 1
            doc = text[order]
            per_doc = np.flatnonzero(_starts(term, doc))
            found = np.diff(np.append(per_doc, len(order)))
            # Of each term, bring the documents of one source together.
            key = term[per_doc] * len(names) + group[first + doc[per_doc]]
            by = np.argsort(key, kind="stable")
            cut = np.flatnonzero(_starts(key[by]))
            word = order[new][key[by][cut] // len(names)]
            lengths = ends[word] - starts[word]
            places = np.concatenate(([0], np.cumsum(lengths)))
            content = data[np.repeat(starts[word] - places[:-1], lengths) + np.arange(places[-1])]
            terms = pa.Array.from_buffers(pa.large_string(), len(word), [
                None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(content)]).cast(pa.string())
            source = kinds.take(pa.array(key[by][cut] % len(names)))
            yield pa.RecordBatch.from_arrays(
                [source.column("lang").combine_chunks(), source.column("source").combine_chunks(), terms,
                 pa.array(np.diff(np.append(cut, len(by)))), pa.array(np.add.reduceat(found[by], cut))],
                ["lang", "source", "term", "n_docs", "n"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Documents (``n_docs``) and occurrences (``n``) of each term by language and source.

    Terms are runs of letters, A-Z lower-cased; nulls count as empty.
    """
    return (docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("lang", "source", "text")])
            .mapInArrow(_counted, "lang string, source string, term string, n_docs long, n long")
            .groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")))


def _share(count, total, terms) -> Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (F.col(count) + SMOOTHING).cast("decimal(19,0)")
    return 1 + integral_div(above, (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(19,0)"))


def _distances(counted: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Group: summed differences of all pairs of sources over one part of the terms."""
    sources = sources.sort_values("source", ignore_index=True)
    place = pd.Index(sources["source"]).get_indexer(counted["source"])
    rows, terms = pd.factorize(counted["term"])
    shares = np.tile(sources["absent"].fillna(0).to_numpy(np.int64), (len(terms), 1))
    shares[rows, place] = counted["share"].to_numpy(np.int64)
    n = len(sources)
    sums = np.stack([np.abs(shares - shares[:, i:i + 1]).sum(0) for i in range(n)])
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if n else "", "source": names[one],
                         "item": names[other], "value": sums[one, other]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TERMS) -> DataFrame:
    """Compare the word distributions of all sources within each language.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; nulls count as empty,
    repeated rows as documents of their own, and other columns are not read.  A
    language's common terms stand in at least ``min_documents`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` holds each other source of the language and how far its distribution lies
    from this one (sum of absolute differences, in parts of a thousand million); part
    ``term`` the ``top`` terms that the source uses more than its language does.  A
    source without terms is compared like any other; an empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    common = counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n")).where(
        F.col("n_docs") >= min_documents).drop("n_docs")
    kept = stored(counts.drop("n_docs").join(common, ["lang", "term"]), "common-terms")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                           for c in ("lang", "source")]).distinct()
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total", F.lit(0).alias("none"))
        .withColumn("absent", F.when(F.col("terms") > 0, _share("none", "total", "terms"))), "sources")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("lang_share"))

    # More parts than this would give more rows than they take.
    n = F.count("*")
    split = groups.groupBy("lang").agg((n * F.max("terms") / F.greatest(F.lit(CELLS), n * n)).alias("parts"))
    parts = int(split.agg(F.max("parts")).first()[0] or 0) + 1
    every = groups.withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
    pairs = (shares.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).groupBy("lang", "part")
             .cogroup(every.groupBy("lang", "part"))
             .applyInPandas(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    above = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                         .withColumn("part", F.lit("term")).select(columns)))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
