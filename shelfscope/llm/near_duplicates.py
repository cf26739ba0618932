"""Near-duplicate documents from bottom-k sketches, confirmed on full shingle sets.

A document's set holds its distinct shingles of five consecutive words.  Two
documents are linked when their sets' Jaccard similarity reaches the
threshold, and linked documents form one component, directly or by a chain.

1. One hash function orders all shingles; a document retains its 64 smallest.
   Documents with equal sets are one class from here on.
2. The 24 smallest retained values are inverted: each value lists the classes
   that hold it.  Linked classes miss each other in all lists with a chance
   below 1e-12.  Short lists give candidate pairs.
3. The merged sketch of a pair, the 64 smallest values of the union, estimates
   its similarity; pairs far below the threshold go.
4. What is left is decided on the full sets of both texts.

A value that thousands of classes hold (a shared passage, a page that was
copied and edited again and again) gives no pairs.  Classes that mostly hold
such values are dealt out in blocks of bounded size; each task compares two
blocks exactly as one matrix product and reports a spanning star for each
connected part, so the output grows with the classes, not with their pairs.
Classes with enough rarer values are found through those and stay out.  Linked
classes that do take part share one of their 12 smallest such values but for a
chance below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import connected_components, free_name
from shelfscope.llm.words import (BYTE_VALUES, FOLDED_VALUES, U64, RangeHash, byte_chunks,
                                  find_words, list_column, mix)
from shelfscope.session import cut_lineage

SHINGLE_WORDS = 5
SKETCH = 64        # retained values
LISTED = 24        # of those, inverted into lists
LONG_LIST = 64     # classes; longer lists are compared in blocks
LONG_LISTED = 12   # long lists that a class is compared in
BLOCK = 768        # classes in a block
MARGIN = 0.25      # five standard deviations of the estimate from 64 values


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; a shorter text is one shingle."""
    words = find_words(data, offsets)
    hashes = RangeHash(data, FOLDED_VALUES)(words.start, words.end)
    n = max(len(hashes) - SHINGLE_WORDS + 1, 0)
    joined = np.zeros(n, U64)
    for k in range(SHINGLE_WORDS):
        joined = joined * U64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    joined = mix(joined).view(np.int64)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(joined[first:last - SHINGLE_WORDS + 1])
        elif last > first:
            places = BYTE_VALUES[:last - first]
            yield mix((hashes[first:last] * (places | U64(1))).sum(keepdims=True)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_chunks(batch.column("text")):
            sets = list(shingle_sets(data, offsets))
            # Equal sets have equal sums, different ones agree with a chance of about 2**-64.
            names = [int(mix(s.view(U64)).sum().view(np.int64)) if len(s) else None for s in sets]
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                 list_column([s[:SKETCH] for s in sets], pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """Per document its set's size, a 64-bit name of the set and its smallest values."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(_sketch_batches, "doc_id long, text_hash long, n_shingles long, "
                                         "set_id long, sketch array<long>"))


def _similar_sizes(threshold: int):
    return F.expr(f"100 * least(n_a, n_b) >= {threshold} * greatest(n_a, n_b)")


def _estimate(sketch_a: str, sketch_b: str):
    """Share of the union's smallest values that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(sketch_a, sketch_b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, sketch_a), sketch_b)) / F.size(union)


def _confirm(threshold: int):
    """Keep the pairs whose full sets reach the threshold."""
    def confirm(batches):
        for batch in batches:
            chunks = zip(*(
                [s for _, _, data, offsets in byte_chunks(batch.column(c))
                 for s in shingle_sets(data, offsets)] for c in ("text_a", "text_b")))
            keep = []
            for a, b in chunks:
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Matrix of intersection sizes, by products of 0/1 matrices over slices of the values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[value] > 1
    owner, value = owner[common], (np.cumsum(count > 1) - 1)[value[common]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, columns):
        lo, hi = np.searchsorted(value, (first, first + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[lo:hi], value[lo:hi] - first] = 1
        shared += part @ part.T
    return shared


def _block_links(threshold: int):
    """Exact comparison of one block pair; links every member to its part's smallest."""
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for chunk in table.column("text").chunks
                for _, _, data, offsets in byte_chunks(chunk) for s in shingle_sets(data, offsets)]
        sizes = np.array([len(s) for s in sets], np.float32)
        shared = _shared_counts(sets)
        linked = 100 * shared >= threshold * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, True)
        ids = table.column("set_id").to_numpy()
        low = ids.copy()
        while True:
            near = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (near == low).all():
                break
            low = near
        other = low != ids
        return pa.table({"a": ids[other], "b": low[other]})
    return links


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its component.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest doc_id that can be reached over links, the own one included),
    ``kept`` (doc_id = component_id) and ``text_hash``, which with doc_id tells
    rows apart.  ``threshold`` is the similarity in percent.

    A text without words (or null) has an empty set and is linked with nothing.
    Null doc_ids are passed over when the smallest is sought; a component that
    has only null ids gets a null component_id and its rows count as kept.
    Repeated rows are each returned, with equal results.
    """
    sketches = cut_lineage(shingle_sketches(docs))
    filled = sketches.where("set_id is not null")
    classes = filled.groupBy("set_id").agg(
        F.min("doc_id").alias("lowest_id"), F.min("text_hash").alias("text_hash"),
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    classes = cut_lineage(classes)

    values = classes.select("set_id", "n", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    lists = values.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    listed = (values.join(lists, "value").groupBy("set_id", "n").agg(
        F.collect_list(F.when(F.col("members") <= LONG_LIST, F.col("value"))).alias("short"),
        F.collect_list(F.when(F.col("members") > LONG_LIST, F.struct("value", "members"))).alias("long")))
    listed = cut_lineage(listed)

    short = listed.select("set_id", "n", F.explode("short").alias("value"))
    a = short.select("value", F.col("set_id").alias("a"), F.col("n").alias("n_a"))
    b = short.select("value", F.col("set_id").alias("b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "value").where("a < b").where(_similar_sizes(threshold))
             .select("a", "b").distinct())
    sketch = classes.select("set_id", "sketch")
    candidates = (pairs
                  .join(sketch.select(F.col("set_id").alias("a"), F.col("sketch").alias("s_a")), "a")
                  .join(sketch.select(F.col("set_id").alias("b"), F.col("sketch").alias("s_b")), "b")
                  .where(_estimate("s_a", "s_b") >= threshold / 100 - MARGIN).select("a", "b"))
    candidates = cut_lineage(candidates)

    # Rarer values (listed or held by no other class) find a class unless half of its own are long.
    crowded = listed.where(2 * F.size("long") >= F.least("n", F.lit(LISTED)))
    crowded = cut_lineage(crowded.select("set_id", F.explode(
        F.slice(F.array_sort("long"), 1, LONG_LISTED)).alias("v"))
                          .select("set_id", "v.value", "v.members"))

    wanted = (candidates.select(F.col("a").alias("set_id"))
              .unionByName(candidates.select(F.col("b").alias("set_id")))
              .unionByName(crowded.select("set_id")).distinct()
              .join(classes.select("set_id", "text_hash"), "set_id"))
    texts = (docs.select(F.xxhash64("text").alias("text_hash"), "text").where("text is not null")
             .join(wanted, "text_hash").dropDuplicates(["set_id"]).select("set_id", "text"))
    texts = cut_lineage(texts)

    links = (candidates
             .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", "text_a", "text_b")
             .mapInArrow(_confirm(threshold), "a long, b long"))

    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    blocks = (crowded.withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("set_id", "value", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"))
              .join(texts, "set_id"))
    block_links = (blocks.groupBy("value", "i", "j")
                   .applyInArrow(_block_links(threshold), "a long, b long"))

    roots = connected_components(links.unionByName(block_links))
    labelled = classes.select("set_id", "lowest_id").join(
        roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").select(
        "set_id", "lowest_id", F.coalesce("root", "set_id").alias("root"))
    lowest = labelled.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    components = labelled.join(lowest, "root").select("set_id", "component_id")
    found = filled.join(components, "set_id").select("doc_id", "n_shingles", "component_id", "text_hash")
    empty = sketches.where("set_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash")
    return (found.unionByName(empty)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def keep_one_of_each(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps one document.

    All columns are returned unchanged.  Of repeated rows with one doc_id and
    text a single one stays.
    """
    # One key column holds id and text hash, null ids included.  Rows that were dealt out by it for
    # the join lie right for leaving out repeated ones, so whole texts are shuffled only once.
    key = free_name(docs, "row_key")
    kept = near_duplicates(docs, threshold).where("kept").select(F.struct("doc_id", "text_hash").alias(key))
    # A key of another type, even in what may be null, would be converted for the join only.
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).cast(kept.schema[key].dataType)
    marked = docs.withColumn(key, own)
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
