"""Documents that contain passages of a benchmark, found by greedy string tiling.

1. Every run of five consecutive words of a benchmark item is a seed.  A bit
   table of fixed size marks the seeds' hashes; documents look their own runs up
   in it, so only runs that may be seeds leave the scan, and an equi-join on the
   full hashes keeps the true ones.  Documents and items that share a seed are
   candidates.
2. Each candidate pair is tiled: the longest matches between item and document
   that overlap nothing marked before are marked first, then shorter ones, down
   to five words.  Matches of at least the current length are looked for with
   running Karp-Rabin hashes over the words not yet marked.
3. The share of the item's words that lie in tiles is its coverage.  Tiles may
   stand in any order, so a passage whose sentences were moved is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import free_name
from shelfscope.llm.words import (FOLDED_VALUES, U64, RangeHash, byte_chunks, find_words, list_column,
                                  mix, without_marks)
from shelfscope.session import cut_lineage

SEED_WORDS = 5
FILTER_BITS = 26
FIRST_LENGTH = 20  # words of the first matches looked for

_FACTOR = U64(0x9E3779B97F4A7C15)
_FACTOR_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (case folded, without closing marks) and each text's bounds."""
    words = without_marks(data, find_words(data, offsets))
    return RangeHash(data, FOLDED_VALUES)(words.start, words.end), words.bounds


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, by differences of running sums."""
    if len(words) < length:
        return np.zeros(0, U64)
    up = np.full(len(words), _FACTOR, U64)
    down = np.full(len(words), _FACTOR_INVERSE, U64)
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(words * np.multiply.accumulate(up))])
    count = len(words) - length + 1
    return mix((sums[length:] - sums[:-length]) * np.multiply.accumulate(down)[:count])


def _seeds(words: np.ndarray) -> np.ndarray:
    """An item's seeds; one shorter than a seed is a seed as a whole and never tiled with others."""
    return np.unique(window_hashes(words, SEED_WORDS))


def _matches(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray,
             length: int) -> list[tuple[int, int, int]]:
    """``(size, item start, text start)`` of matches of at least ``length`` unmarked words."""
    def open_windows(words, free):
        runs = np.concatenate([[0], np.cumsum(free)])
        return np.flatnonzero(runs[length:] - runs[:-length] == length), window_hashes(words, length)

    if min(len(item), len(text)) < length:
        return []
    item_at, item_hash = open_windows(item, free_item)
    text_at, text_hash = open_windows(text, free_text)
    text_at = text_at[np.isin(text_hash[text_at], item_hash[item_at])]
    found = []
    for i in item_at:
        at = text_at[text_hash[text_at] == item_hash[i]]
        size = length
        while len(at) and i + size < len(item) and free_item[i + size]:
            longer = at[at + size < len(text)]
            longer = longer[(text[longer + size] == item[i + size]) & free_text[longer + size]]
            if not len(longer):
                break
            at, size = longer, size + 1
        if len(at):
            found.append((size, int(i), int(at[0])))
    return found


def greedy_tiles(item: np.ndarray, text: np.ndarray,
                 shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping matches ``(size, item start, text start)``, longest first."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles, length = [], max(shortest, min(FIRST_LENGTH, len(item)))
    while True:
        found = _matches(item, text, free_item, free_text, length)
        longest = max((size for size, _, _ in found), default=0)
        if longest > 2 * length:
            length = longest
            continue
        for size, i, t in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if free_item[i:i + size].all() and free_text[t:t + size].all():
                free_item[i:i + size] = free_text[t:t + size] = False
                tiles.append((size, i, t))
        if not found:
            if length == shortest:
                return tiles
            length = max(shortest, length // 2)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_chunks(batch.column("text")):
            hashes, bounds = word_hashes(data, offsets)
            rows = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").slice(first, last - first),
                 list_column([r.view(np.int64) for r in rows], pa.int64()),
                 list_column([_seeds(r).view(np.int64) for r in rows], pa.int64())],
                names=["item_id", "item", "seeds"])


def _seeded_rows(shared):
    def seeded(batches):
        marked = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for batch in batches:
            for first, _, data, offsets in byte_chunks(batch.column("text")):
                hashes, bounds = word_hashes(data, offsets)
                windows = window_hashes(hashes, SEED_WORDS)
                hits = np.flatnonzero(marked[windows >> U64(64 - FILTER_BITS)])
                owner = np.searchsorted(bounds, hits, side="right") - 1
                hits, owner = (x[hits + SEED_WORDS <= bounds[owner + 1]] for x in (hits, owner))
                rows = np.unique(owner)
                cuts = np.searchsorted(owner, np.append(rows, len(bounds)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + rows)),
                     batch.column("text_hash").take(pa.array(first + rows)),
                     list_column([hashes[bounds[r]:bounds[r + 1]].view(np.int64) for r in rows], pa.int64()),
                     list_column([np.unique(windows[hits[a:b]]).view(np.int64)
                                  for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())],
                    names=["doc_id", "text_hash", "words", "seeds"])
    return seeded


def _tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("item").to_numpy(zero_copy_only=False)
        texts = batch.column("words").to_numpy(zero_copy_only=False)
        tiles = [greedy_tiles(i.view(U64), t.view(U64)) for i, t in zip(items, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), batch.column("item_id"),
             pa.array([len(t) for t in tiles], pa.int32()),
             pa.array([sum(size for size, _, _ in t) / len(i) for t, i in zip(tiles, items)], pa.float64())],
            names=["doc_id", "text_hash", "item_id", "n_tiles", "coverage"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose words it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``text_hash``, ``item_id``, ``n_tiles`` and
    ``coverage`` for pairs of at least ``coverage``.  Case, white space and
    closing marks do not matter.  Null and empty texts, and items of fewer than
    five words, match nothing.  Repeated rows give one row per distinct
    combination of doc_id, text and item.
    """
    spark = docs.sparkSession
    items = cut_lineage(benchmark.select("item_id", "text").distinct().mapInArrow(
        _item_rows, "item_id long, item array<long>, seeds array<long>"))
    seeds = items.select(F.monotonically_increasing_id().alias("item_row"), "item_id", "item",
                         F.explode("seeds").alias("seed"))
    # At most 2**FILTER_BITS numbers, however large the benchmark is.
    prefixes = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("p")).distinct().toArrow()
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[prefixes.column("p").to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(marked).tobytes())

    found = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _seeded_rows(shared), "doc_id long, text_hash long, words array<long>, seeds array<long>"))
    candidates = (found.select("doc_id", "text_hash", F.explode("seeds").alias("seed"))
                  .join(seeds.select("seed", "item_id"), "seed")
                  .groupBy("doc_id", "text_hash", "item_id").agg(F.count("*").alias("shared_seeds")))
    words = found.select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "words")
    pairs = (candidates.join(words, F.col("doc_id").eqNullSafe(F.col("own_id"))
                             & (F.col("text_hash") == F.col("own_hash")))
             .join(items.select("item_id", "item"), "item_id"))
    return (pairs.select("doc_id", "text_hash", "item_id", "words", "item")
            .mapInArrow(_tile_rows, "doc_id long, text_hash long, item_id long, n_tiles int, coverage double")
            .where(F.col("coverage") >= coverage).distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no benchmark passage."""
    leaked_id, leaked_hash = free_name(docs, "leaked_id"), free_name(docs, "leaked_hash")
    leaks = (benchmark_leaks(docs, benchmark, coverage)
             .select(F.col("doc_id").alias(leaked_id), F.col("text_hash").alias(leaked_hash)).distinct())
    own = free_name(docs, "own_hash")
    marked = docs.withColumn(own, F.xxhash64("text"))
    return marked.join(leaks, marked["doc_id"].eqNullSafe(leaks[leaked_id])
                       & (marked[own] == leaks[leaked_hash]), "left_anti").select(*docs.columns)
