"""Byte spans that stand more than once in a corpus, from run-compressed suffix indexes.

Every byte covered by a string of ``length`` bytes (400) that also starts
anywhere else is removed.  No index over all texts is ever built:

1. Each string of 400 bytes is named by its anchor, the 32 bytes inside it with
   the smallest hash.  Equal strings have equal anchors, and neighbouring
   strings mostly share theirs, so a text falls into segments of strings with
   one anchor, about two for every 370 bytes.
2. Anchors and segments are counted by hash.  An anchor that stands once has no
   repeats.  A segment that stands several times is repeated as a whole.
3. What is left, different segments around one anchor, meets in bins of bounded
   size.  A bin's Burrows-Wheeler transform is cut into runs, and suffix
   positions are sampled at the runs' ends only.  The length of a suffix's match
   with its neighbour in sorted order is compared at those samples; anywhere
   else it is one less than that of the position before, so one pass in text
   order yields all matching statistics.
4. An anchor with very many different segments (the edges of a passage that a
   large part of the corpus quotes) fits no bin.  Its strings are counted in blocks of
   neighbouring starts, measured from the anchor.  If the bytes that a block spans stand
   in several segments, all its strings are repeated, and one of the segments stays as a
   witness for others.  If the bytes common to the block's strings stand in one segment
   only, none is.  Segments with equal common bytes go to a bin once they are few enough;
   the blocks of all others are halved.

On request, passages of more than a number of whole words are removed as well,
however few bytes they take.  Their strings are runs of one word more than that
number.  They are anchored and cut into segments in the same way, only that a bin
counts them by hash.  Runs of 400 bytes or more are left to the strings above.
The lowest bit of anchor and segment hashes tells the two kinds apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import free_name
from shelfscope.llm.words import U64, RangeHash, byte_chunks, find_words, text_buffers
from shelfscope.session import checked_broadcast, cut_lineage

ANCHOR_BYTES = 32
BIN_BYTES = 1 << 19
CROWDED = 1_000  # different segments around one anchor
# Blocks of string starts to begin with; the bytes common to a block's strings must not be none.
BYTE_BLOCK, WORD_BLOCK = 256, 16
MAX_BROADCAST_TEXTS = 50_000
GRID = 1 << 20  # number of a string that starts at its anchor, a multiple of all blocks


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from running minima in blocks of that width."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width) * width), np.iinfo(U64).max, U64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:count], upto[width - 1:width - 1 + count])


def _range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first:end]`` for many ranges, from minima over powers of two."""
    power = np.frexp(end - first)[1] - 1
    found = np.zeros(len(first), values.dtype)
    for k in range(int(power.max(initial=-1)) + 1):
        at = np.flatnonzero(power == k)
        found[at] = np.minimum(values[first[at]], values[end[at] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return found


def _word_runs(data: np.ndarray, offsets: np.ndarray, words: int):
    """Text number, start and end of every run of ``words`` words in some texts."""
    found = find_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    first = np.arange(max(len(text) - words + 1, 0))
    first = first[text[first] == text[first + words - 1]]
    return text[first], found.start[first], found.end[first + words - 1]


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int, over_words: int | None = None):
    """Text number, start, size, anchor hash and content hash of each segment of some texts."""
    none = np.zeros(0, np.int64)
    if len(data) < (ANCHOR_BYTES if over_words else length):
        return none, none, none, none, none
    hashes = RangeHash(data)
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    names = hashes(grams, grams + ANCHOR_BYTES)
    # The position below the hash makes the leftmost of equal anchors win.
    ranked = (names & U64(0xFFFFFFFF00000000)) | grams.astype(U64)
    parts = []

    def add(owner, begin, end, anchor, kind):
        parts.append((owner, begin - offsets[owner], end - begin, names[anchor].view(np.int64) & ~1 | kind,
                      hashes(begin, end).view(np.int64) & ~1 | kind))

    if len(data) >= length:
        anchor = (_sliding_minimum(ranked, length - ANCHOR_BYTES + 1) & U64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(anchor))
        text = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[text + 1]
        first = inside.copy()
        first[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        last = inside.copy()
        last[:-1] &= first[1:] | ~inside[1:]
        begin = np.flatnonzero(first)
        add(text[begin], begin, np.flatnonzero(last) + length, anchor[begin], 0)
    if over_words:
        text, start, end = _word_runs(data, offsets, over_words + 1)
        short = end - start < length
        text, start, end = text[short], start[short], end[short]
        anchor = (_range_minimum(ranked, start, end - ANCHOR_BYTES + 1) & U64(0xFFFFFFFF)).astype(np.int64)
        change = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(np.append(True, change)[:len(text)])
        last = np.flatnonzero(np.append(change, True)[:len(text)])
        add(text[first], start[first], end[last], anchor[first], 1)
    return tuple(map(np.concatenate, zip(*parts))) if parts else (none,) * 5


def _segment_rows(length: int, over_words: int | None):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in byte_chunks(batch.column("text")):
                owner, start, size, anchor, segment = anchored_segments(data, offsets, length, over_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").take(pa.array(first + owner)), pa.array(start),
                     pa.array(size), pa.array(anchor), pa.array(segment)],
                    names=["text_hash", "start", "size", "anchor", "segment"])
    return rows


def _cut_out(wanted: str):
    """The bytes of the segments that the column ``wanted`` lists for each text."""
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor", "segment", "copies", "kinds")
        for batch in batches:
            for first, last, data, offsets in byte_chunks(batch.column("text")):
                raw = data.tobytes()
                rows = [(w, raw[at + w["start"]:at + w["start"] + w["size"]]) for at, segments in zip(
                    offsets.tolist(), batch.column(wanted).slice(first, last - first).to_pylist())
                        for w in segments]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w[name] for w, _ in rows], pa.int64()) for name in names]
                    + [pa.array([b for _, b in rows], pa.binary())], names=[*names, "bytes"])
    return cut_out


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in sorted order, by doubling the number of symbols that decide (up to ``depth``)."""
    # As many symbols as fit 62 bits decide the first order.
    bits = int(symbols.max() + 1).bit_length()
    n, reach = len(symbols), max(1, 62 // bits)
    rank = np.zeros(n, np.int64)
    for k in range(reach):
        rank <<= bits
        rank[:n - k] += symbols[k:] + 1
    _, rank = np.unique(rank, return_inverse=True)
    while True:
        behind = np.zeros(n, np.int64)
        behind[:max(n - reach, 0)] = rank[reach:] + 1
        pair = rank * np.int64(n + 1) + behind
        order = np.argsort(pair)
        ordered = pair[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        reach *= 2
        if reach >= depth or rank[order[-1]] == n - 1:
            return order


def _common_length(hashes: RangeHash, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the common beginning of suffixes a and b, by bisection over range hashes."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes(a, a + middle) == hashes(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def longest_repeats(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined segments its longest match elsewhere, and the segments' bounds.

    Matches end with the segment.  Lengths are compared only where a run of the
    Burrows-Wheeler transform begins or ends.
    """
    sizes = np.array([len(s) for s in segments])
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8)
    symbols = data.astype(np.int64)
    symbols[bounds[1:] - 1] = 256 + np.arange(len(segments))  # no two ends are alike
    order = suffix_order(symbols, int(sizes.max()) + 1)
    before = symbols[order - 1]  # the Burrows-Wheeler transform
    edge = np.flatnonzero(before[1:] != before[:-1])  # last row of each run but the final one
    left, right = order[edge], order[edge + 1]
    room = np.repeat(bounds[1:] - 1, sizes + 1) - np.arange(len(data))
    common = _common_length(RangeHash(data), left, right, np.minimum(room[left], room[right]))
    place = np.arange(len(data))
    best = np.zeros(len(data), np.int64)
    for sampled in (left, right):
        reach = np.zeros(len(data), np.int64)
        reach[sampled] = sampled + common
        known = np.zeros(len(data), np.int64)
        known[sampled] = sampled
        known[bounds[:-1]] = bounds[:-1]
        best = np.maximum(best, reach[np.maximum.accumulate(known)] - place)
    return best, bounds


def _covered(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs covered by strings that start at ``places``."""
    gap = np.flatnonzero(np.diff(places) > length)
    first = np.concatenate([[0], gap + 1])[:len(places)]
    last = np.append(gap, len(places) - 1)[:len(places)]
    return places[first], places[last] + length


def _word_strings(segments: list[bytes], words: int):
    """Segment number, start, end and hash of every run of ``words`` words in some segments."""
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in segments])]).astype(np.int64)
    data = np.frombuffer(b"".join(segments), np.uint8)
    row, start, end = _word_runs(data, offsets, words)
    return row, start - offsets[row], end - offsets[row], RangeHash(data)(start, end).view(np.int64)


def _repeated_words(segments: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number, start and end of what is covered by runs of words that stand more than once."""
    row, low, high, string = _word_strings(segments, words)
    _, name, count = np.unique(string, return_inverse=True, return_counts=True)
    again = count[name] > 1
    row, low, high = row[again], low[again], high[again]
    gap = (row[1:] != row[:-1]) | (low[1:] > high[:-1])
    first, last = np.append(True, gap)[:len(row)], np.append(gap, True)[:len(row)]
    return row[first], low[first], high[last]


def _index_bin(length: int, over_words: int | None):
    def index(table: pa.Table) -> pa.Table:
        of_words = table.column("segment").to_numpy() & 1 == 1
        found = []
        places = np.flatnonzero(~of_words)
        if len(places):
            best, bounds = longest_repeats(table.column("bytes").take(pa.array(places)).to_pylist())
            runs = [_covered(np.flatnonzero(best[a:b] >= length), length)
                    for a, b in zip(bounds[:-1], bounds[1:])]
            found.append((np.repeat(places, [len(low) for low, _ in runs]),
                          np.concatenate([low for low, _ in runs]), np.concatenate([high for _, high in runs])))
        places = np.flatnonzero(of_words)
        if len(places):
            row, low, high = _repeated_words(
                table.column("bytes").take(pa.array(places)).to_pylist(), over_words + 1)
            found.append((places[row], low, high))
        rows, low, high = map(np.concatenate, zip(*found))
        if "low" in table.column_names:  # parts of segments
            offset = table.column("low").to_numpy()[rows]
            low, high = low + offset, high + offset
        return pa.table({"segment": table.column("segment").take(pa.array(rows)), "low": low, "high": high})
    return index


BLOCK_COLUMNS = "first long, last long, width long, block long, core long, whole long, low long, high long"


def _blocks_of(content: bytes, anchor: int, first: int, last: int | None, width: int, length: int, words: int | None):
    """The strings ``first`` to ``last`` of one segment in blocks of ``width`` starts, by columns of BLOCK_COLUMNS.

    ``words`` is the length of word strings; without it, strings have ``length`` bytes.
    """
    data = np.frombuffer(content, np.uint8)
    hashes, grams = RangeHash(data), np.arange(len(data) - ANCHOR_BYTES + 1)
    at = int(np.argmax(hashes(grams, grams + ANCHOR_BYTES).view(np.int64) | 1 == anchor | 1))
    if words:
        found = find_words(data, np.array([0, len(data)]))
        start, end, count = found.start, found.end[words - 1:], len(found.start) - words + 1
        before = int(np.searchsorted(start, at, side="right"))
    else:
        start, end, count, before = grams, np.arange(length, len(data) + 1), len(data) - length + 1, at
    last = count if last is None else last
    # Strings are numbered from the anchor, so equal strings have equal numbers in all segments.
    # Those of words have numbers of their own.
    shift = (3 if words else 1) * GRID - before
    block = np.arange((first + shift) // width, (last - 1 + shift) // width + 1)
    begin, stop = block * width - shift, (block + 1) * width - shift
    a, b = np.maximum(begin, first), np.minimum(stop, last)
    # Every string of the block covers what lies between the last start and the first end.
    latest = start[stop - 1] if words else stop - 1
    soonest = found.end[begin + words - 1] if words else begin + length
    core, whole = hashes(latest, soonest).view(np.int64), hashes(start[a], end[b - 1]).view(np.int64)
    return a, b, np.full(len(a), width), block, core, np.where(b - a == width, whole, 0), start[a], end[b - 1]


def _count_blocks(length: int, over_words: int | None):
    names = [c.split()[0] for c in BLOCK_COLUMNS.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_blocks_of(r["bytes"], r["anchor"], r["first"], r["last"], r["width"], length,
                                over_words + 1 if r["segment"] & 1 else None) for r in batch.to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(owner) for c in ("anchor", "segment", "bytes")]
                    + [pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor", "segment", "bytes", *names])
    return rows


def _crowded_repeats(crowded: DataFrame, length: int, over_words: int | None) -> tuple[DataFrame, DataFrame]:
    """(repeats, rest) for segments of anchors that fit no bin: ``anchor``, ``segment`` and ``bytes``.

    ``repeats`` has ``segment``, ``low`` and ``high``; ``rest`` has parts of segments to be
    compared in bins: ``segment``, ``low``, ``bytes`` and ``company``, equal for those to be
    compared.
    """
    of_words = F.col("segment").bitwiseAND(1) == 1
    state = crowded.select("anchor", "segment", "bytes", F.lit(0).cast("long").alias("first"),
                           F.lit(None).cast("long").alias("last"),
                           F.when(of_words, WORD_BLOCK).otherwise(BYTE_BLOCK).cast("long").alias("width"))
    same_start, repeats, rest = ["width", "block"], None, None
    while True:
        rows = cut_lineage(state.mapInArrow(_count_blocks(length, over_words),
                                            f"anchor long, segment long, bytes binary, {BLOCK_COLUMNS}"))
        shared = (rows.where("whole <> 0").groupBy(*same_start, "whole")
                  .agg(F.count("*").alias("n"), F.min("segment").alias("witness")).where("n > 1"))
        marked = rows.join(shared, [*same_start, "whole"], "left")
        settled = marked.where("n IS NOT NULL").select("segment", "low", "high")
        open_rows = marked.where("n IS NULL OR segment = witness").drop("n", "witness")
        sizes = open_rows.groupBy(*same_start, "core").agg(F.count("*").alias("size")).where("size > 1")
        open_rows = cut_lineage(open_rows.join(sizes, [*same_start, "core"]))
        few = open_rows.where(F.col("size") <= CROWDED).select(
            "segment", "low", F.expr("substring(bytes, int(low + 1), int(high - low))").alias("bytes"),
            F.xxhash64(*same_start, "core").alias("company"))
        repeats = settled if repeats is None else repeats.unionByName(settled)
        rest = few if rest is None else rest.unionByName(few)
        state = open_rows.where(F.col("size") > CROWDED).select(
            "anchor", "segment", "bytes", "first", "last", F.expr("width div 2").alias("width"))
        if state.isEmpty():
            return repeats, rest


def repeated_spans(docs: DataFrame, text_hash: str, length: int = 400,
                   over_words: int | None = None) -> DataFrame:
    """Spans to remove from each distinct text: ``text_hash`` and ``spans``, (start, end) in bytes.

    ``docs`` has ``text`` and, under the name ``text_hash``, its xxhash64.
    Spans may touch or overlap.  Texts without repeats are absent.  Null texts
    and texts shorter than ``length`` bytes have no spans.  With ``over_words``
    (16 or more), shorter passages of more than so many words count too.
    """
    segments = cut_lineage(docs.select(F.col(text_hash).alias("text_hash"), "text").mapInArrow(
        _segment_rows(length, over_words), "text_hash long, start long, size long, anchor long, segment long"))
    shared = segments.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    segments = cut_lineage(segments.join(shared.select("anchor"), "anchor"))
    kinds = segments.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_hash", "start", "size")).alias("at"))
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    kinds = cut_lineage(kinds.join(varied, "anchor"))

    whole = (segments.join(kinds.where("copies > 1").select("anchor", "segment"), ["anchor", "segment"])
             .select("text_hash", F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end"))
                     .alias("span")))

    wanted = kinds.where("kinds > 1")
    by_text = wanted.groupBy(F.col("at.text_hash").alias(text_hash)).agg(F.collect_list(F.struct(
        F.col("at.start").alias("start"), F.col("at.size").alias("size"), "anchor", "segment",
        "copies", "kinds")).alias(free_name(docs, "wanted")))
    # All columns go along, so that this shuffle of the texts also serves the caller's join with the spans.
    cut = docs.join(by_text, text_hash).dropDuplicates([text_hash]).mapInArrow(
        _cut_out(by_text.columns[1]), "anchor long, segment long, copies long, kinds long, bytes binary")

    size = wanted.where(F.col("kinds") <= CROWDED).agg(F.sum("at.size")).first()[0] or 0
    bins = 1 + size // BIN_BYTES
    indexed = (cut.where(F.col("kinds") <= CROWDED)
               .select("segment", "bytes", F.pmod(F.xxhash64("anchor"), F.lit(bins)).alias("bin"))
               .groupBy("bin").applyInArrow(_index_bin(length, over_words), "segment long, low long, high long"))

    crowded = wanted.where(F.col("kinds") > CROWDED)
    if not crowded.isEmpty():
        # Few texts hold one of these, so they are found without moving all texts once more.
        theirs = crowded.groupBy(F.col("at.text_hash").alias(text_hash)).agg(F.collect_list(F.struct(
            F.col("at.start").alias("start"), F.col("at.size").alias("size"), "anchor", "segment",
            "copies", "kinds")).alias("_crowded"))
        pieces = docs.select(text_hash, "text").join(checked_broadcast(theirs, MAX_BROADCAST_TEXTS), text_hash).mapInArrow(
            _cut_out("_crowded"), "anchor long, segment long, copies long, kinds long, bytes binary")
        repeats, rest = _crowded_repeats(cut_lineage(pieces.dropDuplicates(["anchor", "segment"])), length, over_words)
        parts = 1 + (rest.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BIN_BYTES
        compared = (rest.withColumn("bin", F.pmod("company", F.lit(parts))).groupBy("bin")
                    .applyInArrow(_index_bin(length, over_words), "segment long, low long, high long"))
        indexed = indexed.unionByName(repeats).unionByName(compared)

    # A segment with several copies is among the whole ones already.
    single = kinds.where("copies = 1").select("segment", "at.text_hash", "at.start")
    partly = (indexed.join(single, "segment")
              .select("text_hash", F.struct((F.col("start") + F.col("low")).alias("start"),
                                            (F.col("start") + F.col("high")).alias("end")).alias("span")))
    return whole.unionByName(partly).groupBy("text_hash").agg(F.collect_set("span").alias("spans"))


def _kept_ranges(spans: list[dict] | None, size: int) -> tuple[list[tuple[int, int]], int]:
    """Byte ranges that stay, and the number of maximal removed runs."""
    kept, at, removed = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if start > at or not removed:
            kept.append((at, start))
            removed += 1
        at = max(at, end)
    return [*kept, (at, size)], removed


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        left, runs, digests = [], [], []
        for a, b, spans in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist()):
            ranges, removed = _kept_ranges(spans, int(b - a))
            digest = hashlib.sha256()
            for start, end in ranges:
                digest.update(data[a + start:a + end])
            left.append(sum(end - start for start, end in ranges))
            runs.append(removed)
            digests.append(digest.hexdigest())
        size = np.diff(offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), pa.array(size - np.array(left, np.int64)),
             pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_spans(docs: DataFrame, length: int, hash_name: str, spans_name: str,
                over_words: int | None = None) -> DataFrame:
    marked = docs.withColumn(hash_name, F.xxhash64("text"))
    spans = repeated_spans(marked, hash_name, length, over_words).select(
        F.col("text_hash").alias(hash_name), F.col("spans").alias(spans_name))
    return marked.join(spans, hash_name, "left")


def removal_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeats leaves of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` (of the remaining bytes, joined).  A null text
    counts as empty.  Repeated rows repeat each other and are each returned.
    """
    rows = _with_spans(docs.select("doc_id", "text"), length, "text_hash", "spans")
    return rows.select("doc_id", "text", "spans").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 400, over_words: int | None = None) -> DataFrame:
    """``docs`` with the repeated spans cut out of ``text``; other columns are unchanged.

    A cut that would split a character drops the rest of that character.  Every
    copy of a repeated passage goes, so a text may end up empty; its row stays.
    With ``over_words``, passages of more than so many words go even if they are
    shorter than ``length`` bytes.
    """
    hash_name, spans_name = free_name(docs, "own_hash"), free_name(docs, "cut_spans")
    rows = _with_spans(docs, length, hash_name, spans_name, over_words)

    @F.pandas_udf("string")
    def cut(text, spans):
        def one(value, found):
            if value is None or found is None:
                return value
            raw = value.encode()
            ranges, _ = _kept_ranges([{"start": s["start"], "end": s["end"]} for s in found], len(raw))
            return b"".join(raw[a:b] for a, b in ranges).decode(errors="ignore")
        return text.combine(spans, one)

    kept = F.when(F.col(spans_name).isNull(), F.col("text")).otherwise(cut("text", spans_name))
    return rows.withColumn("text", kept).select(*docs.columns)
