"""SentencePiece encoding as a lattice built with joins, and decoding.

A text falls into units: it ends one wherever two neighbouring characters stand side by
side in no piece, since no piece and no join can reach across.  Units repeat, and each
distinct one is encoded once:

1. explode every unit into its substrings of up to the longest piece's length,
2. equi-join them to the piece table: what is left are the lattice's edges,
3. group the edges by unit,
4. fold them with Spark's ``aggregate`` into the unit's pieces.

The fold depends on the model.  A unigram model takes the best-scored path
through the lattice (Viterbi).  A BPE model joins neighbouring pieces in the order
of their scores, which is often not the best path; its fold takes, again and
again, the best edge that spans exactly two current pieces.

Documents get their units' pieces back bucket by bucket: each bucket of
documents meets the encodings of just the units it holds.

The fold keeps a unit's cuts as bits of one number, so it takes units of up to 62
characters.  Longer ones (such as long runs of letters without a blank) rarely stand twice
and are encoded whole where their document is put together, by the same rules:
joins wait in a heap, so time grows with n log n for n characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.words import list_column

BLANK = "▁"          # how pieces spell a blank
UNIT_CHARACTERS = 62      # longer units are encoded without a lattice
BUCKET_BYTES = 10 << 20
# Words and the blanks before them; each is cut into units only once.
WORD = re.compile(r" *[^ ]+| +")
LATTICE_TASKS = 4    # for each bucket of documents
UNKNOWN_COST = 1e6


@dataclass
class PieceTable:
    """Pieces by id, their scores, and the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    special: set[int]

    @staticmethod
    def from_model(path: str) -> PieceTable:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return PieceTable([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                          [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                          {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)})

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(p, i, -s) for i, (p, s) in enumerate(zip(self.pieces, self.scores)) if i not in self.special]
        return spark.createDataFrame(rows, "piece string, id int, cost double")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the blank put before every text is taken off again."""
        raw = b"".join(map(self._bytes().__getitem__, ids.tolist()))
        return raw.decode(errors="replace").replace(BLANK, " ")[1:]

    def encode_unit(self, unit: str, unigram: bool = False) -> np.ndarray:
        """The ids of one unit of any length; characters without a piece become their bytes."""
        if not hasattr(self, "_ranks"):
            self._ranks = {p: (-s, i) for i, (p, s) in enumerate(zip(self.pieces, self.scores))
                           if i not in self.special}
        spelled = unit.replace(" ", BLANK)
        bounds = (self._cheapest if unigram else self._joined)(spelled)
        ids = []
        for piece in map(spelled.__getitem__, map(slice, bounds, bounds[1:])):
            known = self._ranks.get(piece)
            ids.extend([known[1]] if known else [self.byte_ids[b] for b in piece.encode()])
        return np.array(ids, np.int32)

    def _joined(self, spelled: str) -> list[int]:
        """Bounds of the pieces after joining neighbours, best piece first and leftmost among equals."""
        ranks, size = self._ranks, len(spelled)
        end, before = list(range(1, size + 1)), list(range(-1, size))  # by start; an end of 0: no piece starts there
        waiting = [(ranks[spelled[i:i + 2]][0], i, i + 1, i + 2) for i in range(size - 1) if spelled[i:i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, start, middle, stop = heappop(waiting)
            if end[start] != middle or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            for a, b in ((before[start], start), (start, stop)):
                if a >= 0 and b < size and (found := ranks.get(spelled[a:end[b]])):
                    heappush(waiting, (found[0], a, b, end[b]))
        return [i for i in range(size) if end[i]] + [size]

    def _cheapest(self, spelled: str) -> list[int]:
        """Bounds of the pieces on the cheapest path."""
        longest = max(map(len, self._ranks))
        cost, start = [0.0], [0]
        for stop in range(1, len(spelled) + 1):
            paths = [(cost[a] + self._ranks[spelled[a:stop]][0], a) for a in range(max(0, stop - longest), stop)
                     if spelled[a:stop] in self._ranks]
            best = min(paths, default=(0, 0)) if spelled[stop - 1] in self._ranks else min(
                [*paths, (cost[-1] + UNKNOWN_COST, stop - 1)])
            cost.append(best[0])
            start.append(best[1])
        bounds = [len(spelled)]
        while bounds[-1]:
            bounds.append(start[bounds[-1]])
        return bounds[::-1]

    def units_of(self, word: str) -> list[str]:
        """The units of one word of a text."""
        if not hasattr(self, "_neighbours"):
            self._neighbours = {p[i:i + 2].replace(BLANK, " ") for n, p in enumerate(self.pieces)
                                if n not in self.special for i in range(len(p) - 1)}
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self._neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _bytes(self) -> list[bytes]:
        if not hasattr(self, "_raw"):
            self._raw = [b"" if i in self.special else p.encode() for i, p in enumerate(self.pieces)]
            for value, i in enumerate(self.byte_ids):
                self._raw[i] = bytes([value])
        return self._raw


def words_of(text: str | None) -> list[str]:
    """The words of a text, which gets one blank in front."""
    return WORD.findall(" " + text) if text else []


# Cuts between pieces are the bits of a number, at first all of them.  Each step drops the one cut
# inside the best edge that spans exactly two pieces.
_JOIN_IN_ORDER = """
aggregate(sequence(2, size + 1), shiftrightunsigned(-1L, 63 - size), (cuts, step) -> cuts & ~coalesce(
  array_min(transform(
    filter(edges, e -> (cuts & e.ends) = e.ends and bit_count(cuts & e.inside) = 1),
    e -> struct(e.cost as cost, e.start as start, e.inside as inside))).inside, 0L))
"""

# Cheapest path to each position as (cost, cuts on the way).
_BEST_PATH = """
element_at(aggregate(sequence(1, size), array(struct(double(0) as cost, 1L as cuts)), (best, stop) ->
  concat(best, array(array_min(transform(filter(edges, e -> e.stop = stop),
    e -> struct(best[e.start].cost + e.cost as cost, best[e.start].cuts | e.ends as cuts)))))), -1).cuts
"""

_IDS = """
transform(array_sort(transform(
    filter(edges, e -> (cuts & e.ends) = e.ends and (cuts & e.inside) = 0),
    e -> struct(e.start as start, e.id as id))), e -> e.id)
"""


def encode_units(units: DataFrame, pieces: DataFrame, longest: int, unigram: bool = False) -> DataFrame:
    """``unit`` and ``ids`` for distinct units of at most ``UNIT_CHARACTERS`` characters.

    ``pieces`` has ``piece``, ``id`` and ``cost`` (lower is better) and at most
    ``longest`` characters a piece.  A character that is no piece gets minus its
    code point minus one for an id; it is dearer than any path without it.
    """
    spelled = units.select("unit", F.translate("unit", " ", BLANK).alias("spelled"))
    starts = spelled.select("*", F.length("spelled").alias("size"),
                            F.explode(F.sequence(F.lit(0), F.length("spelled") - 1)).alias("start"))
    substrings = starts.select("*", F.explode(F.sequence(
        F.col("start") + 1, F.least(F.col("start") + longest, F.col("size")))).alias("stop"))
    substrings = substrings.select("unit", "size", "start", "stop",
                                   F.expr("substring(spelled, start + 1, stop - start)").alias("piece"))
    edge = F.expr(f"""struct(start, stop, coalesce(cost, {UNKNOWN_COST}D) as cost,
        coalesce(id, -ascii(piece) - 1) as id, shiftleft(1L, start) | shiftleft(1L, stop) as ends,
        shiftleft(1L, stop) - shiftleft(2L, start) as inside)""")
    lattice = (substrings.join(F.broadcast(pieces), "piece", "left")
               .where("id is not null or stop - start = 1")
               .groupBy("unit", "size").agg(F.collect_list(edge).alias("edges")))
    cut = lattice.select("unit", "edges", F.expr(_BEST_PATH if unigram else _JOIN_IN_ORDER).alias("cuts"))
    return cut.select("unit", F.expr(_IDS).alias("ids"))


def _held_units(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``bucket`` and ``unit``: the units that each bucket holds, but for the long ones."""
    def find(batches):
        seen = defaultdict(set)  # a word that falls into several units is no unit itself
        for batch in batches:
            buckets, units = [], []
            for bucket, text in zip(batch.column("bucket").to_pylist(), batch.column("text").to_pylist()):
                known = seen[bucket]
                for word in set(words_of(text)) - known:
                    known.add(word)
                    parts = table.units_of(word)
                    new = parts if len(parts) == 1 else set(parts) - known
                    known.update(new)
                    units.extend(new)
                buckets.extend([bucket] * (len(units) - len(buckets)))
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(units, pa.string())],
                                             names=["bucket", "unit"])

    return (docs.select("bucket", "text").mapInArrow(find, "bucket long, unit string")
            .where(F.length("unit") <= UNIT_CHARACTERS))


class _WordIds(dict):
    """The ids of each word as 32-bit numbers in a row, put together from its units when first asked for.

    Units without a lattice are encoded then.
    """

    def __init__(self, table: PieceTable, units: dict[str, bytes], unigram: bool):
        super().__init__()
        self._table, self._units, self._unigram = table, units, unigram

    def __missing__(self, word: str) -> bytes:
        found = []
        for unit in self._table.units_of(word):
            ids = self._units.get(unit)
            found.append(self._table.encode_unit(unit, self._unigram).tobytes() if ids is None else ids)
        ids = self[word] = b"".join(found)
        return ids


def _known_units(table: PieceTable, codes: pa.Table) -> dict[str, bytes]:
    """The ids of each unit as 32-bit numbers in a row, which take little room and are quick to join."""
    ids = codes.column("ids").combine_chunks()
    ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
    flat, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    unknown = set((np.searchsorted(offsets, np.flatnonzero(flat < 0), side="right") - 1).tolist())
    known = {}
    for row, (unit, first, last) in enumerate(zip(codes.column("unit").to_pylist(), offsets[:-1].tolist(),
                                                  offsets[1:].tolist())):
        own = flat[first:last]
        if row in unknown:  # characters without a piece become their bytes
            own = np.array([j for i in own.tolist() for j in (
                [i] if i >= 0 else [table.byte_ids[b] for b in chr(-i - 1).encode()])], np.int32)
        known[unit] = own.tobytes()
    return known


def _assemble(table: PieceTable, unigram: bool):
    def assemble(docs: pa.Table, codes: pa.Table) -> pa.Table:
        known = _WordIds(table, _known_units(table, codes) if codes.num_rows else {}, unigram)
        rows, same = [], []
        for text in docs.column("text").to_pylist():
            ids = np.frombuffer(b"".join(map(known.__getitem__, words_of(text))), np.int32)
            rows.append(ids)
            same.append(table.decode(ids) == (text or ""))
        return pa.table({"doc_id": docs.column("doc_id"), "ids": list_column(rows, pa.int32()),
                         "n_pieces": pa.array([len(r) for r in rows], pa.int64()),
                         "round_trip": pa.array(same, pa.bool_())})
    return assemble


def encode_documents(docs: DataFrame, table: PieceTable, unigram: bool = False) -> DataFrame:
    """``doc_id``, piece ``ids``, their number and whether they decode to the text.

    ``docs`` has ``doc_id`` and ``text``.  Null and empty texts have no ids and
    count as decoded.  A text that itself holds the sign for a blank decodes to
    a blank there.  Repeated rows are each encoded.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    dealt = docs.select("doc_id", "text").repartition(int(buckets), bucket).withColumn("bucket", bucket)
    pieces = table.frame(docs.sparkSession)
    # A lattice is far larger than its unit, so its tasks get a small share of the units.
    held = _held_units(dealt, table).repartition(int(LATTICE_TASKS * buckets), "unit")
    # The condition always holds.  It keeps the bucket in this branch, so that both uses of the
    # held units read the same shuffle.
    units = held.groupBy("unit").agg(F.min("bucket").alias("least")).where("least >= 0")
    codes = encode_units(units, pieces, max(map(len, table.pieces)), unigram)
    needed = held.join(codes, "unit").select(F.col("bucket").alias("user"), "unit", "ids")
    return dealt.groupBy("bucket").cogroup(needed.groupBy("user")).applyInArrow(
        _assemble(table, unigram), "doc_id long, ids array<int>, n_pieces long, round_trip boolean")
