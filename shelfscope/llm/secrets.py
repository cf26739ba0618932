"""Credentials in texts: known notations by pattern, others by the format they share with them.

Three kinds are found by pattern: values assigned to a telling name, access key ids, and
long hexadecimal strings.  Those found in a bounded sample of documents are the labelled
examples from which a probabilistic automaton per kind is learned (see
:mod:`shelfscope.llm.automata`), and one more from ordinary words.  Every long word of
every text that mixes letters and digits is then scored: it is reported as ``format`` if
it fits a kind as well as that kind's own examples do and is far likelier there than among
ordinary words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.automata import Automaton, shape
from shelfscope.llm.samples import spread_sample
from shelfscope.session import cut_lineage

ASSIGN, ACCESS, HEX, FORMAT = "assign", "access", "hex", "format"
KINDS = [ASSIGN, ACCESS, HEX, FORMAT]  # in the order of spans with one start
_ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                     r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_WORD = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
MIN_VALUE, MIN_ACCESS = 6, 20

SAMPLE_DOCUMENTS = 50_000
SAMPLE_WORDS = 5_000  # examples of each kind
MAX_EXAMPLE = 200  # characters; longer words are scored, but nothing is learned from them
MIN_EXAMPLES = 20  # kinds with fewer examples get no automaton
LIKELIER = math.log(1e4)
SLACK = 5.0  # short words scatter more around the least score of the examples

SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of each pattern's leftmost, non-overlapping matches."""
    found = [(ASSIGN, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(ACCESS, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [(HEX, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]


def _other_words(text: str, known: list) -> list[re.Match]:
    """Long words of letters and digits that no known span touches."""
    taken = sorted((start, end) for _, start, end, _ in known)
    words, at = [], 0
    reach = -1
    for word in _LONG_WORD.finditer(text):
        while at < len(taken) and taken[at][0] < word.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= word.start() and _DIGIT.search(word[0]) and _LETTER.search(word[0]):
            words.append(word)
    return words


@dataclass
class Formats:
    """Learned formats: per kind the automaton and the least score a symbol of its examples has."""

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton

    def likelihood(self, word: str) -> float | None:
        """The word's highest log likelihood among the kinds that it fits; None if it fits none."""
        scores = ((automaton.log_likelihood(word), least) for automaton, least in self.kinds.values())
        return max((score for score, least in scores if score >= least * (len(word) + 1) - SLACK), default=None)

    def score(self, word: str) -> float | None:
        """How much likelier (in logarithms) the word is as a credential; None if it is not one."""
        fit = self.likelihood(word)
        gain = 0 if fit is None else fit - self.ordinary.log_likelihood(word)
        return gain if gain >= LIKELIER else None


def learn_formats(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                  sample_words: int = SAMPLE_WORDS) -> Formats:
    """Formats of the credentials that the patterns find in a sample of ``documents``.

    At most ``sample_words`` distinct words of each kind, chosen by their hash, are learned from.
    Other long words are ordinary, but for those that fit a kind and have a shape of their
    own: these may be credentials that no pattern knows.
    """
    def examples(batches):
        for batch in batches:
            kinds, words = [], []
            for text in batch.column("text").to_pylist():
                known = known_spans(text)
                for kind, word in [(k[0], k[3]) for k in known] + [(FORMAT, w[0]) for w in _other_words(text, known)]:
                    if len(word) <= MAX_EXAMPLE:
                        kinds.append(kind)
                        words.append(word)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(words, pa.string())],
                                             names=["kind", "word"])

    sample = spread_sample(documents.select("doc_id", "text").where("text IS NOT NULL"), sample_documents)
    words = cut_lineage(sample.select("text").mapInArrow(examples, "kind string, word string").distinct())
    learned = {}
    found = words.groupBy("kind").agg(F.count("*").alias("n")).collect()
    for kind, n in found:
        if n >= MIN_EXAMPLES or kind == FORMAT:
            rows = words.where(F.col("kind") == kind).orderBy(F.xxhash64("word"), "word").limit(sample_words)
            learned[kind] = [r.word for r in rows.collect()]
    kinds = {}
    for kind in KINDS[:-1]:
        if kind in learned:
            automaton = Automaton(learned[kind])
            scores = sorted(automaton.log_likelihood(w) / (len(w) + 1) for w in learned[kind])
            kinds[kind] = automaton, scores[len(scores) // 100]
    others = learned.get(FORMAT, [])
    shapes, fitting = Counter(map(shape, others)), Formats(kinds, Automaton([]))
    return Formats(kinds, Automaton([w for w in others if shapes[shape(w)] > 1 or fitting.likelihood(w) is None]))


def find_secrets(documents: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end (exclusive, in code points) and score.

    Spans stand in the order of their start, then of their kind; the score is null for those
    found by pattern.  A null or empty text has none.  Rows count each, also repeated ones.
    """
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def scan(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                known = known_spans(text or "")
                spans = [(kind, start, end, None) for kind, start, end, _ in known]
                for word in _other_words(text or "", known):
                    score = formats.score(word[0])
                    if score is not None:
                        spans.append((FORMAT, word.start(), word.end(), score))
                spans.sort(key=lambda s: (s[1], rank[s[0]]))
                rows.append([dict(zip(("kind", "start", "end", "score"), s)) for s in spans])
            span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))],
                                             names=["doc_id", "spans"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
