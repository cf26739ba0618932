"""Exact token counts of texts and of all their prefixes, for a byte-level BPE tokenizer.

Two dynamic programs carry counts from prefix to prefix:

* Inside a word, the encoding of a prefix ends in the one piece that fits the
  encoding of what stands before it.  Two neighbouring pieces fit when no
  merge across their border would have come before the merges that built
  them.  So the count of each prefix follows from a shorter one.
* White space separates words for good, so the count up to a word's end is the
  count up to the previous word plus the word's own.

The running totals are stored per document.  Whether a text fits a budget, how
many tokens a cut leaves, and where to cut are then read off the totals
without encoding anything again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import byte_chunks, list_column

WORD_END = "</w>"


class PieceCounter(dict):
    """Maps a word to its number of tokens; ``prefix_counts`` gives those of its prefixes.

    Reads a ``tokenizers`` JSON file of kind BPE with a word-end suffix.  The
    library's own normalizer and splitter prepare each word.  Counts are
    remembered for up to ``remembered`` distinct words.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = file.read()
        tokenizer = Tokenizer.from_str(content)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        spec = json.loads(content)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("(" + "|".join(special) + ")") if special else None
        self._remembered = remembered
        # Every piece with its two halves and the rank of the merge that joins them.
        self._built = {piece: (None, None, -1) for piece in spec["model"]["vocab"]}
        self._rank = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._rank[left, right] = rank
            self._built[left + right] = (left, right, rank)
        self._longest = max(len(p.removesuffix(WORD_END)) for p in self._built)
        self._fits: dict[tuple[str, str], bool] = {}
        sizes: dict[str, set[int]] = {}
        for piece in self._built:
            if len(piece) > 1 and not piece.endswith(WORD_END):
                sizes.setdefault(piece[-2:], set()).add(len(piece))
        self._endings = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}

    def __missing__(self, word: str) -> int:
        if len(self) >= self._remembered:
            self.clear()
        if word.isascii() and word.isalpha():  # the normalizer only lowers it, the splitter keeps it whole
            count = self._last_counts(word.lower())
        else:
            parts = self._special.split(word) if self._special else [word]
            count = sum(1 if i % 2 else self._count_plain(part) for i, part in enumerate(parts) if part)
        self[word] = count
        return count

    def _count_plain(self, text: str) -> int:
        return sum(self[piece] if piece.isascii() and piece.isalpha() else self._last_counts(piece)
                   for piece, _ in self._split(self._normalize(text)))

    def _fit(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is these two pieces."""
        a, b, before = left, right, 1 << 60
        while True:
            # Merges run by rank, at equal rank from the left.
            if self._rank.get((a, b), 1 << 60) < before:
                fits = False
                break
            built_a, built_b = self._built[a], self._built[b]
            if built_a[2] < 0 and built_b[2] < 0:
                fits = True
                break
            # Take the later of the two merges back and look at the pieces that then meet.
            if built_a[2] > built_b[2]:
                a, before = built_a[1], built_a[2]
            else:
                b, before = built_b[0], built_b[2] + 1
        if len(self._fits) >= 4 * self._remembered:
            self._fits.clear()
        self._fits[left, right] = fits
        return fits

    def _closing_start(self, word: str, end: int, last: list[str]) -> int:
        """Start of the piece that ends the encoding of ``word[:end]`` taken as a whole word."""
        for start in range(max(0, end - self._longest), end):
            piece = word[start:end] + WORD_END
            if piece in self._built and (start == 0 or self._fitting(last[start], piece)):
                return start
        raise ValueError(f"no piece ends {word[:end]!r}")

    def _fitting(self, left: str, right: str) -> bool:
        known = self._fits.get((left, right))
        return self._fit(left, right) if known is None else known

    def _open_prefixes(self, word: str, length: int) -> tuple[list[str], list[int]]:
        """Last piece and count of each prefix that goes on inside the word."""
        built, fits, endings = self._built, self._fits, self._endings
        last, counts = ["", word[:1]], [0, 1]
        for end in range(2, length + 1):
            # Only lengths that some piece with these last two letters has, the longest first.
            for size in endings.get(word[end - 2:end], ()):
                start = end - size
                if start < 0:
                    continue
                piece = word[start:end]
                if piece in built:
                    if start == 0:
                        break
                    fit = fits.get((last[start], piece))
                    if fit or fit is None and self._fit(last[start], piece):
                        break
            else:
                start = end - 1
                piece = word[start]
            last.append(piece)
            counts.append(counts[start] + 1)
        return last, counts

    def _last_counts(self, word: str) -> int:
        if word + WORD_END in self._built:
            return 1
        last, counts = self._open_prefixes(word, len(word) - 1)
        return counts[self._closing_start(word, len(word), last)] + 1

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]``, ... for a word in the splitter's byte letters."""
        last, counts = self._open_prefixes(word, len(word))
        return [counts[self._closing_start(word, end, last)] + 1
                for end in range(1, len(word) + 1)]


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    """One counter for each Python worker, so later tasks know the words of earlier ones."""
    return PieceCounter(path)


def _running_totals(path: str):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            texts = batch.column("text")
            for first, last, data, offsets in byte_chunks(texts):
                ends, tokens = [], []
                for text in texts.slice(first, last - first).to_pylist():
                    words = (text or "").replace("\n", " ").split(" ")
                    ends.append(np.cumsum([len(w) + 1 for w in words]) - 1)
                    tokens.append(np.cumsum([counter[w] for w in words]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(offsets)),
                     list_column(ends, pa.int32()), list_column(tokens, pa.int32())],
                    names=["doc_id", "n_bytes", "ends", "tokens"])
    return totals


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Running token totals of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``ends`` (characters up to each
    word's end) and ``tokens`` (tokens of the text up to there, as the
    tokenizer gives them without added special tokens).  Special strings inside
    a text count as the one token they stand for.  A null or empty text has one
    entry: 0 characters, 0 tokens.  ``tokenizer_path`` must be readable on
    every executor.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _running_totals(tokenizer_path), "doc_id long, n_bytes long, ends array<int>, tokens array<int>")


def total_tokens() -> Column:
    """Tokens of the whole text."""
    return F.element_at("tokens", -1)


def fitting_characters(budget: int) -> Column:
    """Length of the longest run of whole words from the start that fits ``budget`` tokens."""
    fitting = F.size(F.filter("tokens", lambda n: n <= budget))
    return F.when(fitting > 0, F.element_at("ends", F.greatest(fitting, F.lit(1)))).otherwise(0)
