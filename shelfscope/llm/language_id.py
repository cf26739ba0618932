"""Languages of the words of a text, from a linear-chain conditional random field.

Every word gets a score per language from its features: beginnings and endings
of one to four bytes, the byte trigrams inside it, and the word itself (the
lexicon).  Learned transition weights say how readily a text changes language
from one word to the next.  Forward-backward turns both into the probability
of each language at each word, so text that switches languages is labelled
word by word; a document's language is the one with most expected words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscope.llm.samples import bounded_sample
from shelfscope.llm.words import (FOLDED_VALUES, U64, RangeHash, Words, byte_chunks, find_words,
                                  mix)

BUCKETS = 1 << 18      # hashed feature weights per language
AFFIX_BYTES = (1, 2, 3, 4)
SEQUENCE = 32          # words in a training sequence
SEGMENT = 128          # words that forward-backward visits one after another
UNDETERMINED = "und"


@dataclass
class ChainModel:
    """Feature weights ``[bucket, language]`` and transition weights between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Buckets of each word's affix and lexicon features, one column per feature."""
    hashes = RangeHash(data, FOLDED_VALUES)
    columns = [hashes(words.start, words.end)]
    for k in AFFIX_BYTES:
        columns.append(hashes(words.start, np.minimum(words.start + k, words.end)) + U64(2 * k))
        columns.append(hashes(np.maximum(words.end - k, words.start), words.end) + U64(2 * k + 1))
    return np.stack([(mix(c) & U64(BUCKETS - 1)).astype(np.int32) for c in columns], axis=1)


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that start at each byte."""
    v = FOLDED_VALUES[data]
    last = np.zeros(2, U64)
    b, c = np.concatenate([v[1:], last])[:len(v)], np.concatenate([v[2:], last])[:len(v)]
    return (mix(v * U64(3) + b * U64(5) + c * U64(7)) & U64(BUCKETS - 1)).astype(np.int32)


def _inner_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of the trigrams that lie wholly inside each word."""
    return words.start, np.maximum(words.end - 2, words.start)


def word_scores(data: np.ndarray, words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each language at each word, without its neighbours."""
    # Frequent words repeat: each distinct one is scored once.
    _, once, word = np.unique(RangeHash(data, FOLDED_VALUES)(words.start, words.end),
                              return_index=True, return_inverse=True)
    words = Words(words.start[once], words.end[once], words.bounds)
    scores = weights[word_features(data, words)].sum(axis=1, dtype=np.float64)
    sums = np.zeros((len(data) + 1, weights.shape[1]))
    np.cumsum(weights[trigram_buckets(data)], axis=0, dtype=np.float64, out=sums[1:])
    first, end = _inner_trigrams(words)
    return (scores + sums[end] - sums[first])[word]


def _segments(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and number within its sequence of each run of at most SEGMENT words."""
    lengths = np.diff(bounds)
    parts = -(-lengths // SEGMENT)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(bounds[:-1], parts) + number * SEGMENT
    return begin, np.minimum(SEGMENT, np.repeat(bounds[1:], parts) - begin), number


def _scaled(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, bounds: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and of each change summed over all words.

    ``bounds[i]:bounds[i + 1]`` are the words of sequence i.  Sequences are cut
    into segments that advance together, one array operation per word position.
    A first pass multiplies up what each segment does to a message, so the exact
    messages at all segment borders are known before the words are visited.
    """
    k = scores.shape[1]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    change = np.exp(transitions)
    begin, length, number = _segments(bounds)
    order = np.argsort(-length, kind="stable")
    begin, length, number = begin[order], length[order], number[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # segments longer than t
    entering, leaving = np.ones((len(begin), k)), np.ones((len(begin), k))
    if number.any():
        through = np.tile(np.eye(k), (len(begin), 1, 1))
        for t in range(longest):
            now = through[:active[t]]
            now = (now if t == 0 else (now.reshape(-1, k) @ change).reshape(now.shape)) * local[begin[:active[t]] + t][:, None, :]
            through[:active[t]] = now / now.max(axis=(1, 2), keepdims=True)
        place = np.empty(len(begin), np.int64)
        place[order] = np.arange(len(begin))  # by sequence and number
        by_number = np.argsort(number[place], kind="stable")
        cuts = np.searchsorted(number[place][by_number], np.arange(1, number.max() + 2))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            own, prior = place[by_number[lo:hi]], place[by_number[lo:hi] - 1]
            entering[own] = _scaled((entering[prior][:, None, :] @ through[prior])[:, 0] @ change)
        for lo, hi in zip(cuts[:-1][::-1], cuts[1:][::-1]):
            own, prior = place[by_number[lo:hi]], place[by_number[lo:hi] - 1]
            leaving[prior] = _scaled((through[own] @ leaving[own][:, :, None])[:, :, 0] @ change.T)
    forward, backward = np.empty_like(local), np.empty_like(local)
    for t in range(longest):
        at = begin[:active[t]] + t
        forward[at] = _scaled((entering if t == 0 else forward[at - 1] @ change) * local[at])
    backward[begin + length - 1] = leaving
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        backward[at - 1] = _scaled((local[at] * backward[at]) @ change.T)
    inner = np.ones(len(local), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    then = np.flatnonzero(inner)
    ahead = local[then] * backward[then]
    norm = (forward[then - 1] * (ahead @ change.T)).sum(axis=1, keepdims=True)
    return _scaled(forward * backward), (forward[then - 1] / norm).T @ ahead * change


def _training_sequences(n_words: np.ndarray, labels: np.ndarray, seed: int = 0):
    """Word order and labels of sequences joined from runs of words of different texts.

    Training texts are in one language each.  Their runs of 4 to 24 words are
    dealt anew, so a sequence of 32 words changes language now and then and the
    transition weights have something to learn from.
    """
    random = np.random.default_rng(seed)
    total = int(n_words.sum())
    bounds = np.concatenate([[0], np.cumsum(n_words)])
    cuts = np.unique(np.concatenate([bounds, np.cumsum(random.integers(4, 25, max(total // 4, 1)))]))
    cuts = cuts[cuts <= total]
    starts, sizes = cuts[:-1], np.diff(cuts)
    dealt = random.permutation(len(starts))
    starts, sizes = starts[dealt], sizes[dealt]
    order = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(total)
    bounds = np.append(np.arange(0, total, SEQUENCE), total)
    return order, np.repeat(labels, n_words)[order], bounds


def fit_chain(texts: pa.Array, labels: list[str], epochs: int = 8, rate: float = 0.3,
              l2: float = 1e-4) -> ChainModel:
    """Weights that maximise the likelihood of the word labels (AdaGrad over sequence batches)."""
    languages = sorted(set(labels))
    k = len(languages)
    weights, transitions = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k))
    if not languages:
        return ChainModel([], weights, transitions)
    own = np.searchsorted(languages, labels)
    seen, seen_changes = np.full((BUCKETS, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    parts = []
    for first, last, data, offsets in byte_chunks(texts):
        words = find_words(data, offsets)
        if len(words.start) == 0:
            continue
        order, truth, bounds = _training_sequences(np.diff(words.bounds), own[first:last], first)
        trigrams, (a, b) = trigram_buckets(data), _inner_trigrams(words)
        parts.append((data, Words(words.start[order], words.end[order], bounds), truth,
                      word_features(data, words)[order], trigrams, a[order], b[order]))
    for _ in range(epochs):
        for data, words, truth, features, trigrams, a, b in parts:
            marginal, changes = forward_backward(word_scores(data, words, weights), words.bounds, transitions)
            error = marginal.copy()
            error[np.arange(len(truth)), truth] -= 1
            # Each byte position carries the error of the word whose trigram starts there.
            marks = np.zeros((len(data) + 1, k))
            np.add.at(marks, a, error)
            np.subtract.at(marks, b, error)
            spread = np.cumsum(marks[:-1], axis=0)
            gradient = np.empty_like(weights)
            for c in range(k):
                gradient[:, c] = np.bincount(trigrams, spread[:, c], minlength=BUCKETS) + np.bincount(
                    features.ravel(), np.repeat(error[:, c], features.shape[1]), minlength=BUCKETS)
            gradient = gradient / len(truth) + l2 * weights
            seen += gradient ** 2
            weights -= rate * gradient / np.sqrt(seen)
            inside = np.ones(len(truth), bool)
            inside[words.bounds[:-1]] = False
            then = np.flatnonzero(inside)
            changes -= np.bincount(truth[then - 1] * k + truth[then], minlength=k * k).reshape(k, k)
            changes = changes / len(truth) + l2 * transitions
            seen_changes += changes ** 2
            transitions -= rate * changes / np.sqrt(seen_changes)
    return ChainModel(languages, weights, transitions)


def train(labelled: DataFrame, sample_rows: int = 1_000) -> ChainModel:
    """Model from at most ``sample_rows`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without text or language are passed over.  One task fits the model;
    the driver gets its weights, whose size is fixed.
    """
    rows = bounded_sample(labelled.where("text is not null and lang is not null")
                          .select("doc_id", "text", "lang"), sample_rows)

    def fit(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None:
            model = fit_chain(table.column("text").combine_chunks(), table.column("lang").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.languages), pa.array([w.tobytes() for w in model.weights.T]),
                 pa.array([t.tobytes() for t in model.transitions])], names=["lang", "weights", "changes"])

    fitted = (rows.select("text", "lang").coalesce(1)
              .mapInArrow(fit, "lang string, weights binary, changes binary").collect())
    fitted.sort(key=lambda r: r["lang"])
    if not fitted:
        return ChainModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    return ChainModel([r["lang"] for r in fitted],
                      np.stack([np.frombuffer(r["weights"], np.float32) for r in fitted], axis=1),
                      np.stack([np.frombuffer(r["changes"]) for r in fitted]))


def _label(model: ChainModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's most likely language (index) and the share of its words expected in it."""
    words = find_words(data, offsets)
    marginal, _ = forward_backward(word_scores(data, words, model.weights), words.bounds, model.transitions)
    sums = np.concatenate([np.zeros((1, marginal.shape[1])), np.cumsum(marginal, axis=0)])
    share = np.diff(sums[words.bounds], axis=0) / np.maximum(np.diff(words.bounds), 1)[:, None]
    return share.argmax(axis=1), share.max(axis=1)


def _label_texts(model: ChainModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language name and score of each text."""
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages or not lettered.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    labels = [_label(model, data, offsets) for _, _, data, offsets in byte_chunks(texts)]
    best, score = (np.concatenate(part) for part in zip(*labels))
    names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
    return names, np.where(lettered, np.clip(score, 0, 1), 0.0)


def identify_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs`` (``doc_id``, ``text``).

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts when the model knows no language.  Predictions depend on the text
    alone; repeated rows are each labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in batches:
            names, score = _label_texts(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: ChainModel, lowest_score: float = 0.35) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in one of the known languages.

    Texts without a letter go, and those of which no language reaches the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            names, score = _label_texts(shared.value, batch.column(text_at))
            known = np.array([n != UNDETERMINED for n in names], bool) & (score >= lowest_score)
            yield batch.filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)
