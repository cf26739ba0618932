"""Corpus operators on small hand-made rows, against brute force or the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from shelfscope.llm import language_id, toxicity
from shelfscope.llm.decontamination import benchmark_leaks, without_leaks
from shelfscope.llm.near_duplicates import keep_one_of_each, near_duplicates
from shelfscope.llm.page_text import extract_main_text, main_text
from shelfscope.llm.piece_encoding import PieceTable, encode_documents, encode_units
from shelfscope.llm import repeated_spans
from shelfscope.llm.repeated_spans import longest_repeats, removal_digests, without_repeats
from shelfscope.llm.token_counts import PieceCounter, fitting_characters, prefix_token_counts, total_tokens

# Made-up sentences from a made-up vocabulary.
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sta", "vir", "o", "'s", "é")]


def sentence(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(size))


LONG = sentence(1, 200)
# doc_id, text and a column whose name an operator might use itself
ROWS = [(1, LONG, 0), (2, LONG, 0), (3, LONG.replace(" ", "\n").upper() + " end", 0), (4, sentence(2, 150), 0),
        (4, sentence(2, 150), 0), (5, None, 0), (6, "", 0), (7, " \t ", 0), (8, "one two", 0), (9, "One  two", 0),
        (None, sentence(3, 90), 0), (10, sentence(4, 150) + " " + LONG, 0), (11, "12 34 !!", 0),
        (12, sentence(5, 30_000), 0)]
SCHEMA = "doc_id long, text string, kept int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs):
    sets = [_shingles(text) for _, text, _ in ROWS]
    root = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = {r: min((ROWS[i][0] for i in range(len(ROWS)) if root[i] == r and ROWS[i][0]), default=None) for r in root}
    expected = sorted(str((ROWS[i][0], len(sets[i]), ids[root[i]])) for i in range(len(ROWS)))
    got = near_duplicates(docs).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    stay = {ROWS[i][0] for i in range(len(ROWS)) if ROWS[i][0] == ids[root[i]]} | {5, 6, 7}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, stay))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_share_four_fifths_are_dropped(spark):
    """One changed word in 60 leaves 51 of 61 shingles; two leave 46 of 66."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join("other" if i in changed else w for i, w in enumerate(words)) for changed in ((), (30,), (20, 40))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_whole_texts_are_shuffled_once_to_keep_one_of_each(spark):
    """Made-up rows, one of them repeated: those joined by id and text are not dealt out again."""
    rows = [(1, sentence(21, 40)), (1, sentence(21, 40)), (None, sentence(22, 40)), (None, sentence(22, 40))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("SortMergeJoin")]
        assert sorted(map(str, kept.collect())) == sorted({str(r) for r in kept.collect()})
        assert kept.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_large_group_of_near_copies_is_linked_exactly(spark):
    """Hundreds of copies with one or several words changed, compared in blocks."""
    base, rows = sentence(9, 150).split(), []
    for i in range(900):
        pick, copy = random.Random(i), list(base)
        for _ in range(i % 5):
            copy[pick.randrange(150)] = f"w{i}x{pick.randrange(999)}"
        rows.append((i, " ".join(copy)))
    sets = [_shingles(t) for _, t in rows]
    parent = list(range(900))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(900):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in range(900)}


def test_longest_repeats_equal_brute_force():
    segments = [b"abracadabra", b"cadabrac", b"zz", b"abracad"]
    best, bounds = longest_repeats(segments)
    places = [(i, p) for i, s in enumerate(segments) for p in range(len(s))]
    for i, p in places:
        common = max(len(os.path.commonprefix([segments[i][p:], segments[j][q:]]))
                     for j, q in places if (i, p) != (j, q))
        assert best[bounds[i] + p] == common


def _removals(rows: list[tuple]) -> list[str]:
    """What must be left of (doc_id, text, ...) by counting every string of 400 bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    expected = []
    for (doc_id, *_), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append(str((doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())))
    return sorted(expected)


def test_removed_bytes_equal_brute_force(docs):
    assert sorted(str(tuple(r)) for r in removal_digests(docs).collect()) == _removals(ROWS)
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cut[1] == cut[2] == "" and cut[5] is None and cut[12] == ROWS[-1][1]
    assert removal_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded, copies", [(3, 60), (repeated_spans.CROWDED, 1_200)])
def test_a_passage_that_very_many_texts_quote(spark, monkeypatch, crowded, copies):
    """Made-up texts that quote all or a part of one passage, some with equal surroundings."""
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    passage, pick = sentence(31, 110), random.Random(8)
    rows = []
    for i in range(copies):
        part = passage[pick.randrange(0, 250):][:pick.choice([380, 401, 450, 900])] if i % 3 else passage
        rows.append((i, f"{sentence(i % (copies // 2), 12)} {part} {sentence(pick.randrange(copies), 12)}"))
    got = removal_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(tuple(r)) for r in got.collect()) == _removals(rows)


def test_short_repeated_passages_of_many_words_are_cut(spark):
    """Passages of 51 words go though they are shorter than 400 bytes; those of 50 words stay."""
    passage, shorter = sentence(21, 51), sentence(22, 50)
    assert len(passage.encode()) < 400
    rows = [(i, f"{sentence(100 + i, 30)} a{i}\n{passage} b{i} {shorter} c{i}") for i in range(3)]
    rows += [(3, passage), (4, "x" + passage), (5, "short"), (6, None)]
    rows += [(i, f"d{i} {passage} e{i} " + sentence(i, 90)) for i in range(7, 1_100)]  # one very common passage
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, frame, "").collect()}
    assert cut == {i: t if i == 4 or t is None else t.replace(passage, "") for i, t in rows}


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = sentence(4, 150).split()[:60]
    moved = " ".join(item[30:]) + " then " + " ".join(item[:30])
    benchmark = spark.createDataFrame([(1, moved), (2, sentence(77, 40)), (3, None), (4, "one two")],
                                      "item_id long, text string")
    found = benchmark_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_tiles, r.coverage > 0.95) for r in found] == [(10, 1, 2, True)]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 1
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = ('<html><head><title>T</title></head><body class="has-sidebar"><ul class="menu"><li>Home</li></ul>'
            '<div id="cookie-notice">We use cookies on this page, as all pages do.</div>'
            '<div class="article-header"><h1>A &amp; B</h1></div><div><p>First <b>bold</b>\n text of the article.</p>'
            '<p>Second.<form>Name <input></form></div><section id="comments"><p>I disagree with all of it!</p>'
            '</section><footer>&copy; us</footer></body></html>')
    assert main_text(page) == "A & B First bold text of the article. Second."
    rows = extract_main_text(spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, "u", "<p>x &#233;")],
                                                   "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, "", 0), (2, "", 0), (3, "x é", 3)]


def test_no_part_of_an_article_is_lost_to_its_length():
    """Titles, leads and the text around a long list stay, however long the rest is."""
    body = f"<p>{sentence(1, 300)}</p><p>{sentence(2, 300)}</p>"
    text = f"{sentence(1, 300)} {sentence(2, 300)}"
    menu, foot = '<ul class="menu"><li><a href="/">Home</a></li></ul>', "<footer>&copy; us</footer>"
    assert main_text(f"<body>{menu}<article><h1>Title</h1><p>Lead.</p><div>{body}</div><p>End.</p></article>{foot}"
                     ) == f"Title Lead. {text} End."
    assert main_text(f'<body>{menu}<div class="article-header"><h1>Title</h1></div><div class="share">Share</div>'
                     f"<div>{body}</div>{foot}") == f"Title {text}"
    items = [sentence(i, 60) for i in range(20)]
    assert main_text(f'<body>{menu}<div class="post"><p>Lead.</p><ul>{"".join(f"<li>{i}</li>" for i in items)}</ul>'
                     f'<div class="ad">Buy!</div><p>End.</p></div>{foot}') == " ".join(["Lead.", *items, "End."])


def test_names_do_not_hide_what_encloses_the_article():
    """A form, a sidebar layout or a widget around the whole page is read; what stands beside the article is not."""
    inner = ('<div class="menu"><a href="/">Home and many other links of the shop</a></div><h1>Title</h1>'
             f'<p>{sentence(1, 40)}</p><input><select><option>Red</select><div id="comments"><p>{sentence(2, 90)}</p></div>')
    text = f"Title {sentence(1, 40)}"
    for start, end in (('<form id="aspnetForm">', "</form>"), ('<div class="content-with-sidebar">', "</div>"),
                       ('<div class="widget"><form>', "</form></div>"), ("<div>", "</div>")):
        assert main_text(f"<html><body>{start}{inner}{end}<footer>&copy; us</footer></body></html>") == text
    assert main_text(f'<body><div class="widget"><p>{sentence(1, 40)}</p></div>') == sentence(1, 40)


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False))
    counted = prefix_token_counts(docs, path)
    got = counted.select("doc_id", total_tokens(), fitting_characters(20)).collect()
    assert sorted(str((r[0], r[1])) for r in got) == sorted(str((i, size(t))) for i, t, _ in ROWS)
    cut = {r[0]: r[2] for r in got}[1]
    assert size(LONG[:cut]) <= 20 < size(LONG[:LONG.index(" ", cut + 1)])
    counter = PieceCounter(path)
    assert counter.prefix_counts("internationally") == [size("internationally"[:k]) for k in range(1, 16)]
    for text in ("it's <|endoftext|>x", "ÀÉ ﬁ 日本語　😀", "aaaaaaaaa"):
        assert sum(counter[w] for w in text.split(" ")) == size(text)


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = encode_documents(docs, PieceTable.from_model(path)).collect()
    assert sorted(str((r.doc_id, r.ids)) for r in got) == sorted(
        str((i, library.encode(t or ""))) for i, t, _ in ROWS)
    assert all(r.round_trip for r in got)


def test_long_units_equal_the_library(spark):
    """Made-up texts with more than 62 characters between two blanks, and around that limit."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pick = random.Random(5)
    letters = "".join(pick.choice("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/") for _ in range(5_000))
    texts = ["see https://example.org/" + "international/articles?page=12&" * 9 + " there", letters, "日本語の文章です。" * 40,
             "a" + " " * 150 + "b" + " " * 70, "=" * 300, sentence(6, 80).replace(" ", "\n"), "😀𝒳" * 50]
    texts += [letters[:n] + " end" for n in range(59, 66)]
    rows = list(enumerate(texts))
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), PieceTable.from_model(path))
    assert {r.doc_id: (r.ids, r.round_trip) for r in got.collect()} == {i: (library.encode(t), True) for i, t in rows}


def test_unigram_units_take_the_cheapest_path(spark):
    pieces = spark.createDataFrame([("▁", 0, 5.0), ("a", 1, 3.0), ("b", 2, 3.0), ("▁a", 3, 4.0), ("ab", 4, 1.0),
                                    ("▁ab", 5, 9.0)], "piece string, id int, cost double")
    units = spark.createDataFrame([(" ab",), (" abb",), (" ac",)], "unit string")
    got = {r.unit: r.ids for r in encode_units(units, pieces, 3, unigram=True).collect()}
    assert got == {" ab": [0, 4], " abb": [0, 4, 2], " ac": [3, -ord("c") - 1]}
    table = PieceTable(["▁", "a", "b", "▁a", "ab", "▁ab"], [-5.0, -3.0, -3.0, -4.0, -1.0, -9.0], list(range(100, 356)), set())
    assert table.encode_unit(" " + "abb" * 50 + "c", unigram=True).tolist() == [0, *[4, 2] * 50, 100 + ord("c")]


def test_toxic_words_are_learned(spark):
    """Made-up labels: a text is toxic if it holds one invented word."""
    rows = [(i, sentence(i, 40) + (" blargh, " if i % 4 == 0 else " ") + sentence(-i, 9), int(i % 4 == 0))
            for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(labelled.where("doc_id < 400"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, model).collect()}
    held = range(400, 600)
    assert np.mean([(score[i] >= 0.3) == (i % 4 == 0) for i in held]) > 0.95
    empty = toxicity.train(labelled.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(spark.createDataFrame(ROWS, SCHEMA), empty).collect())


def test_languages_are_labelled_word_by_word(spark):
    """Two invented languages with endings of their own."""
    make = lambda i, ends: " ".join(f"{w}{ends[(i + k) % 3]}" for k, w in enumerate(sentence(i, 30).split()))
    rows = [(i, make(i, ("ung", "heit", "ß") if i % 2 else ("tion", "eaux", "ç")), "xx" if i % 2 else "yy")
            for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(labelled.where("doc_id < 150"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(labelled, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows if i >= 150)
    odd = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, model).collect()}
    assert [got[i] for i in (5, 6, 7, 11)] == ["und"] * 4
    kept = language_id.keep_identified(odd, model)
    assert kept.columns == odd.columns and kept.count() == len(ROWS) - 4


def test_forward_backward_over_segments_is_exact():
    random_numbers = np.random.default_rng(0)
    scores, transitions = random_numbers.normal(size=(400, 3)), random_numbers.normal(size=(3, 3))
    marginal, changes = language_id.forward_backward(scores, np.array([0, 0, 390, 400]), transitions)
    forward = [np.exp(scores[0])]
    for s in scores[1:390]:
        step = (forward[-1] @ np.exp(transitions)) * np.exp(s)
        forward.append(step / step.sum())
    assert np.allclose(marginal[389], forward[-1]) and np.isclose(changes.sum(), 398)


def test_unnamed_menus_and_opinions_stay_out():
    """Made-up pages whose menus and reader comments have no telling name."""
    article = f"<h1>Title</h1><p>{sentence(1, 40)}</p><p>See <a href='x'>this</a>.</p><p>{sentence(2, 30)}</p>"
    text = f"Title {sentence(1, 40)} See this. {sentence(2, 30)}"
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a><li><a href=c>Shop</a></ul>"
    assert main_text(f"<body>{menu}<div>{article}</div>{menu}</body>") == text
    assert main_text(f"<body>{menu}{article}<div><a href=a>Terms</a> | <a href=b>Privacy</a></div></body>") == text
    opinions = "".join(f"<div><b>Reader</b><p>{sentence(i, 20)}</p></div>" for i in range(5))
    assert main_text(f"<body><article>{article}</article><div class='user-opinions'>{opinions}</div></body>") == text


def test_unclosed_elements_take_little_time():
    started = time.monotonic()
    assert main_text("<div><p>x" * 50_000).count("x") == 50_000
    assert main_text("<form><b>x" * 20_000)
    assert time.monotonic() - started < 15
