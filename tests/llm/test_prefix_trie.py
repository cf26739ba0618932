"""The prefix trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from shelfscope.llm import jobs, prefix_trie as P
from tests.conftest import data_root


def _nodes(rebuilt: dict) -> list[tuple]:
    """Every node of the trie over {conv_id: [(role, text), ...]}, figure by figure."""
    members, ends = {(): []}, {}
    for c, turns in sorted(rebuilt.items()):
        ends.setdefault(tuple(turns), []).append(c)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in below if m}
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                    hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()))
    return sorted(out, key=str)


def _branched(rows) -> dict:
    own = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(c, []).append((role or "", text or ""))
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    return out


def _run(spark, rows, tmp_path):
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").write.parquet(
        str(tmp_path / "conversations.parquet"))
    return sorted((tuple(r) for r in jobs.conversation_prefixes(spark, str(tmp_path)).collect()), key=str)


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_whole_tables(spark, name):
    folder = os.path.join(data_root(), name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select(
        "conv_id", "turn", "role", "text").collect()]
    got = jobs.conversation_prefixes(spark, folder).collect()
    assert sorted((tuple(r) for r in got), key=str) == _nodes(_branched(rows))


@pytest.mark.parametrize("part", [2, P.PART_TURNS])
def test_copies_extensions_and_missing_families(spark, tmp_path, monkeypatch, part):
    """Made-up conversations: copies, one that goes on where another ends, nulls, no family."""
    monkeypatch.setattr(P, "PART_TURNS", part)
    talk = [("user", "hi"), ("bot", "hello 😀"), ("user", "bye"), ("bot", None), (None, "…"), ("user", "x" * 3000)]
    rows = []
    for c, length in [(100, 6), (101, 6), (102, 6), (103, 3), (104, 4), (199, 1), (305, 1), (306, 4), (400, 2)]:
        rows += [(c, i if i else None, *talk[i], "clash") for i in range(length)]
    rows += [(500, i, "user", f"{i % 3}", None) for i in range(30)]
    rows += [(500 + k, i, "user", f"{i % 3}" if i < 20 else f"{k}", None) for k in (7, 8) for i in range(25)]
    rows += [(100, 2, "user", "bye", "clash"), (None, 1, "user", "lost", None)]
    expected = _nodes(_branched([r[:4] for r in rows if r[0] is not None]))
    assert _run(spark, rows, tmp_path) == expected


def test_no_conversations(spark, tmp_path):
    assert _run(spark, [], tmp_path) == []
