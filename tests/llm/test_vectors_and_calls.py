"""Vector search against brute force, and tool-call linking on made-up calls."""

from __future__ import annotations

import json

import numpy as np
import pytest

from shelfscope.llm.tool_calls import link_tool_calls, schema_errors
from shelfscope.llm.vector_search import Search, cover_tree, top_matches, whole_number_vectors


def _expected(vectors, asked, k=5):
    out = []
    for q in asked:
        ranked = sorted((-int(np.floor(256 * vectors[q]) @ np.floor(256 * v)), i) for i, v in vectors.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked[:k])]
    return out


def test_top_matches_equal_brute_force(spark):
    numbers = np.random.default_rng(1)
    vectors = {i: numbers.normal(size=8).round(1) for i in range(300)}
    vectors[7] = vectors[8] = vectors[9]  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [
        (900, None), (950, [None] * 8), (1000, [float("nan")] * 8), (None, [0.0] * 8)]
    data = whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_matches(data.where("vec_id % 50 = 0"), data).collect()
    assert sorted(tuple(r) for r in got) == _expected(vectors, range(0, 300, 50))
    assert top_matches(data.where("vec_id < 0"), data).count() == 0


def test_trees_drop_far_groups_without_losing_matches():
    numbers = np.random.default_rng(2)
    centres = 1000 * np.eye(6)
    data = np.floor(np.concatenate([c + numbers.normal(size=(800, 6)) for c in centres]))
    ids, asked = np.arange(len(data)), np.arange(0, len(data), 40)
    search, compared = Search(data[asked], asked, data, ids, 5), []
    plain = search._compare
    search._compare = lambda q, d: (compared.append(len(q) * len(d)), plain(q, d))
    search.visit(cover_tree(data[asked]), cover_tree(data))
    products = data[asked] @ data.T
    products[asked[:, None] == ids] = -np.inf
    assert (np.sort(products, axis=1)[:, ::-1][:, :5] == search.scores).all()
    assert sum(compared) < products.size / 2


def test_calls_are_ordered_checked_and_canonical(spark):
    """Made-up conversations with made-up tools."""
    calls = spark.createDataFrame([
        (1, 5, "c", "add", '{"y": {"$result": "b"}, "x": 1}'), (1, 3, "b", "add", '{"x": {"$result":"a"}, "y": 2}'),
        (1, 1, "a", "add", '{"y":2,"x":1}'), (1, 1, "a", "add", '{"y":2,"x":1}'), (2, 1, "a", "add", '{"x":"1"}'),
        (2, 2, "p", "add", '{"x":{"$result":"q"},"y":0}'), (2, 3, "q", "add", '{"x":{"$result":"p"},"y":0}'),
        (3, 1, "a", "none", "oops"), (None, 1, "a", "add", "{}"), (3, 2, "n", None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 4, "b", "é"), (9, 1, "z", "lost")],
                                    "conv_id long, turn long, call_id string, content string")
    schema = {"type": "object", "required": ["x", "y"],
              "properties": {"x": {"type": "integer"}, "y": {"type": "number"}}}
    tools = spark.createDataFrame([("add", json.dumps(schema))], "name string, schema string")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert len(got) == 8
    assert [got[1, c].step for c in "abc"] == [0, 1, 2] and got[2, "p"].step is None
    assert got[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3","step":0}'
    assert got[1, "b"].errors == [] and got[2, "a"].errors == ["$.y: missing", "$.x: not of type integer"]
    assert got[3, "a"].errors == ["$: unknown tool"] or got[3, "a"].errors == ["$: not JSON"]
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_calls_that_share_an_identifier_are_all_linked(spark):
    """Made-up calls: one repeated as it is, two others under its identifier, one result fewer."""
    calls = spark.createDataFrame([(1, 1, "a", "f", "1"), (1, 1, "a", "f", "1"), (1, 1, "a", "f", "2"), (1, 7, "a", "g", "1")],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 8, "a", "y"), (1, 2, "a", "x"), (1, 2, "a", "x")],
                                    "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("f", "true")], "name string, schema string")
    got = sorted((r.number, r.turn, json.loads(r.json)["arguments"], json.loads(r.json)["result"], r.errors)
                 for r in link_tool_calls(calls, results, tools).collect())
    assert got == [(1, 1, 1, "x", []), (2, 1, 2, "y", []), (3, 7, 1, None, ["$: unknown tool"])]


@pytest.mark.parametrize("value, schema, errors", [
    (1, {"type": "text"}, ["$: schema not understood"]), ({"a": 1}, {"properties": {"a": True, "b": False}}, []),
    ({"b": 1}, {"properties": {"b": False}}, ["$.b: not allowed"]), (3, {"minimum": 4}, ["$: breaks minimum"]),
    (0.3, {"multipleOf": 0.1, "maximum": 1}, []), ("ab", {"pattern": "^a.$", "maxLength": 1}, ["$: breaks maxLength"]),
    ("ab", {"pattern": "("}, ["$: schema not understood"]), (True, {"enum": [1]}, ["$: breaks enum"]), (1.0, {"const": 1}, []),
    (5, {"anyOf": [{"type": "string"}, {"minimum": 6}]}, ["$: breaks anyOf"]), (5, {"if": {}}, ["$: if not supported"]),
    ([{"next": [3]}], {"$ref": "#/$defs/n", "$defs": {"n": {"items": {"properties": {"next": {"$ref": "#/$defs/n"}}}}}}, []),
    ([1, "x"], {"items": {"$ref": "#/$defs/i"}, "$defs": {"i": {"type": "integer"}}}, ["$[1]: not of type integer"]),
    (1, {"$ref": "#"}, ["$: reference # not supported"]), (10 ** 400, {"type": "integer"}, []), (1, 7, ["$: schema not understood"]),
    ({"$result": "a"}, {"type": "integer"}, []), ({"z": 1}, {"additionalProperties": {"type": "string"}}, ["$.z: not of type string"])])
def test_schemas_give_errors_and_never_fail(value, schema, errors):
    assert schema_errors(value, schema) == errors
