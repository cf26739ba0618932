"""The prefix trie of conversations: which conversations start alike, and how far.

A node is a distinct sequence of first turns.  The trie is found by truncation peeling,
from the greatest depth up: conversations that end at a depth join the nodes left over
from below, all with equal turns become one node, and each node gives its last turn up
and takes part in the next depth.  Members, children, leaves and savings are summed in
the same step, which combines partially, so a start that very many conversations share
is never gathered in one place.

Turns are known by content hashes (128 bits) and sequences by the running exclusive-or
of hashes of position and content, so texts are read once and never shuffled again.
Two steps keep the number of depths to peel low: conversations that are equal as a whole
count as one with a number of copies, and what follows a conversation's last turn shared
with another one is a plain chain, whose figures follow from sums along it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.ids import assign_ids
from shelfscope.session import cut_lineage

# A conversation's running hashes are made in parts of this many turns.
PART_TURNS = 1 << 14
FIGURES = ["n", "first", "children", "leaves", "saved"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``content`` and ``chars`` of every turn.

    Turns are ordered by ``turn``, null first; ties by role, then text.  Null roles and
    texts are empty, repeated rows are turns of their own, rows without a conv_id are
    left out.  A conversation with very many turns is spread over several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.where(F.col("conv_id").isNotNull())
             .select("conv_id", "turn", role.alias("role"), text.alias("text"),
                     F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
                     .alias("content"), F.length(text).cast("long").alias("chars"),
                     F.monotonically_increasing_id().alias("row")))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    numbered = assign_ids(turns, order, 0, "place", keep=["conv_id", "content", "chars"])
    starts = numbered.groupBy("conv_id").agg((F.min("place") - 1).alias("before"))
    return (numbered.join(starts, "conv_id")
            .select("conv_id", (F.col("place") - F.col("before")).alias("position"), "content", "chars"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the key of the sequence that it ends (a, b) and that before it.

    ``sum_chars`` counts the characters up to and with the turn.
    """
    marked = (turns.withColumn("part", F.floor(F.col("position") / PART_TURNS))
              .withColumn("ma", F.xxhash64("position", "content"))
              .withColumn("mb", F.xxhash64("content", "position")))
    upto = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"a": F.bit_xor("ma"), "b": F.bit_xor("mb"), "c": F.sum("chars")}
    parts = marked.groupBy("conv_id", "part").agg(*[v.alias(k) for k, v in sums.items()])
    carried = parts.select("conv_id", "part", F.bit_xor("a").over(earlier).alias("ca"),
                           F.bit_xor("b").over(earlier).alias("cb"), F.sum("c").over(earlier).alias("cc")
                           ).where("part > 0 AND cc IS NOT NULL")
    for name, value in sums.items():
        marked = marked.withColumn(name, value.over(upto))
    zero = F.lit(0).cast("long")
    joined = marked.join(carried, ["conv_id", "part"], "left")
    a = F.col("a").bitwiseXOR(F.coalesce("ca", zero))
    b = F.col("b").bitwiseXOR(F.coalesce("cb", zero))
    return joined.select("conv_id", "position", "chars", a.alias("a"), b.alias("b"),
                         a.bitwiseXOR(F.col("ma")).alias("pa"), b.bitwiseXOR(F.col("mb")).alias("pb"),
                         (F.col("c") + F.coalesce("cc", zero)).alias("sum_chars"))


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal turns as one node; its own turn's characters are saved by all but one member."""
    nodes = rows.groupBy(*keys).agg(
        F.max("pa").alias("pa"), F.max("pb").alias("pb"), F.max("chars").alias("chars"),
        F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("children").alias("children"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return nodes.withColumns({"leaves": F.greatest("leaves", F.lit(1)),
                              "saved": F.col("saved") + (F.col("n") - 1) * F.col("chars")})


def _as_child(nodes: DataFrame) -> DataFrame:
    """Nodes without their last turn: what each adds to the node above."""
    missing = F.lit(None).cast("long")
    return nodes.select(F.col("pa").alias("a"), F.col("pb").alias("b"), missing.alias("pa"), missing.alias("pb"),
                        missing.alias("chars"), "n", "first", F.lit(1).cast("long").alias("children"),
                        "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over ``turns``, which look like :func:`numbered_turns`.

    ``conversations`` has one row per ``conv_id``; those without turns end at the root.
    ``nodes``: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_chars`` (sums over the node's subtree, with
    itself) and the key ``a``, ``b`` of the sequence, unique within a depth.
    ``ends``: ``conv_id`` with ``depth``, ``a`` and ``b`` of the node it ends at.
    Without conversations both are empty.
    """
    zero = F.lit(0).cast("long")
    rows = cut_lineage(_prefixes(turns))
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(F.col("position").alias("depth"), "a", "b", "sum_chars"),
                                                "position").alias("end"))
    ends = cut_lineage(conversations.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"end.{c}", zero).alias(c) for c in ("depth", "a", "b", "sum_chars")]))
    # Equal conversations as one, named by the smallest.
    distinct = (ends.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                                                    F.max("sum_chars").alias("total_chars")))
    own = rows.join(distinct.select("conv_id", F.col("depth").alias("length"), "n", "total_chars"), "conv_id")
    # The first turn with which a sequence stands alone starts a chain.
    alone = (own.groupBy("position", "a", "b").agg(F.count("*").alias("k"), F.min("conv_id").alias("conv_id"))
             .where("k = 1").groupBy("conv_id").agg((F.min("position") - 1).alias("fork")))
    own = cut_lineage(own.join(alone, "conv_id", "left").withColumn("fork", F.coalesce("fork", "length")))

    rest = F.col("total_chars") - F.col("sum_chars") + F.col("chars")
    chains = own.where("position > fork").select(
        "position", "a", "b", "pa", "pb", "n", F.col("conv_id").alias("first"),
        (F.col("position") < F.col("length")).cast("long").alias("children"), F.lit(1).cast("long").alias("leaves"),
        ((F.col("n") - 1) * rest).alias("saved"), (F.col("position") == F.col("fork") + 1).alias("joins"))

    def at_fork(value: Column) -> Column:
        return F.when(F.col("position") == F.col("fork"), value)

    goes_on = (F.col("fork") < F.col("length")).cast("long")
    shared = cut_lineage(own.where("position <= fork").select(
        "position", "a", "b", "pa", "pb", "chars", F.coalesce(at_fork(F.col("n")), zero).alias("n"),
        at_fork(F.col("conv_id")).alias("first"), F.coalesce(at_fork(goes_on), zero).alias("children"),
        F.coalesce(at_fork(goes_on), zero).alias("leaves"),
        F.coalesce(at_fork((F.col("n") - 1) * (F.col("total_chars") - F.col("sum_chars"))), zero).alias("saved")))
    levels, below = [], None
    for depth in range(shared.agg(F.max("position")).first()[0] or 0, 0, -1):
        here = shared.where(F.col("position") == depth).drop("position")
        below = cut_lineage(_merged(here if below is None else here.unionByName(_as_child(below)), "a", "b"))
        levels.append(below.withColumn("position", F.lit(depth).cast("long")))

    missing = F.lit(None).cast("long")
    top = distinct.where("depth = 0").select(
        "a", "b", missing.alias("pa"), missing.alias("pb"), zero.alias("chars"), "n", F.col("conv_id").alias("first"),
        zero.alias("children"), zero.alias("leaves"), zero.alias("saved"))
    top = top.unionByName(_as_child(chains.where("position = 1")))
    if below is not None:
        top = top.unionByName(_as_child(below))
    root = cut_lineage(_merged(top.withColumn("chars", zero), "a", "b").withColumn("position", zero))
    smallest = root.select("first").first()

    nodes = chains.select("position", "a", "b", "pa", "pb", *FIGURES, "joins")
    for level in levels:
        nodes = nodes.unionByName(level.select("position", "a", "b", "pa", "pb", *FIGURES, F.lit(True).alias("joins")))
    inner = nodes.where("position > 1 AND joins")
    if levels:
        above = levels[0].select("position", "a", "b", "first")
        for level in levels[1:]:
            above = above.unionByName(level.select("position", "a", "b", "first"))
        above = above.select((F.col("position") + 1).alias("position"), F.col("a").alias("pa"),
                             F.col("b").alias("pb"), F.col("first").alias("parent"))
        inner = inner.join(above, ["position", "pa", "pb"])
    else:
        inner = inner.withColumn("parent", missing)
    named = (inner.unionByName(nodes.where("position > 1 AND NOT joins").withColumn("parent", F.col("first")))
             .unionByName(nodes.where("position = 1").withColumn(
                 "parent", F.lit(smallest[0] if smallest else None).cast("long")))
             .unionByName(root.withColumns({"parent": missing, "joins": F.lit(False)})
                          .select("position", "a", "b", "pa", "pb", *FIGURES, "joins", "parent")))
    return named.select(
        F.col("first").alias("conv_id"), F.col("position").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_chars"), "a", "b"), ends.drop("sum_chars")
