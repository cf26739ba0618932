"""Hand-edited correction sheets applied to the links, line by line, in one parallel pass.

A line moves every link that is at its old URL at that moment to its new URL.  What later
lines see depends on earlier ones, yet no line has to wait for another: the links that a
line moves are all taken by the next line whose old URL is that new URL.  So the lines
form a forest, each below the line that takes over its links, and

* a line matches as many links as there are in its subtree, where a link stands at the
  first line that names its URL;
* a link ends up where the root above that line puts it.

Roots and subtree sums are found by pointer doubling: each round looks twice as far, so a
URL that hundreds of sheets repeat takes a handful of rounds.  Retired links get an
address of their own, ``BAJA_<link_id>``; the few that a later line names by it are
followed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import trim_space
from shelfscope.operators.ids import assign_ids
from shelfscope.operators.link_health import RETIRE_WORD, RETIRED_PREFIX
from shelfscope.session import checked_broadcast, cut_lineage

# Events are searched for their successor in stretches of this many.
STRETCH = 100_000
MAX_BROADCAST_ROWS = 200_000


def ordered_lines(sheets: DataFrame) -> DataFrame:
    """Sheet lines with trimmed cells, their place ``t`` among all lines and what they ask for.

    ``valid`` is false for lines with an empty or null cell.
    """
    cells = sheets.select("snapshot_ts", "line", trim_space("old_url").alias("old"), trim_space("new_url").alias("new"))
    valid = F.coalesce((F.col("old") != "") & (F.col("new") != ""), F.lit(False))
    return (assign_ids(cells, ["snapshot_ts", "line"], 0, "t").withColumn("valid", valid)
            .withColumn("retire", F.col("valid") & (F.upper("new") == RETIRE_WORD)))


def _successors(lines: DataFrame) -> DataFrame:
    """(t, next) for each line whose links a later line takes over.

    All departures and arrivals are put in one order by URL and time; what follows an
    arrival next among the departures is its successor if it has the same URL.  The order
    is cut into stretches of equal length, so a URL that most lines name is no burden.
    """
    taking = lines.select(F.col("old").alias("url"), "t", F.lit(0).alias("arrival"))
    leaving = lines.where("NOT retire").select(F.col("new").alias("url"), "t", F.lit(1).alias("arrival"))
    events = assign_ids(taking.unionByName(leaving), ["url", "t", "arrival"], 0, "place")
    taker = F.when(F.col("arrival") == 0, F.struct("url", "t"))
    events = events.withColumn("stretch", F.floor(F.col("place") / STRETCH)).withColumn("taker", taker)
    # Read backwards: a frame that grows from row to row takes one pass, one that shrinks is
    # gone through again for every row.
    after = Window.partitionBy("stretch").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = events.groupBy("stretch").agg(F.min_by("taker", F.when(F.col("taker").isNotNull(), F.col("place"))).alias("f"))
    firsts = firsts.select("stretch", F.last("f", ignorenulls=True).over(later).alias("beyond"))
    found = (events.withColumn("found", F.last("taker", ignorenulls=True).over(after))
             .join(checked_broadcast(firsts, MAX_BROADCAST_ROWS), "stretch", "left")
             .withColumn("found", F.coalesce("found", "beyond")))
    return found.where("arrival = 1 AND found.url = url").select("t", F.col("found.t").alias("next"))


def _climb(successors: DataFrame, weights: DataFrame) -> DataFrame:
    """Per line ``t``: ``root`` above it and ``total``, the weight of its subtree.

    ``weights`` has every line as (t, weight).
    """
    state = cut_lineage(weights.join(successors, "t", "left").select(
        "t", F.coalesce("next", "t").alias("root"), F.col("next").alias("up"), F.col("weight").alias("total")))
    while state.where("up IS NOT NULL").limit(1).count():
        # ``total`` covers the lines fewer than 2^k steps below, ``up`` is the line 2^k steps above.
        gained = state.where("up IS NOT NULL").groupBy(F.col("up").alias("t")).agg(F.sum("total").alias("gain"))
        above = state.select(F.col("t").alias("up"), F.col("up").alias("further"), F.col("root").alias("top"))
        state = cut_lineage(state.join(gained, "t", "left").join(above, "up", "left").select(
            "t", F.coalesce("top", "root").alias("root"), F.col("further").alias("up"),
            (F.col("total") + F.coalesce("gain", F.lit(0))).alias("total")))
    return state.select("t", "root", "total")


def apply_sheets(links: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next links, report) after all lines of ``sheets`` in the order of time and line.

    ``sheets`` has ``snapshot_ts``, ``line``, ``old_url`` and ``new_url``.  A line matches the
    links whose URL equals its old URL exactly.  The new URL ``NO`` (any case) retires them:
    they become inactive and get the URL ``BAJA_<link_id>``; any other becomes their URL and
    they are active.  Touched links get the time of the last sheet that named them.

    The report has ``snapshot_ts``, ``line``, ``outcome`` (``skipped`` for a line with an
    empty cell, ``unmatched``, ``retired`` or ``replaced``) and ``links_matched``.
    """
    all_lines = cut_lineage(ordered_lines(sheets))
    lines = all_lines.where("valid")
    successors = cut_lineage(_successors(lines))
    first = cut_lineage(lines.groupBy(F.col("old").alias("url")).agg(F.min("t").alias("t")))

    # Each link at the first line that names its URL, or nowhere.
    entered = links.select("link_id", "url").join(first, "url").select("link_id", "t")
    none = lines.select("t", F.lit(0).cast("long").alias("weight"))
    counted = entered.groupBy("t").agg(F.count("*").alias("weight"))
    found = _climb(successors, none.unionByName(counted).groupBy("t").agg(F.sum("weight").alias("weight")))
    roots = found.join(lines.select(F.col("t").alias("root"), "retire", "new", "snapshot_ts"), "root")

    # Retired links that a later line names by their new address.
    named = (lines.where(F.col("old").startswith(RETIRED_PREFIX))
             .select("t", F.expr(f"substr(old, {len(RETIRED_PREFIX) + 1})").try_cast("long").alias("link_id"), "old")
             .where(F.concat(F.lit(RETIRED_PREFIX), F.col("link_id").cast("string")) == F.col("old")).drop("old"))
    named = cut_lineage(named)
    moving = cut_lineage(entered.join(named.select("link_id").distinct(), "link_id", "left_semi"))
    back = []
    while moving.limit(1).count():
        left = moving.join(roots.where("retire").select("t", "root"), "t").select("link_id", "root")
        moving = cut_lineage(left.join(named, "link_id").where("t > root").groupBy("link_id").agg(F.min("t").alias("t")))
        back.append(moving)
    again = back[0] if back else moving
    for step in back[1:]:
        again = again.unionByName(step)
    matched = found.select("t", "total")
    if again.limit(1).count():
        more = again.groupBy("t").agg(F.count("*").alias("weight"))
        extra = _climb(successors, none.unionByName(more).groupBy("t").agg(F.sum("weight").alias("weight")))
        matched = matched.unionByName(extra.select("t", "total")).groupBy("t").agg(F.sum("total").alias("total"))

    last = entered.unionByName(again).groupBy("link_id").agg(F.max("t").alias("t"))
    ends = last.join(roots, "t").select("link_id", "retire", "new", F.col("snapshot_ts").alias("sheet_ts"))
    touched = F.col("retire").isNotNull()
    retired_url = F.concat(F.lit(RETIRED_PREFIX), F.col("link_id").cast("string"))
    moved = links.join(ends, "link_id", "left").withColumns({
        "url": F.when(F.col("retire"), retired_url).otherwise(F.coalesce("new", "url")),
        "active": F.when(touched, ~F.col("retire")).otherwise(F.col("active")),
        "synced_at": F.coalesce("sheet_ts", "synced_at")}).select(*links.columns)

    count = F.coalesce("total", F.lit(0))
    outcome = (F.when(~F.col("valid"), F.lit("skipped")).when(count == 0, F.lit("unmatched"))
               .when(F.col("retire"), F.lit("retired")).otherwise(F.lit("replaced")))
    report = all_lines.join(matched, "t", "left").select("snapshot_ts", "line", outcome.alias("outcome"),
                                                        count.alias("links_matched"))
    return moved, report
