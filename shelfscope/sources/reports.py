"""Line-oriented CSV reports (failure reports, correction sheets) with a reject output.

Reports are small CSV files with a header, one record per line, written by
hand or by other tools, so some lines are malformed: a wrong number of
fields or an unclosed quote.  :func:`read_reports` reads any number of them
in one splittable scan and

* numbers every line within its file (line 1 is the header), from each
  file block's first row id and the line counts of the blocks before it;
* binds values by the file's own header, so column order may differ;
* accepts a line when its field count equals the header's and its quotes
  are balanced, and sets every other line aside with its file, line number,
  text and reason, as it does with all lines of a file that lacks a
  required column.

Blank lines are not records and appear in neither output.  An empty cell
is null; a quoted empty cell (``""``) is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.session import checked_broadcast, cut_lineage

FAILURE_REPORT_COLUMNS = ["url", "store", "name", "error_type", "list_price"]
# Per-block and per-file rows are broadcast up to this many, else shuffled.
MAX_BROADCAST_ROWS = 200_000
_NO_NULL_TEXT = "\u0000"
# A quoted field: quotes, then anything but a lone quote, then a closing quote.
# Possessive repeats never go back, so a long cell needs no deep recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _cells(text: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, {"quote": '"', "escape": '"',
                                        "nullValue": _NO_NULL_TEXT,
                                        "ignoreLeadingWhiteSpace": "false",
                                        "ignoreTrailingWhiteSpace": "false"})
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def _field_count(text: Column) -> Column:
    return F.size(F.split(F.regexp_replace(text, _QUOTED, "q"), ",", -1))


def _unbalanced(text: Column) -> Column:
    return F.regexp_replace(text, _QUOTED, "q").contains('"')


def numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the files under ``path`` with its file and 1-based line number."""
    paths = [path] if isinstance(path, str) else list(path)
    # Reports are many small files, slow to open, so they are read once.
    lines = cut_lineage(
        spark.read.option("recursiveFileLookup", "true").text(paths)
        .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_rid")))
    blocks = lines.groupBy("file", "_block").agg(F.min("_rid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = lines.join(checked_broadcast(blocks, MAX_BROADCAST_ROWS), ["file", "_block"])
    return joined.select("file", (F.col("_before") + F.col("_rid") - F.col("_first") + 1)
                         .alias("line"), "text")


def read_reports(spark: SparkSession, path: str | list[str], columns: list[str] | None = None,
                 required: tuple[str, ...] = ("url",)) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of the CSV reports under ``path``.

    ``accepted`` has ``file``, ``line`` and ``columns`` as text;
    ``rejected`` has ``file``, ``line``, ``text`` and ``reason``.
    """
    columns = columns or FAILURE_REPORT_COLUMNS
    lines = numbered_lines(spark, path).filter(F.trim(F.col("text")) != "")
    headers = lines.filter(F.col("line") == 1)
    widest = headers.agg(F.max(_field_count(F.col("text")))).first()[0] or 1
    headers = (headers
               .select("file", _cells(F.col("text"), widest).alias("_cells"),
                       _field_count(F.col("text")).alias("_width")))
    # A byte-order mark written by some editors is not part of the first name.
    headers = headers.select("file", "_width", F.transform(
        F.slice("_cells", 1, F.col("_width")),
        lambda h: F.regexp_replace(h, "^\ufeff", "")).alias("_header"))
    rows = (lines.filter(F.col("line") > 1)
            .join(checked_broadcast(headers, MAX_BROADCAST_ROWS), "file", "left"))
    missing = None
    for name in required:
        lacks = ~F.coalesce(F.array_contains("_header", F.lit(name)), F.lit(False))
        missing = lacks if missing is None else missing | lacks
    reason = (F.when(missing, F.lit("missing required column"))
              .when(_unbalanced(F.col("text")), F.lit("unclosed quote"))
              .when(_field_count(F.col("text")) != F.col("_width"), F.lit("wrong field count")))
    checked = rows.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select("file", "line", "text",
                                                                  "reason")
    good = checked.filter(F.col("reason").isNull()).withColumn(
        "_cells", _cells(F.col("text"), widest))
    bound = []
    for c in columns:
        pos = F.array_position(F.col("_header"), F.lit(c))
        bound.append(F.when(pos > 0, F.try_element_at(F.col("_cells"), pos.cast("int")))
                     .alias(c))
    accepted = good.select("file", "line", *bound)
    return accepted, rejected
