"""Assembling CSV records from numbered text lines.

A record ends at a line end that is outside any quoted field, so whether a
line starts a new record depends on every earlier line of its file.  That is
a prefix scan, done here in parallel:

1. Each line is a function from its start state (outside or inside a quoted
   field) to its end state.  Only four such functions exist: keep, flip, or
   a constant ("always ends outside"/"always ends inside"), and composing
   them is associative.
2. Lines are cut into blocks of ``block_lines`` consecutive lines of one
   file.  A window over each block (bounded size) composes the functions of
   the lines before each line, giving each line's start state for either
   possible start state of its block.  An aggregate over the same
   partitioning (no shuffle) sums up each block: its composed function and
   its last record start under either block start.
3. A window over the block summaries of each file (one row per block, so
   even a very large file is a short sequence) resolves each block's start
   state and the last record start before it; this small table is joined
   back to the lines on (file, block).
4. Each line now knows whether it starts a record and the first line of
   its record; lines are grouped by (file, first line) and joined.

A quote that nothing closes before its file ends would make one record of all
that follows.  Such a record ends with the line that holds the quote; every
later line is a record of its own.

No file is ever handled whole by one task, so one file holding a third of
all lines does not become one straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.functions.csvfields import ends_in_quote, has_lone_quote

DEFAULT_BLOCK_LINES = 1 << 16


def _compose_state(last_const: F.Column, flips: F.Column, start: F.Column) -> F.Column:
    """End state after a run of lines, given the run's summary and its start state.

    ``last_const`` is a struct (position, state, flips counted through it) of
    the run's last constant line, or null; ``flips`` counts flip lines.
    """
    after_const = (last_const["state"].cast("int") + (flips - last_const["flips"])) % 2 == 1
    from_start = (start.cast("int") + flips) % 2 == 1
    return F.when(last_const.isNull(), from_start).otherwise(after_const)


def _transitions(lines: DataFrame, block_lines: int) -> DataFrame:
    out_from_out = ends_in_quote(F.col("line"), starts_inside=False)
    out_from_in = ends_in_quote(F.col("line"), starts_inside=True)
    return lines.withColumns({
        "_block": F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint"),
        "_const": out_from_out == out_from_in,
        "_state": out_from_out,
        "_flip": (out_from_out & ~out_from_in).cast("int"),
        "_lone": F.when(has_lone_quote(F.col("line")), F.col("line_no")),
    })


def line_starts(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Numbered lines with ``starts_inside`` (begins inside a quoted field) and ``_first``.

    ``lines`` has ``source_file``, ``line_no`` and ``line``.  ``_first`` is
    the line number of the first line of the record the line belongs to.
    """
    in_block = Window.partitionBy("source_file", "_block").orderBy("line_no")
    typed = _transitions(lines, block_lines).withColumn(
        "_flips", F.sum("_flip").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    const_struct = F.when(F.col("_const"), F.struct(
        F.col("line_no").alias("pos"), F.col("_state").alias("state"), F.col("_flips").alias("flips")))
    typed = typed.withColumn(
        "_const_before", F.max(const_struct).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    flips_before = F.col("_flips") - F.col("_flip")
    typed = typed.withColumns({
        "_si_out": _compose_state(F.col("_const_before"), flips_before, F.lit(False)),
        "_si_in": _compose_state(F.col("_const_before"), flips_before, F.lit(True)),
    })

    # One row per block; the lines are already partitioned by (file, block).
    blocks = typed.groupBy("source_file", "_block").agg(
        F.max(const_struct).alias("_b_const"), F.sum("_flip").alias("_b_flips"), F.max("_lone").alias("_b_lone"),
        F.max(F.when(~F.col("_si_out"), F.col("line_no"))).alias("_last_start_out"),
        F.max(F.when(~F.col("_si_in"), F.col("line_no"))).alias("_last_start_in"))
    blocks = blocks.withColumns({
        "_b_value": F.when(F.col("_b_const").isNotNull(),
                           _compose_state(F.col("_b_const"), F.col("_b_flips"), F.lit(False))),
        "_b_parity": F.when(F.col("_b_const").isNull(), F.col("_b_flips") % 2).otherwise(F.lit(0)),
    })
    per_file = Window.partitionBy("source_file").orderBy("_block")
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_cum_parity", F.sum("_b_parity").over(per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    b_struct = F.when(F.col("_b_value").isNotNull(), F.struct(
        F.col("_block").alias("pos"), F.col("_b_value").alias("state"), F.col("_cum_parity").alias("flips")))
    blocks = blocks.withColumn("_block_start", _compose_state(
        F.max(b_struct).over(before), F.coalesce(F.sum("_b_parity").over(before), F.lit(0)), F.lit(False)))
    blocks = blocks.withColumn(
        "_last_start", F.when(F.col("_block_start"), F.col("_last_start_in")).otherwise(F.col("_last_start_out")))
    # Where a file ends inside a quoted field, its last lone quote is the one left open.
    whole_file = per_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    block_end = _compose_state(F.col("_b_const"), F.col("_b_flips"), F.col("_block_start"))
    left_open = F.when(F.last(block_end).over(whole_file), F.max("_b_lone").over(whole_file))
    block_info = blocks.select("source_file", "_block", "_block_start",
                               F.max("_last_start").over(before).alias("_carry"), left_open.alias("_left_open"))

    joined = typed.join(block_info, ["source_file", "_block"], "inner")
    starts_inside = (F.when(F.col("_block_start"), F.col("_si_in")).otherwise(F.col("_si_out"))
                     & ~F.coalesce(F.col("line_no") > F.col("_left_open"), F.lit(False)))
    marked = joined.withColumn("starts_inside", starts_inside)
    first_in_block = F.max(F.when(~F.col("starts_inside"), F.col("line_no"))).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("_first", F.coalesce(first_in_block, F.col("_carry")))
    return marked.drop("_const", "_state", "_flip", "_flips", "_const_before", "_si_out", "_si_in",
                       "_block_start", "_carry", "_lone", "_left_open")


def csv_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Join numbered lines into CSV records.

    ``lines`` has ``source_file``, ``line_no``, ``line`` and any other
    per-file columns (kept from the first line).  The result has one row per
    record: those columns, ``line_no`` of the record's first line, and
    ``record``, the record's lines joined by a line feed.
    """
    extra = [c for c in lines.columns if c not in ("source_file", "line_no", "line")]
    marked = line_starts(lines, block_lines)
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line", *extra)))
    grouped = marked.groupBy("source_file", F.col("_first").alias("line_no")).agg(parts.alias("_p"))
    return grouped.select(
        "source_file", "line_no", *[F.col("_p")[0][c].alias(c) for c in extra],
        F.array_join(F.transform("_p", lambda p: p["line"]), "\n").alias("record"))
