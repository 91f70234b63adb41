"""Turn pairs of a preferred and a rejected conversation into training examples.

The turns that both conversations begin with are the prompt, written once. What follows
in each is its completion. Within a completion only what the assistant says is to be
learned, so each comes with the character spans of the assistant's words, up to and with
the marker that ends a turn: a model must learn to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
END = "<|end|>"


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each ``pair_id``: ``n_shared`` turns, ``prompt``, and for both sides a completion and its ``_spans``.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``. Spans are
    pairs of first character and the one after the last, counted in code points of the completion.
    Repeated rows count once. Several turns of one number are taken in the order of role and text.
    A null role is written as ``user`` and a null text as an empty one. A side that is missing, or
    ends where the other goes on, has an empty completion. What looks like a marker in a role or
    text, ``<|`` or ``|>``, gets a space in between, so nobody can forge a turn.
    """
    role, text = (_without_markers(F.coalesce(name, F.lit(other))) for name, other in (("role", "user"), ("text", "")))
    turns = turns.where(F.col("side").isin(*SIDES)).select("pair_id", "side", "turn", role.alias("role"), text.alias("text")).distinct()
    along = Window.partitionBy("pair_id", "side").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(along))

    across = Window.partitionBy("pair_id", "place")
    differs = (F.count(F.lit(1)).over(across) < 2) | (F.min(F.xxhash64("role", "text")).over(across) != F.max(F.xxhash64("role", "text")).over(across))
    turns = turns.withColumn("differs", differs)
    # From the first turn that differs on, all belong to the completion.
    after = F.max("differs").over(Window.partitionBy("pair_id", "side").orderBy("place"))
    head = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    said = F.concat("text", F.lit(END))
    written = F.concat(head, said, F.lit("\n"))
    turns = turns.select("pair_id", "side", "place", "role", after.alias("after"), head.alias("head"), said.alias("said"), written.alias("written"))

    before = Window.partitionBy("pair_id", "side", "after").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("written")).over(before), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.char_length("said")).alias("stop")))
    turns = turns.select("pair_id", "side", "place", "after", "written", span.alias("span"))

    shared = ~F.col("after") & (F.col("side") == SIDES[0])
    columns = [F.count_if(shared).alias("n_shared"), _joined(shared).alias("prompt")]
    for side in SIDES:
        own = F.col("after") & (F.col("side") == side)
        columns += [_joined(own).alias(side), F.sort_array(F.collect_list(F.when(own, F.col("span")))).alias(f"{side}_spans")]
    return turns.groupBy("pair_id").agg(*columns)


def _without_markers(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _joined(chosen: Column) -> Column:
    """The written turns that are ``chosen``, in order."""
    parts = F.sort_array(F.collect_list(F.when(chosen, F.struct("place", "written"))))
    return F.array_join(F.transform(parts, lambda part: part["written"]), "")
