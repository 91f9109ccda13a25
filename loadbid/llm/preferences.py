"""Preference pairs as training text: one shared prompt and two masked completions.

A chosen and a rejected conversation usually begin alike. Their longest common
run of turns is rendered once as the prompt; what follows in each becomes its
completion. Only assistant text in a completion is trained on: spans say where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row for each conversation with its turns in order."""
    clean = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |"))
    role = F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), clean.alias("text")))).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END + "\n"))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _trained_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of each assistant text with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        after = acc["at"] + F.length(_rendered(turn))
        begin = acc["at"] + F.length(F.concat(F.lit(TURN_START), turn["role"], F.lit("\n")))
        span = F.array(F.struct(begin.alias("start"), (after - 1).alias("end")))
        return F.struct(after.alias("at"), F.when(
            turn["role"] == "assistant", F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each conv_id of either table (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, prompt_turns, prompt, chosen, rejected, chosen_spans and
    rejected_spans. Turns are alike when role and text are equal; turn numbers only order them. A
    conversation missing from one table has an empty completion there. Null texts
    count as empty, null roles as `unknown`, and rows without conv_id belong to no
    conversation. Marks of the template inside a text are broken up, so a text cannot end its own turn.
    """
    none = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    cast = "array<struct<turn:bigint,role:string,text:string>>"
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id", "full").select(
        "conv_id", F.coalesce(F.col("a").cast(cast), none).alias("a"), F.coalesce(F.col("b").cast(cast), none).alias("b"))
    differs = F.transform(F.arrays_zip("a", "b"), lambda t: ~(
        t["a"]["role"].eqNullSafe(t["b"]["role"]) & t["a"]["text"].eqNullSafe(t["b"]["text"])))
    first = F.array_position(differs, True)
    split = pairs.withColumn(
        "prompt_turns", F.when(first > 0, first - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return split.select(
        "conv_id", "prompt_turns", _text(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _text(rest("a")).alias("chosen"), _text(rest("b")).alias("rejected"),
        _trained_spans(rest("a")).alias("chosen_spans"), _trained_spans(rest("b")).alias("rejected_spans"),
    )
