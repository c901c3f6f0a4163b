"""Preference pairs as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Gather turns into (id, turns array<struct<role, text>>) in turn order.

    Repeated rows count once. Turns that share a number but differ keep the
    order of their role and text; null texts stay null. Rows without a
    conversation id are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    gathered = turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_set(turn)).alias("turns"))
    return gathered.select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias(
        "text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _masked(turns: Column) -> Column:
    """Segments of a completion: only what the assistant says is trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))))


def format_preferences(pairs: DataFrame, id_col: str = "id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """Return (id, shared_turns, prompt, chosen, rejected) per pair.

    Both inputs are arrays of (role, text) turns. The longest common prefix of
    turns is rendered once as the prompt; what follows comes as two lists of
    (text, trained) segments, which joined to the prompt give each conversation
    in full. Equal conversations leave two empty completions; a null
    conversation counts as one without turns; null roles and texts render empty
    and null equals null when turns are compared.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select(F.col(id_col).alias("id"), F.coalesce(chosen_col, none).alias("c"),
                        F.coalesce(rejected_col, none).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.zip_with(F.slice("c", 1, shorter), F.slice("r", 1, shorter), lambda a, b: a.eqNullSafe(b))
    differ = F.array_position(same, False)
    cut = both.withColumn("shared_turns", F.when(differ > 0, differ - 1).otherwise(shorter).cast("int"))
    rest = lambda turns: F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
    prompt = F.array_join(F.transform(F.slice("c", 1, F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t))), "")
    return cut.select("id", "shared_turns", prompt.alias("prompt"), _masked(rest("c")).alias("chosen"),
                      _masked(rest("r")).alias("rejected"))
