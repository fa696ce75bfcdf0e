"""Format preference pairs for training: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns two conversations have in common (role and text, nulls included)."""
    differs = F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b) | a.isNull())
    first = F.array_position(differs, F.lit(True))
    return F.when(first > 0, first - 1).otherwise(F.size(differs)).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Text segments of a completion, each with whether it counts towards the training loss."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_body(t).alias("text"),
                 F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations, given as arrays of turns (``role``, ``text``) in the columns
    ``chosen`` and ``rejected``.

    The longest common beginning is rendered once as ``prompt``; ``shared_turns`` counts its turns.
    ``chosen`` and ``rejected`` become what follows, as segments of ``text`` and ``learned``: only
    assistant text is learned, never headers or user turns. Equal conversations have two empty
    completions, a null one counts as empty, and other columns are kept.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    both = pairs.withColumns({c: F.coalesce(c, none) for c in ("chosen", "rejected")}).withColumn(
        "shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    start = F.slice("chosen", F.lit(1), F.col("shared_turns"))

    def rest(name: str) -> Column:
        return _segments(F.slice(name, F.col("shared_turns") + 1, F.size(name)))

    return both.withColumn("prompt", F.concat_ws("", F.transform(
        start, lambda t: F.concat(_header(t), _body(t))))).withColumns(
        {c: rest(c) for c in ("chosen", "rejected")})
