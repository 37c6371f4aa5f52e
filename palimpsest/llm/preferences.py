"""Preference pairs as one prompt and two completions.

The turns that the chosen and the rejected conversation begin with in common are
rendered once, as the prompt. What follows is rendered for each side, together
with the stretches that a model should be trained on: the assistant's own words
and the mark that ends them, not the headers or what others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>\n"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with in common; nulls equal each other."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: ~F.get(chosen, i).eqNullSafe(F.get(rejected, i)))
    return F.coalesce(F.array_min(differing), shorter)


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_BEGIN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    """All turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """``begin, end`` of the assistant's words in the rendered turns, in characters."""
    places = F.transform(
        turns,
        lambda turn, i: F.struct(
            F.length(rendered(F.slice(turns, F.lit(1), i))) + F.length(_header(turn)),
            F.length(rendered(F.slice(turns, F.lit(1), i + 1))),
            F.coalesce(turn["role"] == "assistant", F.lit(False)),
        ).cast("struct<begin: int, end: int, trained: boolean>"),
    )
    own = F.filter(places, lambda span: span["trained"])
    return F.transform(own, lambda span: F.struct(span["begin"].alias("begin"), span["end"].alias("end")))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace the two conversations by ``prompt`` and, for each side, ``completion`` and ``trained``.

    Both columns are arrays of ``role, text``. A null conversation counts as
    empty. When one conversation is the beginning of the other its completion is
    empty; when both are equal, both are. Every row and all other columns stay;
    columns with the new names are replaced.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")
    sides = {"chosen": F.coalesce(F.col(chosen), empty), "rejected": F.coalesce(F.col(rejected), empty)}
    shared = common_turns(sides["chosen"], sides["rejected"])
    split = pairs.withColumns({"_shared": shared} | {f"_{side}": turns for side, turns in sides.items()})
    columns = {"prompt": rendered(F.slice("_chosen", F.lit(1), F.col("_shared")))}
    for side in sides:
        rest = F.slice(f"_{side}", F.col("_shared") + 1, F.size(f"_{side}"))
        columns |= {f"{side}_completion": rendered(rest), f"{side}_trained": trained_spans(rest)}
    return split.drop(chosen, rejected).withColumns(columns).drop("_shared", "_chosen", "_rejected")
