"""Conversations as training text: windows of whole turns within a token budget.

Prefix sums of the turns' tokens say where each turn begins and ends in its conversation. A window
takes turns as long as they end within it. Each later window repeats the system turn and the last
turns before it, as far as the budget allows.
Every assistant text is a training target once; where it is repeated it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Tokens in a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 1024, 256
#: Turns that are dealt to windows in one task; a conversation may have any number of them. A stretch
#: of turns begins with a new window.
STRETCH = 256
_PARTS = 32
_END = "<|end|>\n"
#: Control strings of common templates begin with < or [, so texts may hold neither.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    """A text in which no control string can stand; :func:`unescape` gives it back."""
    for plain, safe in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(_ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    budget: int = BUDGET, history: int = HISTORY,
) -> DataFrame:
    """One row per window: the conversation's id, ``window``, ``formatted``, ``repeated``, ``loss``.

    A turn is ``<|role|>``, a line end, the escaped text and ``<|end|>``. ``repeated`` counts the
    leading turns that an earlier window had; ``loss`` lists start and length (in characters) of the
    texts to learn. Four characters count as a token, and each turn takes four more. A turn larger
    than the budget has a window of its own and stays whole; all other windows keep to the budget, if
    need be without the system turn.

    Null texts and roles are empty; a null id is a conversation like any other. Turns with the same
    number are all kept, ordered by role; turns without a number come first. An empty table gives no windows.
    """
    spoken = turns.select(
        F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).select(
        "conv", "turn", "role", escape(F.col("text")).alias("text"), F.xxhash64("text").alias("tie"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1)).alias("stretch"),
    ).withColumn("tokens", F.ceil(F.length("text") / 4) + 4)
    placed = _place(spoken, budget, history).withColumn("system", (F.col("role") == "system") & (F.col("start") == 0))
    along = W.partitionBy("conv").orderBy("begins")
    spans = placed.groupBy("conv", "begins").agg(F.sum("tokens").alias("tokens"), F.max("head").alias("head"))
    free = F.lit(budget) - F.col("tokens")
    headed = (F.col("head") <= free) | (free < 0)
    spans = spans.withColumn("headed", headed).withColumn(
        "reach", F.least(F.lit(history), free - F.when(F.col("headed"), F.col("head")).otherwise(0))
    ).select(
        "conv", "begins", (F.row_number().over(along) - 1).cast("long").alias("window"), "headed",
        *[F.lead(c).over(along).alias(f"next_{c}") for c in ("begins", "reach")],
    )
    recent = ~F.col("system") & (F.col("next_begins") - F.col("start") <= F.col("next_reach"))
    shown = placed.join(spans, ["conv", "begins"]).select(
        "conv", "start", "role", "text",
        F.explode(F.array_compact(F.array(
            F.struct(F.col("window"), F.lit(False).alias("again")),
            F.when(recent, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("again"))),
        ))).alias("at"),
    ).select("conv", "at.window", "start", "role", "text", "at.again")
    heads = placed.where("system").select("conv", "start", "role", "text", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    later = spans.where("window > 0 AND headed").select("conv", "window", F.pmod("window", F.lit(_PARTS)).cast("int").alias("part"))
    kept = later.join(heads, ["conv", "part"]).select("conv", "window", "start", "role", "text", F.lit(True).alias("again"))
    gathered = shown.union(kept).groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(F.struct("start", "role", "text", "again"))).alias("turns")
    )
    head = lambda t: F.concat(F.lit("<|"), F.replace(escape(t["role"]), F.lit("|"), F.lit("&#124;")), F.lit("|>\n"))
    pieces = gathered.withColumn("heads", F.transform("turns", head)).withColumn(
        "ends",
        F.aggregate(
            F.zip_with("turns", "heads", lambda t, h: F.length(h) + F.length(t["text"]) + len(_END)),
            F.array(F.lit(0)), lambda ends, n: F.array_append(ends, F.element_at(ends, -1) + n),
        ),
    )
    learnt = F.transform("turns", lambda t, i: F.when(
        ~t["again"] & (t["role"] == "assistant"),
        F.struct((F.get("ends", i) + F.length(F.get("heads", i))).alias("start"), F.length(t["text"]).alias("length")),
    ))
    return pieces.select(
        F.col("conv.id").alias(conv_col), "window",
        F.array_join(F.zip_with("turns", "heads", lambda t, h: F.concat(h, t["text"], F.lit(_END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        F.array_compact(learnt).alias("loss"),
    )


def _place(spoken: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with ``start``, the tokens before them in their conversation, and ``begins``, those before their window.

    ``head`` is what the system turn takes in later windows. Sums within stretches of turns are added to
    sums over the stretches before, so that a very long conversation is spread over many tasks.
    """
    order = ["turn", "role", "tie", "tokens"]
    first = F.min(F.struct(*order))
    stretches = spoken.groupBy("conv", "stretch").agg(
        F.sum("tokens").alias("sum"), first.alias("first"), F.sort_array(F.collect_list(F.struct(*order)))["tokens"].alias("sizes")
    )
    along = W.partitionBy("conv").orderBy("stretch")
    stretches = stretches.select(
        "conv", "stretch", "sizes", (F.sum("sum").over(along) - F.col("sum")).alias("before"), F.first("first").over(along).alias("first")
    )
    fits = (F.col("first.role") == "system") & (F.col("first.tokens") <= budget)
    stretches = stretches.withColumn("head", F.when(fits, F.col("first.tokens")).otherwise(0))
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.col("head"))

    def deal(state: Column, size: Column) -> Column:
        """Begin a window where the next turn would end beyond the last one; the conversation's first repeats nothing."""
        begins, end = state["begins"], state["end"]
        most = F.when((F.col("before") == 0) & (F.size(begins) == 1), F.lit(budget)).otherwise(room)
        last = F.element_at(begins, -1)
        over = (end > last) & (end + size - last > most)
        return F.struct(F.when(over, F.array_append(begins, end)).otherwise(begins).alias("begins"), (end + size).alias("end"))

    none = F.struct(F.array(F.lit(0).cast("long")).alias("begins"), F.lit(0).cast("long").alias("end"))
    stretches = stretches.withColumn("borders", F.aggregate("sizes", none, deal, lambda state: state["begins"])).drop("sizes", "first")
    within = W.partitionBy("conv", "stretch").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    start = F.col("sum") - F.col("tokens")
    return spoken.withColumn("sum", F.sum("tokens").over(within)).join(stretches, ["conv", "stretch"]).select(
        "conv", "role", "text", "tokens", "head", (F.col("before") + start).alias("start"),
        (F.col("before") + F.array_max(F.filter("borders", lambda b: b <= start))).alias("begins"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Adds what a window's formatted text says: ``said``, its new turns, and ``learnt``, its targets.

    ``said`` is an array of role, a line end and text; ``learnt`` an array of texts; both unescaped.
    """
    pieces = F.slice(F.split("formatted", r"<\|end\|>\n"), F.col("repeated") + 1, F.size(F.split("formatted", r"<\|end\|>\n")) - 1 - F.col("repeated"))
    turn = lambda p: F.regexp_replace(p, r"^<\|([^|]*)\|>", "$1")
    plain = lambda p: unescape(F.replace(turn(p), F.lit("&#124;"), F.lit("|")))
    target = lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    return windows.withColumn("said", F.transform(pieces, plain)).withColumn("learnt", F.transform("loss", target))
