"""Training windows from conversations, made with DataFrame functions only.

A turn is written ``<|start|>role<|text|>text<|end|>``. Inside roles and texts,
``<|`` becomes ``<^|`` and each longer form gains one more ``^``, so texts can
hold any control string and still be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Turns of a conversation that one running sum covers; sums of runs are summed in turn.
RUN_TURNS = 1_000
#: What tells conversations apart: a number, 0 where it is missing, and whether it is.
CONVERSATION = ["conv_id", "unnamed"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\^*)\|", r"<$1^|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\^*)\^\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """One token for every four characters, and four for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 4


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation, the tokens ``before`` them
    and the long turns ``longs`` before them. A system turn in the first place
    counts for neither; its tokens are in ``system``, and ``next_long`` tells
    whether a long turn follows. Runs of turn numbers are summed first, so the
    work on one very long conversation is spread over its runs."""
    order = ["turn", "role", "text"]
    runs = turns.withColumn("run", F.floor(F.coalesce("turn", F.lit(-RUN_TURNS)) / RUN_TURNS))
    by_run = Window.partitionBy(*CONVERSATION).orderBy("run")
    sums = runs.groupBy(*CONVERSATION, "run").agg(
        F.sum("tokens").alias("tokens"), F.sum("long").alias("long"), F.count("*").alias("turns"), F.min(F.struct(*order, "tokens", "long")).alias("head")
    )
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    system = [F.coalesce(F.first(F.when(F.col("head.role") == "system", F.col(f"head.{c}"))).over(by_run), F.lit(0)).alias(a) for c, a in (("tokens", "system"), ("long", "system_long"))]
    sums = sums.select(*CONVERSATION, "run", *system, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"run_{c}") for c in ("tokens", "long", "turns")])
    inside = Window.partitionBy(*CONVERSATION, "run").orderBy(*order)
    before = [F.coalesce(F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col(f"run_{c}") for c in ("tokens", "long")]
    return runs.join(sums, [*CONVERSATION, "run"]).select(
        *CONVERSATION, "role", "text", "tokens", "long", "system",
        (F.col("run_turns") + F.row_number().over(inside)).alias("place"),
        (before[0] - F.col("system")).alias("before"),
        (before[1] - F.col("system_long")).alias("longs"),
        F.coalesce(F.lead("long").over(inside), F.lit(0)).alias("next_long"),
    )


def windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=token_estimate) -> DataFrame:
    """Conversations cut into windows of at most ``budget`` tokens between turns.

    Returns ``(conv_id, window, text, loss, repeated)``. Prefix sums of the
    turns' tokens place each turn in the stretch in which it begins; a turn of
    over a quarter of the budget stands alone. Later windows repeat the
    system turn (a first turn of role ``system``) and as many of the window
    before's last turns as fit ``history`` tokens and the budget; ``repeated``
    counts them. Turns are never cut, so a window exceeds the budget where one new
    turn and the system turn do so together; it then repeats no other turn.
    ``loss`` lists ``(start, length)`` in ``text`` of the assistant texts that
    are not repeated, so each is a target once.

    Rows go by ``turn``, then role and text; null turns come first. Null roles
    and texts are empty; repeated rows are turns of their own. Turns without a
    ``conv_id`` form one conversation, whose windows have none either. No rows, no
    windows; other columns are ignored.
    """
    short = budget // 4
    number = F.col("conv_id").cast("long")
    known = turns.select(F.coalesce(number, F.lit(0)).alias("conv_id"), number.isNull().alias("unnamed"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    known = known.withColumn("tokens", tokens(F.col("text")).cast("long")).withColumn("long", (F.col("tokens") > short).cast("long"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    stretch = F.greatest(F.lit(budget - history - short) - F.col("system"), F.lit(1))
    # Each long turn moves the number on twice: once for itself, once for what follows.
    window = F.when(is_system, F.col("next_long")).otherwise(F.floor(F.col("before") / stretch) + 2 * F.col("longs") + F.col("long"))
    placed = _numbered(known).withColumn("window", window)

    follows = Window.partitionBy(*CONVERSATION).orderBy("window")
    room = budget - F.max("system") - F.coalesce(F.sum(F.when(~is_system, F.col("tokens"))), F.lit(0))
    spans = placed.groupBy(*CONVERSATION, "window").agg((F.min("before") - F.least(F.lit(history), room)).alias("repeats_from"))
    spans = spans.select(*CONVERSATION, "window", *[F.lead(c).over(follows).alias(f"next_{c}") for c in ("window", "repeats_from")])
    carried = (F.col("before") >= F.col("next_repeats_from")) & ~is_system
    uses = F.array_compact(F.array(F.struct(F.col("window"), F.lit(0).alias("again")), F.when(carried, F.struct(F.col("next_window").alias("window"), F.lit(1).alias("again")))))
    own = placed.join(spans, [*CONVERSATION, "window"]).select(*CONVERSATION, F.inline(uses), "place", "role", "text")
    system = placed.filter(is_system).select(*CONVERSATION, F.col("window").alias("first"), "place", "role", "text")
    kept = spans.select(*CONVERSATION, "window").join(system, CONVERSATION).filter("window > first").select(*CONVERSATION, "window", F.lit(1).alias("again"), "place", "role", "text")

    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    written = own.unionByName(kept).select(
        *CONVERSATION, "window", "place", "again", F.concat(head, body, F.lit(END)).alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"), ((F.col("again") == 0) & (F.col("role") == "assistant")).alias("target")
    )
    so_far = Window.partitionBy(*CONVERSATION, "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    written = written.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0)))
    turn = F.struct("place", "piece", "target", (F.col("at") + F.col("head")).alias("start"), F.col("body").cast("long").alias("length"))
    joined = written.groupBy(*CONVERSATION, "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.sum("again").alias("repeated"))
    targets = F.transform(F.filter("turns", lambda t: t["target"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return joined.select(F.when(~F.col("unnamed"), F.col("conv_id")).alias("conv_id"), "window", F.array_join("turns.piece", "").alias("text"), targets.alias("loss"), "repeated")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation of ``windows``: its ``turns`` as
    ``(role, text)`` without the repeated ones, its ``targets`` (the texts under
    the loss mask) and ``formatted_chars``, the length of all its windows."""
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")
    new = F.slice(pieces, F.col("repeated").cast("int") + 1, F.greatest(F.size(pieces), F.lit(1)))
    turns = F.transform(
        new,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, F.lit(TEXT)) + len(TEXT))).alias("text"),
        ),
    )
    targets = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = formatted.select("conv_id", F.struct("window", turns.alias("turns"), targets.alias("targets")).alias("part"), F.length("text").alias("chars"))
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return parts.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars")
