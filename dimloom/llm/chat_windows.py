"""Cut conversations into training windows of bounded size, with a template that can be read back.

Turns are marked as ``### role: text</turn>``. A window starts with the system
turn, repeats a limited number of earlier turns, and goes on with new turns; its
loss mask covers assistant texts among the new turns only, so each is learned
once. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>"
# Control strings inside a text, and what stands for them; the backslash goes first and comes back last.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (CLOSE, "\\t"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
TOKEN = r"\w+|[^\w\s]"

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256


def escape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, code in pairs:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, code in reversed(pairs):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order with their size and the tokens of the conversation before them."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("tokens"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.withColumns({"place": F.count(F.lit(1)).over(so_far), "before": F.sum("tokens").over(so_far) - F.col("tokens")})


def format_windows(conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text) with at most ``budget`` tokens each.

    Returns conv_id, window (from 0), n_repeated (turns that an earlier window
    has already shown), text, and loss_spans: start and length, in characters
    of ``text``, of every assistant text to learn.

    A window's new turns are those that begin within one stride of the
    conversation's running token count. The stride is what the budget leaves
    after the system turn, the history and the longest turn, so only a turn that
    is too long by itself goes over the budget. Turns are ordered by turn number,
    then role and text; repeated rows are turns of their own. A null role or text
    counts as empty and a null conv_id is one conversation. Other columns are
    ignored, and an empty table gives no windows.
    """
    turn = F.struct("place", "role", "text", "tokens", "before")
    grouped = _numbered_turns(conversations).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    system = F.when(F.col("turns")[0]["role"] == "system", F.col("turns")[0]["tokens"]).otherwise(F.lit(0))
    room = F.lit(budget - history) - system - F.array_max(F.transform("turns", lambda t: t["tokens"]))
    grouped = grouped.withColumn("stride", F.greatest(room, F.lit(1)))

    def stride_of(t: Column) -> Column:
        return F.floor(t["before"] / F.col("stride"))

    opened = F.array_distinct(F.transform("turns", stride_of))
    windows = grouped.select("conv_id", "turns", "stride", F.posexplode(opened).alias("window", "span"))
    new = F.filter("turns", lambda t: stride_of(t) == F.col("span"))
    windows = windows.withColumn("new", new).withColumn("since", F.col("new")[0]["before"]).withColumn("first", F.col("new")[0]["place"])
    repeated = F.filter(
        "turns",
        lambda t: (t["place"] < F.col("first")) & (((t["place"] == 1) & (t["role"] == "system")) | (t["before"] >= F.col("since") - history)),
    )

    def shown(t: Column) -> Column:
        return F.concat(F.lit(OPEN), escape(t["role"], ROLE_ESCAPES), F.lit(MIDDLE))

    windows = windows.withColumn("repeated", repeated)
    parts = F.transform(
        F.concat("repeated", "new"),
        lambda t: F.struct(shown(t).alias("head"), escape(t["text"]).alias("body"), ((t["role"] == "assistant") & (t["place"] >= F.col("first"))).alias("learned")),
    )
    windows = windows.select("conv_id", "window", F.size("repeated").alias("n_repeated"), parts.alias("parts"))
    # Each span starts after the turns before it and its own head.
    lengths = F.transform("parts", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(CLOSE))
    windows = windows.withColumn("lengths", lengths)
    starts = F.aggregate(
        "lengths", F.array(F.lit(0)), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)),
    )
    windows = windows.withColumn("starts", starts)
    spans = F.transform(
        "parts",
        lambda p, i: F.struct((F.get("starts", i) + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"), p["learned"].alias("learned")),
    )
    loss = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return windows.select("conv_id", "window", "n_repeated", text.alias("text"), loss.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and learned texts per conversation, parsed from the texts of ``windows`` alone.

    Returns conv_id, turns (role, text; in order, each once), learned (texts
    under the loss mask, in order) and formatted_chars.
    """
    closed = F.split("text", CLOSE)
    fresh = F.slice(closed, F.col("n_repeated") + 1, F.greatest(F.size(closed) - 1 - F.col("n_repeated"), F.lit(0)))

    def parse(t: Column) -> Column:
        head = F.substring_index(t, MIDDLE, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(OPEN) + 1)), ROLE_ESCAPES).alias("role"),
            unescape(F.substr(t, F.length(head) + len(MIDDLE) + 1)).alias("text"),
        )

    learned = F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"])))
    parsed = windows.select("conv_id", F.struct(F.col("window"), F.transform(fresh, parse).alias("turns"), learned.alias("learned")).alias("w"), F.length("text").alias("chars"))
    whole = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")


def window_digests(conversations: DataFrame) -> DataFrame:
    """Format all ``conversations`` and sum up, per conversation, what can be read back from the windows."""
    found = read_back(format_windows(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long"),
    )
