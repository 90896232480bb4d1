"""Chat conversations as training windows of a token budget.

A turn is written as ``<|turn|>role``, a line feed, its text and ``<|end|>``.  Control strings inside
roles and texts are escaped with backslash codes, so a text can never open or close a turn, and
reading a window back gives the exact texts.  All steps are Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, of which repeated turns may take HISTORY_TOKENS in at most HISTORY_TURNS turns.
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
HISTORY_TURNS = 2

#: Tokens that the marks around a turn take.
MARK_TOKENS = 4

#: Control strings of this and other common chat templates, with the codes that stand for them.
CONTROLS = {"\\": "\\b", "<|": "\\0", "</s>": "\\1", "<s>": "\\2", "[INST]": "\\3", "[/INST]": "\\4", "<<SYS>>": "\\5",
            "<</SYS>>": "\\6", "<unk>": "\\7"}


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return reduce(lambda t, c: F.replace(t, F.lit(c[0]), F.lit(c[1])), CONTROLS.items(), text)


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(c[0])), reversed(CONTROLS.items()), text)


def token_estimate(text: Column) -> Column:
    """Words and signs of a text."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("bigint")


def _openings(rows: DataFrame, budget: int) -> DataFrame:
    """Per conversation (``key``), ``opened``: the turns that open a window, found by filling one after the other.

    ``renewed`` is what a window opened at a turn holds after it; null where none may open.
    """
    def add(state: Column, turn: Column) -> Column:
        filled = state["used"] + turn["tokens"]
        opens = turn["renewed"].isNotNull() & (filled > budget)
        return F.struct(F.when(opens, turn["renewed"]).otherwise(filled).alias("used"),
                        F.when(opens, F.concat(state["opened"], F.array(turn["at"]))).otherwise(state["opened"]).alias("opened"))

    empty = F.struct(F.lit(0).cast("bigint").alias("used"), F.array().cast("array<int>").alias("opened"))
    turns = F.sort_array(F.collect_list(F.struct("at", "tokens", "renewed")))
    return rows.groupBy("key").agg(turns.alias("turns")).select("key", F.aggregate("turns", empty, add, lambda s: s["opened"]).alias("opened"))


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows at turns.

    One row per window: ``conv_id``, ``window`` (from 0), ``formatted``, ``repeated_turns`` (how many turns at its
    beginning stood in an earlier window) and ``loss``, the character spans of the assistant texts to learn.
    A window opens only when the next turn does not fit into the one before, so a conversation within the
    budget is one window.  Later windows begin with the conversation's system turn and up to HISTORY_TURNS
    turns of history, as far as they fit; repeated turns are never in ``loss``, so each assistant text is
    learned once.  A window exceeds the budget only if the system turn and one other do; no turn is cut.

    Null roles and texts count as empty.  Rows with equal turn numbers are ordered by role and text, repeated
    rows are kept, and rows without a conversation id form one conversation.  Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    # A struct is never null, so turns without a conversation id meet in joins too.
    rows = turns.select(F.struct("conv_id").alias("key"), "turn", role.alias("role"), text.alias("text")).withColumns({
        "at": F.row_number().over(order), "tokens": token_estimate(F.col("text")) + MARK_TOKENS,
        "head": F.concat(F.lit("<|turn|>"), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n")),
        "body": escaped(F.col("text"))})
    rows = rows.select("key", "turn", "role", "text", "at", "tokens", "head", "body",
                       F.concat("head", "body", F.lit("<|end|>")).alias("marked"),
                       ((F.col("at") == 1) & (F.col("role") == "system")).alias("is_system"))
    system = lambda column: F.first(F.when(F.col("is_system"), F.col(column)), ignorenulls=True).over(running)
    rows = rows.withColumns({"system": F.coalesce(system("marked"), F.lit("")), "system_tokens": F.coalesce(system("tokens"), F.lit(0))})
    # The history that a window opened at a turn would repeat, and the tokens it would then hold.
    limit = F.least(F.lit(history), F.lit(budget) - F.col("system_tokens") - F.col("tokens"))
    used, repeated, fits = F.lit(0), F.lit(0), {}
    for k in range(1, HISTORY_TURNS + 1):
        used = used + F.coalesce(F.lag(F.when(~F.col("is_system"), F.col("tokens")), k).over(order), F.lit(history + 1))
        fits[f"fits{k}"] = used <= limit
        repeated = F.when(used <= limit, used).otherwise(repeated)
    first = F.col("at") == F.when(F.col("system") != "", 2).otherwise(1)
    renewed = F.when(~F.col("is_system") & ~first, F.col("system_tokens") + repeated + F.col("tokens"))
    rows = rows.withColumns({**fits, "renewed": renewed})
    rows = rows.join(_openings(rows, budget), "key").withColumn("opens", F.array_contains("opened", F.col("at"))).drop("opened")
    rows = rows.withColumn("window", F.sum(F.col("opens").cast("int")).over(running))

    past = [F.when(F.col("opens") & F.col(f"fits{k}"), F.lag("marked", k).over(order)) for k in range(HISTORY_TURNS, 0, -1)]
    rows = rows.withColumn("past", F.array_compact(F.array(F.when(F.col("opens") & (F.col("system") != ""), F.col("system")), *past)))

    # Where each text stands in its window: what is repeated, the turns before it, its own mark.
    inside = Window.partitionBy("key", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    start = (F.first(F.char_length(F.array_join("past", ""))).over(inside) + F.sum(F.char_length("marked")).over(inside)
             - F.char_length("marked") + F.char_length("head"))
    spans = F.when(F.col("role") == "assistant", F.struct(start.cast("bigint").alias("start"), (start + F.char_length("body")).cast("bigint").alias("end")))
    parts = rows.select("key", "window", "at", "past", "marked", spans.alias("span"))
    return parts.groupBy("key", "window").agg(F.array_sort(F.collect_list(F.struct("at", "past", "marked", "span"))).alias("turns")).select(
        "key.conv_id", "window",
        F.concat(F.array_join(F.col("turns")[0]["past"], ""), F.array_join("turns.marked", "")).alias("formatted"),
        F.size(F.col("turns")[0]["past"]).alias("repeated_turns"), F.array_compact("turns.span").alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read the new turns of each window back: ``turns`` (role, text) and ``learned``, the texts under the loss mask."""
    parts = F.slice(F.split("formatted", r"<\|turn\|>"), F.col("repeated_turns") + 2, F.lit(1 << 30))
    role = lambda part: unescaped(F.replace(F.substring_index(part, "\n", 1), F.lit("\\n"), F.lit("\n")))
    text = lambda part: unescaped(F.replace(F.substr(part, F.locate("\n", part) + 1), F.lit("<|end|>"), F.lit("")))
    masked = lambda span: unescaped(F.substr("formatted", (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
    return windows.select("conv_id", "window", F.char_length("formatted").alias("chars"),
                          F.transform(parts, lambda p: F.struct(role(p).alias("role"), text(p).alias("text"))).alias("turns"),
                          F.transform("loss", masked).alias("learned"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of what its windows hold when they are read back.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of each turn; ``loss_chars`` and ``loss_sha256``
    of all text under the loss mask; ``formatted_chars`` of all windows.
    """
    found = read_turns(windows).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"), F.sum("chars").alias("formatted_chars"))
    turns, learned = F.flatten("all.turns"), F.array_join(F.flatten("all.learned"), "")
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
                        F.char_length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                        F.col("formatted_chars").cast("bigint").alias("formatted_chars"))
