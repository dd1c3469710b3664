"""Format conversations as training texts of bounded length, with a loss mask.

A conversation's turns are dealt out to windows by their running token sums. A
window holds whole turns only: the system turn, then a little repeated history,
then turns that no earlier window had. The loss covers the assistant turns among
the last, so every target is learned once.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break. In roles and texts a backslash is doubled, ``<|`` becomes ``<\\|`` and ``|>``
becomes ``|\\>``, so no text can pass for a marker and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

END = "<|end|>\n"
#: Runs of letters and digits, and single other signs, are counted as tokens.
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    marks = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def _written(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"), turn.text, F.lit(END))


def _window_starts(turns: DataFrame, room: int) -> DataFrame:
    """Rows (talk, window, at, before): the turn at which each window's new turns begin, and the tokens before it.

    A window begins where the next turn would go beyond the room. Only numbers are
    put together here, never texts.
    """
    one = F.struct("at", "before", "tokens", "is_system")
    talks = turns.groupBy("talk").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    system = F.col("turns")[0].is_system
    left = (F.lit(room) - F.when(system, F.col("turns")[0].tokens).otherwise(0)).cast("long")
    first = F.struct(system.cast("int").alias("at"), F.when(system, F.col("turns")[0].tokens).otherwise(0).cast("long").alias("before"))

    def place(state: Column, turn: Column) -> Column:
        here = F.struct(turn["at"].alias("at"), turn.before.alias("before"))
        full = (turn.before + turn.tokens - state.last.before > state.room) & (turn["at"] > state.last["at"])
        return F.struct(
            state.room.alias("room"),
            F.when(full, here).otherwise(state.last).alias("last"),
            F.when(full, F.concat(state.starts, F.array(here))).otherwise(state.starts).alias("starts"),
        )

    none = F.struct(left.alias("room"), first.alias("last"), F.array(first).alias("starts"))
    starts = talks.select("talk", F.aggregate("turns", none, place).starts.alias("starts"))
    return starts.select("talk", F.posexplode("starts").alias("window", "start")).select("talk", "window", "start.*")


def format_conversations(turns: DataFrame, budget: int = 512, history: int = 128) -> DataFrame:
    """Training windows of every conversation.

    ``turns`` has the columns conv_id, turn, role and text. Returns one row
    (conv_id, window, text, loss, n_repeated) for each window: ``loss`` lists the
    stretches of text that are learned, as start and end in characters, and the
    first ``n_repeated`` turns are repeated from earlier windows.

    A window has up to ``budget`` tokens, of which up to ``history`` are repeated
    turns besides the system turn. A turn too long for any window stands whole in
    one of its own. Turns are ordered by turn, role and text; repeated rows are
    turns of their own. A null role or text is an empty one; rows without a
    conv_id make up one conversation. An empty table gives an empty result. Other
    columns are not looked at. Windows depend on the lengths of all turns before
    them, so one task sees those of a whole conversation; texts are only brought
    together by window.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # A null conv_id is a value like others inside a struct.
    order = Window.partitionBy("talk").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tokens = (F.regexp_count("text", F.lit(_TOKEN)) + 3).cast("long")
    numbered = (
        turns.select(F.struct("conv_id").alias("talk"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("tokens", tokens)
        .select(
            "talk", "role", "text", "tokens",
            (F.row_number().over(order) - 1).alias("at"),
            (F.sum("tokens").over(so_far) - F.col("tokens")).alias("before"),
        )
        .withColumn("is_system", (F.col("at") == 0) & (F.col("role") == "system"))
    )

    # With each window, those that begin while its last turns are still within the history.
    near = Window.partitionBy("talk").orderBy("before").rangeBetween(0, history)
    following = F.lead("near").over(Window.partitionBy("talk").orderBy("window"))
    starts = (
        _window_starts(numbered, budget - history)
        .withColumn("near", F.collect_list(F.struct("window", "before")).over(near))
        .select("talk", "at", "window", following.alias("later"))
    )
    begun = numbered.join(starts, ["talk", "at"], "left")
    by_place = Window.partitionBy("talk").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.when(F.col("window").isNotNull(), F.struct("window", "later"))
    placed = begun.withColumn("own", F.last(opened, ignorenulls=True).over(by_place))
    again = F.filter(F.coalesce("own.later", F.array()), lambda w: w.before - history <= F.col("before"))
    shown = F.concat(F.array("own.window"), F.transform(again, lambda w: w.window))
    rest = placed.where(~F.col("is_system")).withColumn("window", F.explode(shown)).withColumn("new", F.col("window") == F.col("own.window"))
    system = (
        numbered.where("is_system")
        .join(starts.select("talk", "window"), "talk")
        .withColumn("new", F.col("window") == 0)
    )

    turn = F.struct("at", "new", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("learned"))
    columns = ["talk", "window", turn.alias("turn")]
    windows = rest.select(*columns).unionByName(system.select(*columns)).groupBy("talk", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def mark(state: Column, turn: Column) -> Column:
        begin = state.chars + F.length(turn.role) + 5
        end = begin + F.length(turn.text)
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            (end + len(END)).alias("chars"),
            F.when(turn.learned & turn.new, F.concat(state.loss, F.array(span))).otherwise(state.loss).alias("loss"),
        )

    none = F.struct(F.lit(0).alias("chars"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select(
        F.col("talk.conv_id").alias("conv_id"),
        "window",
        F.array_join(F.transform("turns", _written), "").alias("text"),
        F.aggregate("turns", none, mark).loss.alias("loss"),
        F.size(F.filter("turns", lambda t: ~t.new)).alias("n_repeated"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations as their windows tell them: rows (conv_id, turns, learned, formatted_chars).

    ``turns`` lists role and text of every turn once, in order, and ``learned``
    the texts under the loss mask.
    """
    written = F.slice(F.split("text", r"<\|end\|>\n", -1), F.col("n_repeated") + 1, F.size(F.split("text", r"<\|end\|>\n", -1)) - F.col("n_repeated") - 1)
    turns = F.transform(
        written,
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(3)), "|>\n", 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, "|>\n") + 3)).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s.start + 1, s.end - s.start)))
    parts = windows.select("conv_id", F.struct("window", turns.alias("turns"), learned.alias("learned")).alias("part"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learned").alias("learned"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and sum up per conversation what the windows hold, read back from them."""
    told = read_back(format_conversations(turns))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    texts = told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), every.alias("every"), F.array_join("learned", "").alias("loss"), "formatted_chars")
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2("every", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
