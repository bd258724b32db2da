"""Chat conversations as training texts of a bounded length.

A conversation is cut into windows at turns, each taking new turns as long as
they fit beside the context that it repeats.  A window opens with the system turn and the last turns before it, for
context; only its own assistant turns are trained on, so every answer is a
target once.

Each turn is written as ``<|im_start|>role``, a new line, the text and
``<|im_end|>``.  Inside roles and texts every ``<|`` becomes ``<||``, so that no
text can open or close a turn, and reading back undoes it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.session import prepare

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    """A role is one line: its line breaks are written ``<|n``, which no escaped
    text holds."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def estimated_tokens(text: Column) -> Column:
    """Four characters count as a token, and a turn's marks as six."""
    return F.ceil(F.length(text) / 4) + 6


def _cuts(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """The windows of each conversation: ``window``, its ``first`` new turn, the
    tokens before that (``start``), whether the system turn is repeated (``led``)
    and the ``room`` for other repeated turns.

    New turns leave room for the system turn and for ``history``, or half of
    what the system turn leaves if that is less."""
    lead = F.coalesce(F.max(F.when(F.col("leads"), F.col("tokens"))), F.lit(0))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "tokens"))).alias("turns"), lead.cast("long").alias("lead"))
    beside = F.when(F.col("lead") < budget, budget - F.col("lead")).otherwise(budget)
    told = told.withColumn("later", beside - F.least(F.lit(history), F.floor(beside / 2)))

    def take(state: Column, turn: Column) -> Column:
        total = state["total"] + turn["tokens"]
        limit = F.when(F.size(state["cuts"]) > 1, F.col("later")).otherwise(F.lit(budget))
        opens = (F.size(state["cuts"]) == 0) | (total - state["start"] > limit)
        cut = F.struct(turn["at"].alias("first"), state["total"].alias("start"))
        return F.struct(total.alias("total"), F.when(opens, state["total"]).otherwise(state["start"]).alias("start"), F.when(opens, F.concat(state["cuts"], F.array(cut))).otherwise(state["cuts"]).alias("cuts"))

    none = F.lit(0).cast("long")
    begin = F.struct(none.alias("total"), none.alias("start"), F.array().cast("array<struct<first:int,start:bigint>>").alias("cuts"))
    told = told.select("conv_id", "lead", F.aggregate("turns", begin, take).alias("all"))
    cuts = told.select("conv_id", "lead", "all", F.posexplode("all.cuts").alias("window", "cut"))
    new = F.coalesce(F.get("all.cuts", F.col("window") + 1)["start"], F.col("all.total")) - F.col("cut.start")
    led = (F.col("lead") > 0) & (F.col("lead") + new <= budget)
    room = F.greatest(F.least(F.lit(history), budget - new - F.when(led, F.col("lead")).otherwise(0)), F.lit(0))
    return cuts.select("conv_id", F.col("window").cast("long").alias("window"), "cut.first", "cut.start", led.alias("led"), room.alias("room"))


def format_windows(
    turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokens=estimated_tokens
) -> DataFrame:
    """Training windows of all conversations.

    Returns one row per window: ``conv_id``, ``window`` (ascending within its
    conversation), ``text``, ``fresh_from`` (characters of repeated context at
    its start) and ``loss_spans`` (``start`` and ``length`` in characters of
    each text to train on).

    A window has at most ``budget`` tokens, repeated turns included.  Turns are
    never cut: one that is longer than the budget stands whole, in a window of
    its own.  At most ``history`` tokens are repeated, from the window before,
    and the system turn is left out where a new turn needs its room.  A null role
    or text is an empty one; turns that share a number are ordered by role and
    text.  Other columns are ignored.
    """
    prepare(turns.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("said"))
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    upto = conversation.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("tokens", tokens(F.col("said"))).withColumn("at", F.row_number().over(conversation)).withColumn("stop", F.sum("tokens").over(upto))
    leads = (F.col("role") == "system") & (F.col("at") == 1)
    cuts = _cuts(rows.select("conv_id", "at", "tokens", leads.alias("leads")), budget, history)
    first = cuts.select(F.col("conv_id").alias("_c"), F.col("first").alias("_at"), F.col("window").alias("_w"))
    opened = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("at") == F.col("_at")), "left")
    rows = opened.withColumn("window", F.max("_w").over(Window.partitionBy("conv_id").orderBy("at"))).drop("_c", "_at", "_w")
    # The window after the one a turn is in, and how far back that window looks.
    follows = cuts.where("window > 0")
    after = follows.select(F.col("conv_id").alias("_c"), (F.col("window") - 1).alias("_w"), F.col("window").alias("next"), "start", "room")

    own = F.struct(F.col("window").alias("window"), F.lit(True).alias("fresh"))
    recent = F.when(F.col("stop") - F.col("tokens") >= F.col("start") - F.col("room"), F.struct(F.col("next").alias("window"), F.lit(False).alias("fresh")))
    joined = rows.join(after, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("window") == F.col("_w")), "left")
    placed = joined.withColumn("in", F.explode(F.filter(F.array(own, F.when(~leads, recent)), lambda x: x.isNotNull())))
    placed = placed.select("conv_id", "in.window", "in.fresh", "at", "role", "said")
    opening = rows.where(leads).select(F.col("conv_id").alias("_c"), "at", "role", "said")
    system = follows.where("led").select("conv_id", "window").join(opening, F.col("conv_id").eqNullSafe(F.col("_c"))).select("conv_id", "window", F.lit(False).alias("fresh"), "at", "role", "said")

    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    parts = placed.unionByName(system).select(
        "conv_id", "window", "fresh", "at", head.alias("head"), escape(F.col("said")).alias("body"), (F.col("fresh") & (F.col("role") == "assistant")).alias("target")
    )
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum(size).over(before), F.lit(0)))
    spans = F.when(F.col("target"), F.struct((F.col("offset") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    piece = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"))
    return parts.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(piece)), lambda p: p["text"]), "").alias("text"),
        F.min(F.when(F.col("fresh"), F.col("offset"))).alias("fresh_from"),
        F.sort_array(F.collect_list(spans)).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Whole conversations from their windows: ``conv_id``, ``turns`` (array of
    ``role`` and ``text``), ``targets`` (array of the texts trained on, in order)
    and ``formatted_chars`` (characters of all windows)."""
    fresh = F.expr("substring(text, cast(fresh_from + 1 as int))")
    targets = F.transform("loss_spans", lambda s: unescape(F.substring("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select("conv_id", "window", F.length("text").alias("size"), fresh.alias("fresh"), targets.alias("targets"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "fresh", "targets"))).alias("w"), F.sum("size").alias("formatted_chars"))
    marked = F.split(F.array_join(F.transform("w", lambda x: x["fresh"]), ""), r"<\|im_end\|>\n")
    turns = F.transform(
        F.slice(marked, F.lit(1), F.size(marked) - 1),
        lambda t: F.struct(
            _unescape_role(F.regexp_extract(t, r"(?s)^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
            unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)$", 1)).alias("text"),
        ),
    )
    return whole.select("conv_id", turns.alias("turns"), F.flatten(F.transform("w", lambda x: x["targets"])).alias("targets"), "formatted_chars")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold, as one row per conversation to compare with its
    source: number and SHA-256 of its turns, and length and SHA-256 of the
    text trained on."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("targets", "")
    return read_back(windows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
