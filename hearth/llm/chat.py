"""Chat training texts rebuilt from an event log.

The log holds one row per event: conversation, turn, sequence number, kind,
role and text.  ``delta`` appends its text to the turn (streamed output),
``edit`` replaces the turn's text, ``regenerate`` throws the turn's text away
and starts over with its own.  Any other kind counts as ``delta``.

Each turn is rendered as

    <|im_start|>role\\ntext<|im_end|>\\n

Control strings inside roles and texts are escaped by one backslash between
``<`` and ``|`` (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), which
``unescape`` takes back exactly; a line break in a role becomes ``<|nl|>``.

Events are dealt out by conversation and run of turns, so folding and rendering
a very long conversation is spread over tasks; only its finished pieces meet.

Edge cases: null text or role counts as empty; a null turn or sequence number
comes first; null conversation ids form one conversation; events equal in every
column count once; an empty log gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
# Turns of a conversation, and events of a turn, that are gathered at once.
RUN = 512


def number_turns(rows: DataFrame) -> DataFrame:
    """The rows with a ``turn`` of their own each: by turn (null first), then role and text, repeats one by one.

    Rows are numbered within runs of turns, so no task orders a whole conversation of any length.
    """
    run = F.coalesce(F.floor(F.col("turn") / RUN), F.lit(-(1 << 30)))
    place = F.row_number().over(Window.partitionBy("conv_id", run).orderBy("turn", "role", "text")) - 1
    return rows.withColumn("turn", run * (1 << 32) + place)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _fold(log: str) -> Column:
    """What a sorted run of events comes to: its text, and whether it replaces what came before."""

    def step(state: Column, x: Column) -> Column:
        texts = F.when(x["restart"], F.array(x["text"])).otherwise(F.concat(state["texts"], F.array(x["text"])))
        return F.struct((state["restart"] | x["restart"]).alias("restart"), texts.alias("texts"))

    nothing = F.struct(F.lit(False).alias("restart"), F.array().cast("array<string>").alias("texts"))
    return F.aggregate(
        F.array_sort(log),
        nothing,
        step,
        lambda s: F.struct(s["restart"].alias("restart"), F.array_join(s["texts"], "").alias("text")),
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final role and text of each turn: columns conv_id, run, turn, role, text."""
    e = events.select(
        "conv_id",
        F.floor(F.col("turn") / RUN).alias("run"),
        "turn",
        F.floor(F.col("seq") / RUN).alias("part"),
        F.struct(
            "seq",
            F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("restart"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("event"),
        F.coalesce("role", F.lit("")).alias("role"),
    ).repartition("conv_id", "run")
    parts = e.groupBy("conv_id", "run", "turn", "part").agg(
        F.max("role").alias("role"), F.collect_set("event").alias("log")
    )
    folded = parts.select("conv_id", "run", "turn", "part", "role", _fold("log").alias("done"))
    return (
        folded.groupBy("conv_id", "run", "turn")
        .agg(F.max("role").alias("role"), F.collect_list(F.struct("part", "done.restart", "done.text")).alias("log"))
        .select("conv_id", "run", "turn", "role", _fold("log")["text"].alias("text"))
    )


def render_turns(turns: DataFrame, trained_role: str) -> DataFrame:
    """Each turn's piece of the training text, and the span of it that is trained on.

    ``loss_start`` (from 1) and ``loss_length`` count characters of the piece.
    """
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", BREAK), F.lit("\n"))
    body = escape(F.col("text"))
    return turns.select(
        "conv_id",
        "run",
        "turn",
        F.concat(head, body, F.lit(END + "\n")).alias("piece"),
        (F.length(head) + 1).alias("loss_start"),
        F.when(F.col("role") == trained_role, F.length(body)).otherwise(0).alias("loss_length"),
    )


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``pieces`` in turn order.

    A piece has its text, loss_start and loss_length.  ``formatted_text`` joins
    the pieces; ``trained_text`` and ``read_turns`` read them back.
    """
    pieces = render_turns(fold_events(events), trained_role)
    runs = pieces.groupBy("conv_id", "run").agg(
        F.array_sort(F.collect_list(F.struct("turn", "piece", "loss_start", "loss_length"))).alias("pieces")
    )
    return (
        runs.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("run", "pieces"))).alias("runs"))
        .select("conv_id", F.flatten("runs.pieces").alias("pieces"))
    )


def formatted_text(pieces: str) -> Column:
    return F.array_join(F.col(pieces)["piece"], "")


def trained_text(pieces: str) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(pieces, lambda p: unescape(F.substr(p["piece"], p["loss_start"], p["loss_length"]))), ""
    )


def read_turns(formatted: str) -> Column:
    """Roles and texts parsed from a formatted text: array of (role, text)."""

    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, "\n", 1)
        start = F.length(role) + 2
        text = F.substr(chunk, start, F.length(chunk) - start - F.lit(len(END)))
        return F.struct(
            unescape(F.regexp_replace(role, r"<\|nl\|>", "\n")).alias("role"), unescape(text).alias("text")
        )

    chunks = F.split(F.col(formatted), r"<\|im_start\|>")
    return F.transform(F.slice(chunks, 2, F.greatest(F.size(chunks) - 1, F.lit(0))), turn)


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from its formatted text and loss mask."""
    texts = formatted.select("conv_id", formatted_text("pieces").alias("formatted"), trained_text("pieces").alias("trained"))
    parsed = texts.withColumn("turns", read_turns("formatted"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
