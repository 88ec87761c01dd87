"""Chat logs folded into final messages and rendered with a template, in plain DataFrame work.

A log has an event per row: a message, a streamed piece of one, an edit, or a new try at an
answer. Events are folded per message, so a conversation that holds a large part of the log
is spread over many tasks; only what is asked of whole conversations brings one together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: What an event does to its message: ``message`` and ``edit`` set the text, ``regenerate``
#: throws it away, ``delta`` adds to it.
EVENT_KINDS = ("message", "delta", "edit", "regenerate")

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without line breaks that end a role and without control strings; see :func:`unescape`."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, place, role, text`` of a log ``conv_id, place, seq, kind, role, text``.

    ``place`` orders the messages of a conversation. A message is the text of its last
    ``message``, ``edit`` or ``regenerate`` event, with all later deltas in order of ``seq``
    (ties by text) added; its role is the last one given. Null texts are empty, a null kind is
    a message, null places come first, and unknown kinds raise an error.
    """
    kind = F.coalesce("kind", F.lit("message"))
    known = F.when(kind.isin(*EVENT_KINDS), kind).otherwise(F.raise_error(F.concat(F.lit("unknown event: "), kind)))
    order = ["seq", F.coalesce("text", F.lit(""))]
    message = Window.partitionBy("conv_id", "place")
    since = message.orderBy(*[F.desc(c) if isinstance(c, str) else c.desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events.select("conv_id", "place", "seq", "role", "text", known.alias("kind"))
        .withColumn("later_starts", F.coalesce(F.count(F.when(F.col("kind") != "delta", 1)).over(since), F.lit(0)))
        .groupBy("conv_id", "place")
        .agg(
            F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
            F.array_sort(
                F.collect_list(
                    F.when(
                        (F.col("later_starts") == 0) & (F.col("kind") != "regenerate"),
                        F.struct("seq", F.coalesce("text", F.lit("")).alias("text")),
                    )
                )
            ).alias("parts"),
        )
        .select("conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), F.array_join("parts.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """Each message in the template's form: ``conv_id, place, formatted, loss_start, loss_length``.

    A conversation's training text is its messages' ``formatted`` in order of ``place``.
    Control strings inside roles and texts are escaped. The loss mask covers ``loss_length``
    code points from ``loss_start`` (from 0) on: the text of an assistant's message, else none.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    text = escape(F.col("text"))
    trained = F.col("role") == TRAINED_ROLE
    return messages.select(
        "conv_id",
        "place",
        F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE)).alias("formatted"),
        F.when(trained, F.length(role) + len(OPEN) + 1).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(text)).otherwise(0).alias("loss_length"),
    )


def parse(rendered: DataFrame) -> DataFrame:
    """Role, text and trained text of each rendered message, read from its formatted form."""
    body = F.col("formatted").substr(F.lit(len(OPEN) + 1), F.length("formatted") - len(OPEN) - len(CLOSE))
    # Possessive, so that a role of any length is read in a loop and not by recursion.
    role = F.regexp_extract(body, r"(?s)^([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n", 1)
    return rendered.select(
        "*",
        unescape(role).alias("role"),
        unescape(body.substr(F.length(role) + 2, F.length(body))).alias("text"),
        unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
    )


def conversation_events(conversations: DataFrame) -> DataFrame:
    """A log with one message event for each row of ``conv_id, turn, role, text``.

    Rows are placed by turn; rows of the same turn by role and text, each a message of its own.
    """
    ties = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return conversations.select("conv_id", "turn", "role", "text", F.row_number().over(ties).alias("tie")).select(
        "conv_id", F.struct("turn", "tie").alias("place"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What rendered conversations hold, read back from their formatted text.

    One row per conversation: ``conv_id, n_turns, turns_sha256`` (of role, line break, text and
    line break of each turn), ``loss_chars, loss_sha256`` (of all text under the loss mask) and
    ``formatted_chars``. Lengths are in code points.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "text", "loss")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        parse(rendered)
        .groupBy("conv_id")
        .agg(
            F.count(F.lit(1)).alias("n_turns"),
            turns.alias("turns"),
            F.sum(F.length("loss").cast("long")).alias("loss_chars"),
            F.sum(F.length("formatted").cast("long")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            "loss_chars",
            F.sha2(F.array_join("turns.loss", ""), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations after folding and rendering; see :func:`conversation_digests`.

    Null texts and roles are empty, a null ``conv_id`` is a conversation like any other, and an
    empty table gives no rows. Other columns are ignored.
    """
    return conversation_digests(render(fold_events(conversation_events(conversations))))


def format_stored_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every stored conversation."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
