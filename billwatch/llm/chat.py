"""Format conversations so that every assistant turn is a training example of its own.

An example is one reply with all preceding turns as context, and only the reply is
trained on.  A conversation is first formatted once, a row for each turn; then each
reply's example is written out, from the conversation's start to that reply, and the
loss covers ``loss_start`` to ``loss_end``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

OPEN, MIDDLE, CLOSE = "<turn ", ">", "</turn>\n"


def escape(text: Column) -> Column:
    """Rewrite the characters that marks are made of, so that no text can hold a mark."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def format_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each turn: conversation, ``position`` (from 0), ``start`` and ``formatted``.

    ``start`` counts the characters of the conversation before this turn.  Assistant
    turns are examples: they have an ``example`` number, and the loss covers
    ``loss_start`` to ``loss_end`` of the conversation.  Null roles and texts are
    empty; turns with equal numbers are ordered by role and text, null numbers first.
    """
    given = df.select(F.col(f"`{conversation}`").alias(conversation), F.col(f"`{turn}`").alias("_turn"),
                      F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("_role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    order = Window.partitionBy(conversation).orderBy("_turn", "_role", "_text").rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(OPEN), escape(F.col("_role")), F.lit(MIDDLE))
    body = escape(F.col("_text"))
    reply = F.col("_role") == "assistant"
    rows = given.select(conversation, "_turn", "_role", "_text", head.alias("_head"), F.concat(head, body, F.lit(CLOSE)).alias("formatted"))
    rows = rows.withColumns({
        "position": F.count("*").over(order) - 1, "_replies": F.count(F.when(reply, 1)).over(order),
        "start": F.sum(F.length("formatted").cast("long")).over(order) - F.length("formatted")})
    return rows.select(conversation, "position", "start", "formatted", F.when(reply, F.col("_replies") - 1).alias("example"),
                       F.when(reply, F.col("start") + F.length("_head")).alias("loss_start"),
                       F.when(reply, F.col("start") + F.length("formatted") - len(CLOSE)).alias("loss_end"))


def _in_context(formatted: DataFrame, conversation: str) -> DataFrame:
    """Every reply, and a last turn that is none, with all turns up to it as one ``text``.

    ``_since`` is the length of the preceding reply's text, which this one repeats.
    """
    order = Window.partitionBy(conversation).orderBy("position")
    rows = formatted.withColumns({
        "_turns": F.collect_list("formatted").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_since": F.coalesce(F.max("loss_end").over(order.rowsBetween(Window.unboundedPreceding, -1)) + len(CLOSE), F.lit(0)),
        "_last": F.lead("position").over(order).isNull()})
    return rows.where("example is not null or _last").withColumn("text", F.array_join("_turns", "")).drop("_turns", "_last")


def example_texts(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Write out each example: context and reply as one ``text``, with its loss span.

    The output has every context once for each later reply.
    """
    return _in_context(formatted, conversation).where("example is not null").select(
        conversation, "example", "loss_start", "loss_end", "text")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Write out all examples, read them back and digest each conversation and its trained texts.

    Turns after the last reply are read from a text of the whole conversation, without loss.
    ``formatted_chars`` counts all these texts.  Only what a text adds to the one before is
    digested, in order, so a conversation of any length needs little memory.
    """
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def done() -> list:
            return [now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]]

        for batch in batches:
            out = []
            for key, added, reply, chars in zip(*[c.to_pylist() for c in batch.columns]):
                if now != (key,):
                    if now:
                        out.append(done())
                    now, state = (key,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for turn in added.split(CLOSE)[:-1]:
                    role, body = turn[len(OPEN):].split(MIDDLE, 1)
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                if reply is not None:
                    reply = unescape(reply)
                    state[2] += len(reply)
                    state[3].update(reply.encode())
                    state[5] += 1
                state[4] += chars
            yield rows(out)
        if now:
            yield rows([done()])

    key_type = formatted.select(conversation).schema
    schema = key_type.add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add(
        "loss_sha256", "string").add("formatted_chars", "long").add("n_examples", "long")
    text = F.col("text")
    given = _in_context(formatted, conversation).select(
        conversation, "position", text.substr(F.col("_since") + 1, F.length(text)).alias("added"),
        text.substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")).alias("reply"), F.length(text).alias("chars"))
    given = given.repartition(conversation).sortWithinPartitions(conversation, "position").drop("position")
    arrow = to_arrow_schema(schema)

    def rows(out: list) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return given.mapInArrow(run, schema)
