"""Conversations as training text, formatted relationally.

A conversation's turns are collected as sorted structs.  An aggregation over the
array merges neighbouring turns of one role under one header, and all pieces are
joined to one text, by Spark expressions alone.  ``loss`` is the mask of what training
should learn, the texts of the assistant, as lengths of stretches to skip and to learn.

    <|user|>first text<|&|>second text<|assistant|>answer<|end|>

``<``, ``[`` and ``&`` in texts and roles are written as character references,
so no control string of this or another template can come from a text, and
reading back gives the original turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Signs and what stands for them; the ampersand comes first when writing and last when reading.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lsqb;"))
#: In roles only, so that a role can't end its own header.
ROLE_ESCAPE = ("|", "&vert;")
LEARNED_ROLE = "assistant"
#: No role gives this header, as its ampersand would be written as a reference.
SAME_ROLE, END = "<|&|>", "<|end|>"
#: Turns that one aggregation merges; it copies its result with each turn, so that long conversations are cut.
TURNS_AT_ONCE = 500


def escaped(text: Column) -> Column:
    for sign, reference in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(reference))
    return text


def unescaped(text: str) -> str:
    for sign, reference in (ROLE_ESCAPE, *reversed(ESCAPES)):
        text = text.replace(reference, sign)
    return text


def _merged(turns: Column) -> Column:
    """The sorted turns as an array of (header, body, learned); a turn that goes on with the last role has a short header."""

    def add(done: Column, turn: Column) -> Column:
        named = F.concat(F.lit("<|"), F.replace(escaped(turn["role"]), *map(F.lit, ROLE_ESCAPE)), F.lit("|>"))
        piece = F.struct(
            F.when(turn["role"] == done["role"], F.lit(SAME_ROLE)).otherwise(named).alias("header"),
            escaped(turn["text"]).alias("body"), (turn["role"] == LEARNED_ROLE).alias("learned"),
        )
        return F.struct(turn["role"].alias("role"), F.array_append(done["pieces"], piece).alias("pieces"))

    def part(start: Column) -> Column:
        none = F.array().cast("array<struct<header:string,body:string,learned:boolean>>")
        before = F.struct(F.get(turns, start - 1)["role"].alias("role"), none.alias("pieces"))
        return F.aggregate(F.slice(turns, start + 1, F.lit(TURNS_AT_ONCE)), before, add, lambda done: done["pieces"])

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(turns) - 1, F.lit(TURNS_AT_ONCE)), part))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` (lengths in code points to ``skip`` and to ``learn``) per conversation.

    ``turns`` has columns conv_id, turn, role and text.  Rows are taken by turn,
    null first; rows with the same turn follow by role and text, and repeated rows
    all count.  Null texts and roles count as empty.  An empty table gives an empty
    result.  A conversation is one text in the result, so it must fit into a task.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
    pieces = collected.select("conv_id", _merged(F.col("turns")).alias("pieces"))
    mask = F.transform("pieces", lambda p: F.struct(
        (F.length(p["header"]) + F.when(p["learned"], 0).otherwise(F.length(p["body"]))).alias("skip"),
        F.when(p["learned"], F.length(p["body"])).otherwise(0).alias("learn"),
    ))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "")
    return pieces.select("conv_id", F.concat(text, F.lit(END)).alias("formatted"), mask.alias("loss"))


def learned_text(formatted: str, loss: list) -> str:
    """All text under the loss mask, unescaped."""
    out, at = [], 0
    for part in loss:
        at += part["skip"] + part["learn"]
        out.append(unescaped(formatted[at - part["learn"] : at]))
    return "".join(out)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns, role = [], ""
    for piece in formatted.removesuffix(END).split("<|")[1:]:
        name, _, text = piece.partition("|>")
        if f"<|{name}|>" != SAME_ROLE:
            role = unescaped(name)
        turns.append((role, unescaped(text)))
    return turns


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats the conversations, reads them back, and returns counts and digests of what was read.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed;
    ``loss_sha256`` covers the texts that training learns.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, formatted, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"], strict=True):
                found = read_turns(formatted)
                listed = "".join(f"{role}\n{text}\n" for role, text in found)
                learned = learned_text(formatted, loss)
                digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (listed, learned)]
                out.append((key, len(found), digests[0], len(learned), digests[1], len(formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(turns).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
