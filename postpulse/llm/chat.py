"""Formatting conversations for training with any chat template.

A template is a function from a list of ``(role, text)`` turns to one string.
It is treated as a black box: the operator renders the conversation one turn at
a time and compares each output with the one before. What was added is the new
turn's span. An output that does not begin with the one before shows a template
that rewrites history, for which no such spans exist.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

TURN_START, TEXT_START, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
# The first character of a control string, of this template or of other common ones, and the signs that escape it.
_REST = r"(?=\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\])"
CONTROL = re.compile(r"([<\[])(~*)" + _REST)
ESCAPED = re.compile(r"([<\[])~(~*)" + _REST)


def escape(text: str) -> str:
    """Make control strings in a text harmless: each gets one ``~`` more than it has."""
    return CONTROL.sub(r"\1~\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: every turn between marks, with control strings inside roles and texts escaped."""
    return "".join(f"{TURN_START}{escape(role)}{TEXT_START}{escape(text)}{TURN_END}\n" for role, text in turns)


def turn_spans(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and each turn's span in it; no spans if the template rewrites history."""
    before, spans = template([]), []
    for n in range(1, len(turns) + 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), None
        spans.append((len(before), len(now)))
        before = now
    return before, spans


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """``conv_id``, ``formatted``, ``rewrites_history`` and ``spans`` (role, start, end of each turn) per conversation.

    Rows are taken by ``turn``; rows with the same turn follow in the order of
    role and text. A null turn comes first; null roles and texts are empty; rows
    without ``conv_id`` form one conversation. A conversation is one output
    string, so its turns meet in one task.
    """
    spans = "array<struct<role:string,start:int,end:int>>"

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for turns in batch["turns"]:
                turns = [(turn["role"], turn["text"]) for turn in turns]
                text, found = turn_spans(turns, template)
                rows.append((text, found is None, [{"role": role, "start": a, "end": b}
                                                   for (role, _), (a, b) in zip(turns, found or [])]))
            yield batch[["conv_id"]].join(pd.DataFrame(rows, columns=["formatted", "rewrites_history", "spans"], index=batch.index))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .mapInPandas(render, f"conv_id long, formatted string, rewrites_history boolean, spans {spans}"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``turns`` (role, text, trained) as read from the default template's output.

    ``trained`` marks the turns under the loss mask: those of the assistant.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = []
            for text, spans in zip(batch["formatted"], batch["spans"]):
                read = []
                for span in spans:
                    role, _, said = text[span["start"] + len(TURN_START):span["end"] - len(TURN_END) - 1].partition(TEXT_START)
                    read.append({"role": unescape(role), "text": unescape(said), "trained": unescape(role) == "assistant"})
                turns.append(read)
            yield batch[["conv_id", "formatted"]].assign(turns=turns)

    return formatted.mapInPandas(parse, "conv_id long, formatted string, turns array<struct<role:string,text:string,trained:boolean>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    turns = read_back(format_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t.trained), lambda t: t.text), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
