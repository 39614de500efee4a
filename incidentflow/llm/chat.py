"""Chat transcripts rebuilt from event logs and rendered as training text.

A log holds what happened in conversations: messages, pieces of text streamed onto them,
edits and regenerations. Folding a conversation's events in order gives its final messages.
They are rendered with marked turns; what looks like a mark inside a text is escaped and
comes back unchanged. The assistant's texts are listed as spans, for the training loss.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What opens and closes a turn of each role; any other role is named in its mark.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>> ", " <</SYS>>")}
NAMED = ("[TURN {}] ", " [/TURN]")
MARK = r"/?INST\]|/?s>|<SYS>>|</SYS>>|TURN |/TURN\]"
TO_ESCAPE = re.compile(rf"([\[<])(\\*)({MARK})")
ESCAPED = re.compile(rf"([\[<])(\\*)\\({MARK})")
TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|<<SYS>> (.*?) <</SYS>>|\[TURN (\S*)\] (.*?) \[/TURN\]", re.DOTALL)
NO_ROLE = "-"


def escape(text: str) -> str:
    """``text`` with a backslash inside everything that looks like a mark."""
    return TO_ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(messages: list[tuple[str | None, str]]) -> tuple[str, list[dict[str, int]]]:
    """The training text of (role, text) messages, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        named = NO_ROLE if role is None else "%2D" if role == NO_ROLE else quote(role, safe="")
        before, after = MARKS.get(role) or (NAMED[0].format(named), NAMED[1])
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(before), "length": len(body)})
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str | None, str]]:
    """The messages that ``render`` was given."""
    found = []
    for match in TURN.finditer(formatted):
        kind = match.lastindex
        if kind == 5:
            role = None if match[4] == NO_ROLE else unquote(match[4])
        else:
            role = ("user", "assistant", "system")[kind - 1]
        found.append((role, unescape(match[kind])))
    return found


def fold(events: Iterator[dict]) -> list[tuple[str | None, str]]:
    """The final (role, text) messages of one conversation's events, which come in order.

    ``message`` adds one; ``delta`` appends text to the last message of that number, ``edit``
    replaces its text, and ``regenerate`` empties it and drops the messages after it. Events
    about a message that is not there add it.
    """
    messages: list[list] = []
    places: defaultdict[int | None, list[int]] = defaultdict(list)
    for event in events:
        text, own = event["text"] or "", places[event["message"]]
        # A place counts until its message is dropped; another may stand there since.
        while own and (own[-1] >= len(messages) or messages[own[-1]][0] != event["message"]):
            own.pop()
        at = own[-1] if own else None
        if event["event"] == "message" or at is None:
            own.append(len(messages))
            messages.append([event["message"], event["role"], [text]])
        elif event["event"] == "delta":
            messages[at][2].append(text)
        elif event["event"] == "edit":
            messages[at][2] = [text]
        elif event["event"] == "regenerate":
            messages[at][2] = [text]
            del messages[at + 1 :]
        else:
            raise ValueError(f"unknown event {event['event']!r}")
    return [(role, "".join(parts)) for _, role, parts in messages]


def transcripts(log: DataFrame) -> DataFrame:
    """A row per conversation of ``log`` (conv_id, seq, event, message, role, text): conv_id,
    ``formatted`` and ``loss_spans`` (start and length in characters).

    Null texts are empty. Events of one ``seq`` are taken by role, then text; null numbers come
    first. Rows without a conv_id make one conversation.
    """
    columns = ["conv_id", "seq", "event", "message", "role", "text"]
    ordered = log.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
    span = pa.struct([("start", pa.int32()), ("length", pa.int32())])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, list]]:
        current, events = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if events and row["conv_id"] != current:
                    yield current, *render(fold(events))
                    events = []
                current = row["conv_id"]
                events.append(row)
        if events:
            yield current, *render(fold(events))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text, spans in conversations(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([text]), pa.array([spans], pa.list_(span))], ["conv_id", "formatted", "loss_spans"]
            )

    return ordered.withColumns({"conv_id": F.col("conv_id").cast("long")}).mapInArrow(
        write, "conv_id long, formatted string, loss_spans array<struct<start:int,length:int>>"
    )


def digests(rendered: DataFrame) -> DataFrame:
    """What the rendered text and its loss spans hold when read back, as counts and SHA-256."""
    from hashlib import sha256

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = parse(text)
                learnt = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in row["loss_spans"])
                whole = "".join(f"{role or ''}\n{said}\n" for role, said in turns)
                rows.append((row["conv_id"], len(turns), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rendered.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
