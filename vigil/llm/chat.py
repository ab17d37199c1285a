"""Conversations as training texts under a token budget.

Each turn is ``<s>role``, a line break, the text and ``</s>``. Such control strings
inside a text get a backslash, which reading takes away again. A conversation that
exceeds the budget becomes several windows: running sums of the turns' tokens choose
spans of whole turns. Every window starts with the system turn and a little history,
repeated so that the model has context; repeated turns are outside the loss mask, so
each assistant text is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.encoding import load_encoder

TARGET_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*)(/?s>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?s>)")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def format_windows(turns: DataFrame, tokenizer_path: str, budget: int, history: int, conversation_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conversation, window, repeated, text, loss, n_tokens``: one row per training text.

    ``repeated`` counts the turns at the start that an earlier window has already. ``loss`` lists the
    character spans to learn: the assistant texts of the new turns. A window stays within ``budget`` tokens
    unless a single turn exceeds it with the system turn; no turn is ever cut. At most ``history`` turns are
    repeated, and only while they fill less than a quarter of the budget.

    Turns go by number, null first, then role and text; repeated rows are turns of their own. A null role or
    text is empty, and a line break in a role becomes a space. Null conversation ids form one conversation.
    The rows of a conversation leave together and in order.
    """
    kind = turns.schema[conversation_col].dataType.simpleString()
    rows = (turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                         F.translate(F.coalesce(F.col(role_col), F.lit("")), "\n", " ").alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        found: list[dict] = []
        state: _Window | None = None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                roles = part["role"].to_pylist()
                bodies = [escape(t) for t in part["text"].to_pylist()]
                shown = [f"<s>{escape(r)}\n{b}</s>" for r, b in zip(roles, bodies)]
                sizes = [len(ids) for ids in encoder(shown)]
                for conversation, role, body, text, size in zip(part["conversation"].to_pylist(), roles, bodies, shown, sizes):
                    if state is None or state.conversation != conversation:
                        if state:
                            found.append(state.row())
                        state = _Window(conversation, 0, [], budget)
                    turn = (text, size, role, len(text) - len(body) - 4)
                    if state.turns[state.repeated:] and state.tokens + size > budget:
                        found.append(state.row())
                        state = state.following(history, size)
                    state.add(turn)
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=shape)
                    found = []
        if state:
            yield pa.RecordBatch.from_pylist([state.row()], schema=shape)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    conversation = pa.string() if kind == "string" else pa.int64()
    shape = pa.schema([("conversation", conversation), ("window", pa.int64()), ("repeated", pa.int64()),
                       ("text", pa.string()), ("loss", pa.list_(span)), ("n_tokens", pa.int64())])
    kind = "string" if kind == "string" else "long"
    return rows.withColumn("conversation", F.col("conversation").cast(kind)).mapInArrow(
        windows, f"conversation {kind}, window long, repeated long, text string, "
                 "loss array<struct<start:long,end:long>>, n_tokens long")


class _Window:
    """The turns of the window that is being filled, as (shown text, tokens, role, start of the body)."""

    def __init__(self, conversation: object, number: int, repeated: list[tuple], budget: int,
                 system: tuple | None = None) -> None:
        self.conversation, self.number, self.budget, self.system = conversation, number, budget, system
        self.turns, self.repeated = list(repeated), len(repeated)
        self.tokens = sum(t[1] for t in repeated)

    def add(self, turn: tuple) -> None:
        if not self.turns and self.number == 0 and turn[2] == "system":
            self.system = turn
        self.turns.append(turn)
        self.tokens += turn[1]

    def following(self, history: int, size: int) -> _Window:
        """The next window, which must have room for a turn of ``size`` tokens."""
        system = [self.system] if self.system else []
        room = min(self.budget // 4, self.budget - size - sum(t[1] for t in system))
        context: list[tuple] = []
        for turn in reversed(self.turns[-history:] if history else []):
            room -= turn[1]
            if room < 0 or turn is self.system:
                break
            context.insert(0, turn)
        return _Window(self.conversation, self.number + 1, system + context, self.budget, self.system)

    def row(self) -> dict:
        at, loss = 0, []
        for k, (text, _, role, body) in enumerate(self.turns):
            if k >= self.repeated and role == TARGET_ROLE:
                loss.append({"start": at + body, "end": at + len(text) - 4})
            at += len(text)
        return {"conversation": self.conversation, "window": self.number, "repeated": self.repeated,
                "text": "".join(t[0] for t in self.turns), "loss": loss, "n_tokens": self.tokens}


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows say of each conversation, as digests.

    ``conversation, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. ``windows`` must
    come straight from ``format_windows``, or be partitioned by conversation and sorted by window.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n_turns, loss_chars, chars, turns, loss = None, 0, 0, 0, None, None

        def row() -> dict:
            return {"conversation": current, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                    "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        for batch in batches:
            found = []
            for window in batch.to_pylist():
                if turns is None or window["conversation"] != current:
                    if turns is not None:
                        found.append(row())
                    current, n_turns, loss_chars, chars = window["conversation"], 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                chars += len(window["text"])
                for role, text in read_turns(window["text"])[window["repeated"]:]:
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in window["loss"]:
                    text = unescape(window["text"][span["start"]:span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=shape)
        if turns is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=shape)

    kind = windows.schema["conversation"].dataType.simpleString()
    shape = pa.schema([("conversation", pa.string() if kind == "string" else pa.int64()), ("n_turns", pa.int64()),
                       ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                       ("formatted_chars", pa.int64())])
    return windows.mapInArrow(digests, f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
