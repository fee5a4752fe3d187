"""Chat formatting that always reads back: render, reparse, compare, escape what differs."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash into everything that looks like the start of a control string: ``<|`` to ``<\|``."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation; raises ``ValueError`` if it isn't one."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(turn[1]))
        turns.append((role, unescape(turn[2])))
        at = turn.end()
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as template text, and where its own text starts and ends in it.

    The text goes in as it is. If the parser doesn't give back the same turn, the text is
    escaped, then the role too.
    """
    for name, body in ((role, text), (role, escape(text)), (_safe_role(role), escape(text))):
        rendered = f"{START}{name}\n{body}{END}\n"
        try:
            if parse(rendered) == [(role, text)]:
                start = len(START) + len(name) + 1
                return rendered, start, start + len(body)
        except ValueError:
            pass
    raise ValueError(f"no reversible form for role {role[:40]!r}")


def _safe_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render every turn for training; a conversation's text is its ``rendered`` rows joined in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows of a conversation come by
    turn, a null turn first, equal turns by role and text; null roles and texts are empty.
    Repeated rows are turns of their own; other columns are left out.

    Returns ``conv_id``, ``rendered``, and ``loss_start`` and ``loss_end``: the characters of
    ``rendered`` that the loss covers (the text of ``trained_role`` turns, else none). All rows
    of a conversation are in one partition, side by side and in order; they pass through in
    batches, so a conversation of any length needs little memory.
    """

    def run(batches):
        for batch in batches:
            out = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                rendered, start, end = render_turn(role or "", text or "")
                out.append((rendered, start, end if role == trained_role else start))
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64())], ["conv_id", "rendered", "loss_start", "loss_end"])

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, rendered string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read back what :func:`format_conversations` returned, in its order.

    Returns for each conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break,
    text, line break of every turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    mask, unescaped) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        current, state = object(), None
        for batch in batches:
            done = []
            for conv, rendered, start, end in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if conv != current:
                    if state:
                        done.append(finish(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(rendered):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                loss = unescape(rendered[start:end])
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(rendered)
            yield rows(done)
        if state:
            yield rows([finish(current, state)])

    def finish(conv, state):
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def rows(done):
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*done, strict=True)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
