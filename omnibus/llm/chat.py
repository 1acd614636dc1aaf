"""Chat formatting whose output is proved by reading it back.

Grammar of a formatted conversation::

    conversation := turn*
    turn         := "[INST]" text "[/INST]"              a user's turn
                  | "[ROLE]" role "[/ROLE]" text "</s>"  any other role
                  | text "</s>"                          an assistant's turn

Every turn is rendered, parsed again and compared with its source.  Where text holds control
strings and so comes back changed, a backslash is put behind their first character (one more
where there are some already), until the parser returns the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import map_arrow

_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST|ROLE)\]|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST|ROLE)\]|/?s>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, begin, end) of each turn; the range is the text's place in ``formatted``."""
    turns, at = [], 0

    def until(mark: str, start: int) -> int:
        end = formatted.find(mark, start)
        if end < 0:
            raise ValueError(f"no {mark} after character {start}")
        return end

    while at < len(formatted):
        role, begin, mark = "assistant", at, "</s>"
        if formatted.startswith("[INST]", at):
            role, begin, mark = "user", at + 6, "[/INST]"
        elif formatted.startswith("[ROLE]", at):
            begin = until("[/ROLE]", at) + 7
            role = unescape(formatted[at + 6:begin - 7])
        end = until(mark, begin)
        turns.append((role, unescape(formatted[begin:end]), begin, end))
        at = end + len(mark)
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text lies in it."""
    attempt = text
    for _ in range(3):
        if role == "user":
            out = f"[INST]{attempt}[/INST]"
        elif role == "assistant":
            out = f"{attempt}</s>"
        else:
            out = f"[ROLE]{escape(role)}[/ROLE]{attempt}</s>"
        try:
            turns = parse(out)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return out, *turns[0][2:]
        attempt = escape(attempt)
    raise ValueError("a turn can't be read back")


def formatted(conversations: DataFrame) -> DataFrame:
    """Render every turn: ``conv_id``, ``turn``, ``rendered``, and the range under the loss mask.

    A conversation's formatted text is its ``rendered`` values in turn order.  ``loss_start`` and
    ``loss_end`` bound the characters of an assistant's text in ``rendered`` and are null for
    other roles.  Null texts and roles count as empty; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [r or "" for r in batch["role"].to_pylist()]
            rows = [format_turn(r, t or "") for r, t in zip(roles, batch["text"].to_pylist())]
            loss = [(a, b) if r == "assistant" else (None, None) for r, (_, a, b) in zip(roles, rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([r[0] for r in rows], pa.string()),
                 pa.array([x[0] for x in loss], pa.int64()), pa.array([x[1] for x in loss], pa.int64())],
                ["conv_id", "turn", "rendered", "loss_start", "loss_end"])
    return map_arrow(conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"), run,
                     "conv_id long, turn long, rendered string, loss_start long, loss_end long")


def digests(turns: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold, one row per conversation.

    ``turns_sha256`` covers role and text of each turn, a line feed after either;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.  Turns with equal
    numbers follow in the order of their text, null numbers first.  Rows stream through sorted by
    conversation, so a conversation of any length needs no more memory than one batch.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, None

        def row() -> list:
            return [now[0], held[0], held[1].hexdigest(), held[2], held[3].hexdigest(), held[4]]

        for batch in batches:
            done = []
            for conv, text, a, b in zip(*(batch[c].to_pylist() for c in ("conv_id", "rendered", "loss_start", "loss_end"))):
                if now != (conv,):
                    if now:
                        done.append(row())
                    now, held = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    held[0] += 1
                    held[1].update(f"{role}\n{said}\n".encode())
                if a is not None:
                    learned = unescape(text[a:b])
                    held[2] += len(learned)
                    held[3].update(learned.encode())
                held[4] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema)

    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return map_arrow(ordered, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
