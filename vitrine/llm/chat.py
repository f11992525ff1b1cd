"""Chat conversations as training windows of limited size.

Prefix sums of turn tokens choose turn-aligned spans.  Every window starts
with the conversation's system turn, repeats a little of what came before, and
goes on with new turns.  The loss mask covers the new assistant turns only, so
each assistant text is a target exactly once.

The template marks each turn with its role.  Control strings inside texts are
escaped, so a text can never open or close a turn, and parsing a window gives
the turns back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import WORD

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this or other chat templates read as control strings.
CONTROL = re.compile(r"<\\*(\||/?s>)|\[\\*/?(INST|SYS)\]|<\\*</?SYS>>")
ESCAPED = re.compile(r"<\\+(\||/?s>)|\[\\+/?(INST|SYS)\]|<\\+</?SYS>>")


def escape(text: str) -> str:
    """``text`` with one more backslash behind the first character of every control string."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class Turn(NamedTuple):
    role: str | None
    text: str
    tokens: int

    def formatted(self) -> tuple[str, int, int]:
        """The marked turn, and where its body with the closing mark starts and ends."""
        head = f"{OPEN}{'-' if self.role is None else escape('+' + self.role)}{BODY}"
        body = f"{escape(self.text)}{CLOSE}"
        return head + body, len(head), len(head) + len(body)


def parse_window(text: str) -> list[tuple[str | None, str]]:
    """The (role, text) turns of a formatted window."""
    turns = []
    for part in text.split(OPEN)[1:]:
        role, _, body = part.partition(BODY)
        turns.append((None if role == "-" else unescape(role[1:]), unescape(body.removesuffix(CLOSE))))
    return turns


WINDOW = """conv_id long, segment long, window int, repeated int, text string, n_tokens long,
            loss array<struct<start: int, stop: int>>"""


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 2, segment_turns: int = 1000,
                   conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                   tokens: Column | None = None) -> DataFrame:
    """Format conversations, one row per turn, into windows of at most ``budget`` tokens.

    Returns ``conv_id``, ``segment`` and ``window`` (their order), ``repeated``
    (how many leading turns repeat earlier ones), the formatted ``text``,
    ``n_tokens`` and ``loss``, the spans of ``text`` to learn from.

    - ``tokens`` counts a turn's tokens; by default its words.
    - A window holds whole turns.  A turn that exceeds the budget with its
      system turn is not cut or dropped: it has a window of its own.
    - The system turn is the first turn of the conversation if its role is
      ``system``.  Up to ``history`` further turns are repeated while at least
      half of the budget remains for new ones.
    - Conversations are cut every ``segment_turns`` turn numbers, so that the
      longest is spread over many tasks; the first window after a cut repeats
      history like any other.
    - A null text is an empty one, a null role stays null.  Turns without a
      number come first.  Rows equal in number are ordered by role and text,
      and repeated rows are turns like any others.  Rows without a conversation
      id form one conversation.  An empty table gives no windows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = F.coalesce(F.col(turn_col).cast("long"), F.lit(-1).cast("long"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), number.alias("turn"), F.col(role_col).alias("role"),
                        text.alias("text"), F.coalesce(tokens if tokens is not None else F.regexp_count(
                            text, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens"))
    own = F.floor(F.greatest("turn", F.lit(0)) / segment_turns)
    rows = rows.withColumn("segment", own).withColumn("context", F.lit(0))
    # What a later segment needs of earlier ones: the last turns before the cut, and the system turn.
    tail = (rows.where(F.pmod("turn", F.lit(segment_turns)) >= segment_turns - history)
            .withColumn("segment", F.col("segment") + 1).withColumn("context", F.lit(1)))
    later = rows.where("segment > 0").select("conv_id", "segment").distinct()
    opening = (rows.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "tokens", F.col("segment").alias("own"))).alias("t"))
               .select("conv_id", "t.*").where("role = 'system'"))
    first = (opening.join(later.withColumnRenamed("conv_id", "same"), F.col("conv_id").eqNullSafe(F.col("same")) & (F.col("segment") > F.col("own")))
             .drop("same", "own").withColumn("context", F.lit(2)))
    parts = rows.unionByName(tail).unionByName(first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        key, windows = None, None
        for batch in batches:
            for conv, segment, context, role, body, n in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "segment", "context", "role", "text", "tokens"))):
                if windows is None or (conv, segment) != key:
                    done += windows.close() if windows else []
                    key, windows = (conv, segment), _Windows(conv, segment, budget, history)
                done += windows.add(Turn(role, body, n), context)
                if len(done) >= 500:
                    yield _window_batch(done)
                    done = []
        yield _window_batch(done + (windows.close() if windows else []))

    return (parts.repartition("conv_id", "segment")
            .sortWithinPartitions("conv_id", "segment", F.desc("context"), "turn", "role", "text")
            .mapInArrow(run, WINDOW))


class _Windows:
    """Cuts one segment's turns, given in order, into windows; holds one window at a time."""

    def __init__(self, conv: int | None, segment: int, budget: int, history: int):
        self.key, self.budget, self.history = (conv, segment), budget, history
        self.system: Turn | None = None
        self.recent: list[Turn] = []
        self.fresh: list[Turn] = []
        self.head: list[Turn] = []
        self.total = self.head_total = self.number = self.seen = 0

    def add(self, turn: Turn, context: int) -> list[tuple]:
        if context:
            if context == 2 and self.system is None:
                self.system = turn
            elif context == 1:
                self.recent = [*self.recent, turn][-self.history:] if self.history else []
            return []
        out = []
        if self.fresh and self.total + turn.tokens > self.budget:  # prefix sum over the window's turns
            out = self.close()
        if not self.fresh:
            self._open(turn)
        self.fresh.append(turn)
        self.total += turn.tokens
        if self.seen == 0 and turn.role == "system" and self.key[1] == 0:
            self.system = turn
        self.seen += 1
        return out

    def _open(self, turn: Turn) -> None:
        self.head = [self.system] if self.system else []
        self.total = sum(t.tokens for t in self.head)
        past: list[Turn] = []
        for old in reversed(self.recent):
            if old is self.system or self.total + old.tokens + turn.tokens > self.budget or \
                    self.total + old.tokens > self.budget // 2:
                break
            past.insert(0, old)
            self.total += old.tokens
        self.head += past

    def close(self) -> list[tuple]:
        if not self.fresh:
            return []
        text, loss, size = [], [], 0
        for i, turn in enumerate([*self.head, *self.fresh]):
            marked, start, stop = turn.formatted()
            if i >= len(self.head) and turn.role == "assistant":
                loss.append({"start": size + start, "stop": size + stop})
            text.append(marked)
            size += len(marked)
        row = (*self.key, self.number, len(self.head), "".join(text), self.total, loss)
        self.recent = [*self.recent, *self.fresh][-self.history:] if self.history else []
        self.fresh, self.head, self.total, self.number = [], [], 0, self.number + 1
        return [row]


def _window_batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.list_(span))
    names = ("conv_id", "segment", "window", "repeated", "text", "n_tokens", "loss")
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=list(names))


DIGEST = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
            formatted_chars long, n_windows long"""


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation its turns, its learned text and their digests.

    Turns that a window repeats are left out, and the closing mark of a learned
    turn does not count as text.  Windows are read in order, one at a time, so
    a conversation may be of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        done: list[list] = []
        current = None
        for batch in batches:
            for conv, repeated, text, loss in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "repeated", "text", "loss"))):
                if current is None or conv != current[0]:
                    if current:
                        done.append(current)
                    current = [conv, 0, sha256(), 0, sha256(), 0, 0]
                turns = parse_window(text)[repeated:]
                current[1] += len(turns)
                for role, body in turns:
                    current[2].update(f"{role or ''}\n{body}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["stop"]].removesuffix(CLOSE))
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
                current[6] += 1
        if current:
            done.append(current)
        columns = list(zip(*[(c, n, t.hexdigest(), k, m.hexdigest(), f, w) for c, n, t, k, m, f, w in done])) or [()] * 7
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=[f.split()[0] for f in DIGEST.split(",")])

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
            .mapInArrow(run, DIGEST))
