"""Chat formatting with any template, and the spans that it gives each turn.

A template is a black box that renders a list of turns. Rendering one turn
more and comparing with the output before shows what that turn added. A
template that changes earlier output when a turn is added is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

WINDOW = 8  # turns rendered together at most, by templates free of context
PROBE = "\ue000"  # stands for a turn's text, to find where the template puts it
BATCH = 2_000

_CONTROL = re.compile(r"<(\\*/?s>)|\[(\\*/?INST\])")
_ESCAPED = re.compile(r"<\\(\\*/?s>)|\[\\(\\*/?INST\])")
_TURN = re.compile(r"<s>\[INST\]((?:[^\\\n]|\\.)*)\n(.*)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """Take control strings out of a text: each gets a backslash after its
    first character, as does one that has backslashes there already."""
    return _CONTROL.sub(lambda m: f"<\\{m[1]}" if m[1] else f"[\\{m[2]}", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda m: f"<{m[1]}" if m[1] else f"[{m[2]}", text)


def free_of_context(template: Template) -> Template:
    """Declare that what a template adds for a turn depends on that turn alone,
    so long conversations need not be rendered from their beginning."""
    template.free_of_context = True
    return template


@free_of_context
def marked_turns(turns: list[Turn]) -> str:
    """Each turn as <s>[INST]role, a line break, text, [/INST]</s>."""
    return "".join(f"<s>[INST]{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n{escape(text)}[/INST]</s>" for role, text in turns)


def read_turn(piece: str) -> Turn:
    """Role and text of what `marked_turns` made of one turn."""
    role, text = _TURN.fullmatch(piece).groups()
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(text)


class TurnSpans:
    """Feeds one conversation to a template turn by turn.

    A template sees all turns up to the one added, so the time grows with the
    square of a conversation's length. One that is declared `free_of_context`
    sees at most WINDOW turns, which takes time in proportion to the length.
    """

    def __init__(self, template: Template):
        self.template, self.window = template, WINDOW if getattr(template, "free_of_context", False) else None
        self.turns: list[Turn] = []
        self.output = template([]) if self._takes_none() else ""
        self.piece = ""

    def _takes_none(self) -> bool:
        try:
            self.template([])
        except Exception:  # templates may raise errors of their own
            return False
        return True

    def add(self, turn: Turn) -> tuple[str, int, int, bool]:
        """What the turn added to the output, where its text begins and ends
        in that, and whether the output before it changed."""
        rewritten = False
        if len(self.turns) == self.window:
            self.turns = self.turns[-1:]
            self.output = self.template(self.turns)
            rewritten = not self.output.endswith(self.piece)
        before = self.output
        self.output = self.template([*self.turns, turn])
        start = len(before)
        if not self.output.startswith(before):
            rewritten = True
            start = next((i for i, (x, y) in enumerate(zip(before, self.output, strict=False)) if x != y), min(len(before), len(self.output)))
        self.piece = self.output[start:]
        probed = self.template([*self.turns, (turn[0], PROBE)])
        at = probed.rfind(PROBE)
        after = len(probed) - at - len(PROBE)
        self.turns.append(turn)
        return self.piece, max(at - start, 0), len(self.piece) - after, rewritten


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One row per turn, in order within each conversation and partition:
    conv_id, turn, role, formatted, text_start, text_end, in_loss, rewrites.

    A conversation's output is its `formatted` pieces joined in order; the
    code points text_start to text_end of a piece are the turn's text.
    in_loss marks turns of the role to learn from. rewrites marks turns at
    which the template changed what it had rendered before. Null roles and
    texts count as empty, null turns come first, equal turn numbers are
    ordered by role and text, and repeated rows are turns of their own. Rows
    stream in sorted order; only templates that are not `free_of_context` need
    all earlier turns of a conversation in memory."""
    turns = (rows.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, current = None, None
        for whole in parts:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                out = []
                for conv, role, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                    if spans is None or conv != current:
                        spans, current = TurnSpans(template), conv
                    out.append((role == learn_from, *spans.add((role, text))))
                in_loss, formatted, a, b, rewrites = zip(*out, strict=True)
                yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(formatted, pa.string()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(in_loss), pa.array(rewrites)],
                                      ["conv_id", "turn", "role", "formatted", "text_start", "text_end", "in_loss", "rewrites"])

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return turns.mapInArrow(batches, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, formatted string, text_start long, text_end long, in_loss boolean, rewrites boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the output of `format_conversations` holds, read from
    the formatted text alone: conv_id, n_turns, turns_sha256 (role, line
    break, text, line break for each turn), loss_chars and loss_sha256 (all
    text under the loss mask), formatted_chars."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, state = [], None, None
        for batch in parts:
            columns = [batch.column(n).to_pylist() for n in ("conv_id", "formatted", "text_start", "text_end", "in_loss")]
            for conv, piece, a, b, in_loss in zip(*columns, strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, *state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    learnt = unescape(piece[a:b])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(piece)
            if len(done) > BATCH:
                yield table(done)
                done = []
        if state is not None:
            yield table([*done, (current, *state)])

    def table(done: list[tuple]) -> pa.RecordBatch:
        conv, n, turns, chars, loss, size = zip(*done, strict=True)
        return pa.record_batch([pa.array(conv).cast(key), pa.array(n, pa.int64()), pa.array([h.hexdigest() for h in turns]), pa.array(chars, pa.int64()), pa.array([h.hexdigest() for h in loss]), pa.array(size, pa.int64())],
                               ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    key = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    return formatted.mapInArrow(batches, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
