"""Formatting conversations for training, with the span of each turn and a loss mask.

A template is a black box from messages to text. It is rendered for one more turn at a
time; what the new output adds to the one before is that turn's span. A template that
changes earlier text when a turn is added is noticed by the same comparison. Rendering the
turn with a marker for its text shows where the text lies, which the loss mask covers for
the assistant. All earlier turns are rendered each time, unless the template is declared to
be :func:`append_only`.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame

Template = Callable[[list[tuple[str, str]]], str]

FORMATTED = (
    "conv_id long, turn_no long, role string, formatted string, kept_chars long, "
    "loss_start long, loss_end long, rewrites_history boolean"
)
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)

#: Turns after which an append-only template is tried with the latest ones, and how many those are.
LONG_HISTORY = 32
SHORT_HISTORY = 4

#: Private-use characters; one that no text held contains stands for a turn's text when its place is looked for.
MARKERS = (range(0xE000, 0xF900), range(0xF0000, 0xFFFFE))

_CONTROL = re.compile(r"\\|<(?=/?turn>)")
_TURN = re.compile(r"<turn>((?:\\.|[^\\\n])*)\n((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` with a backslash before each backslash and each turn mark."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def append_only(template: Template) -> Template:
    """Declare that ``template`` never changes earlier text, and that what a turn adds depends on few turns before it."""
    template.append_only = True
    return template


@append_only
def turn_template(messages: list[tuple[str, str]]) -> str:
    """``<turn>role``, a new line, the text and ``</turn>`` for each message, control strings escaped."""
    return "".join(
        f"<turn>{escaped(role).replace(chr(10), chr(92) + 'n')}\n{escaped(text)}</turn>\n" for role, text in messages
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The messages that :func:`turn_template` wrote."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


class IncrementalRendering:
    """Renders a conversation turn by turn, keeping a short history if the template is append-only."""

    def __init__(self, template: Template) -> None:
        self.template = template
        self.append_only = getattr(template, "append_only", False)
        self.history: list[tuple[str, str]] = []
        self.output = template([])
        self.dropped = 0
        self.patience = LONG_HISTORY
        self.begun = False

    def _marker(self, role: str) -> str:
        held = [self.output, role, *(part for message in self.history for part in message)]
        return next(mark for mark in map(chr, chain(*MARKERS)) if not any(mark in part for part in held))

    def add(self, role: str, text: str) -> tuple[str, int, int, int, bool]:
        """The text after the kept characters, their number, the place of the turn's text in it, and whether earlier text changed."""
        output = self.template([*self.history, (role, text)])
        common = len(self.output) if output.startswith(self.output) else len(os.path.commonprefix([output, self.output]))
        rewrites = common < len(self.output)
        kept = common if self.begun else 0
        marker = self._marker(role)
        before, _, after = self.template([*self.history, (role, marker)]).partition(marker)
        start, end = len(before) - kept, len(output) - len(after) - kept
        kept += self.dropped
        if self.append_only and len(self.history) >= self.patience and not rewrites:
            recent = self.history[-SHORT_HISTORY:]
            shorter, added = self.template(recent), self.template([*recent, (role, text)])
            if added.startswith(shorter) and added[len(shorter) :] == output[common:]:
                self.dropped += len(output) - len(added)
                self.history, output = recent, added
            else:
                self.patience *= 2
        added_text = output[kept - self.dropped :] if kept >= self.dropped else output
        self.history.append((role, text))
        self.output, self.begun = output, True
        return added_text, kept, start, end, rewrites


def format_conversations(conversations: DataFrame, template: Template = turn_template) -> DataFrame:
    """Each turn's part of the formatted conversation, and the mask of what counts for the loss.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn;
    other columns are ignored. Returns a row per turn, in order within one partition:
    ``turn_no`` from 0, ``role``, ``formatted`` (what follows the first ``kept_chars``
    characters of the output so far), ``loss_start`` and ``loss_end`` (where an assistant's
    text lies in ``formatted``, else null) and ``rewrites_history`` (whether the template
    changed earlier text, from ``kept_chars`` on). Null roles and texts count as empty. Turns with
    equal or null numbers follow their role and text; rows without a conv_id form one
    conversation.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turn_no, rendering = object(), 0, None
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"].astype(object), frame["role"], frame["text"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if conv_id != current:
                    current, turn_no, rendering = conv_id, 0, IncrementalRendering(template)
                role = role or ""
                formatted, kept, start, end, rewrites = rendering.add(role, text or "")
                mask = (start, end) if role == "assistant" else (None, None)
                rows.append((conv_id, turn_no, role, formatted, kept, *mask, rewrites))
                turn_no += 1
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in FORMATTED.split(", ")], dtype=object)

    return (
        conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(run, FORMATTED)
    )


class _Digest:
    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: float, end: float) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if not pd.isna(start):
            text = unescaped(formatted[int(start) : int(end)])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)

    def row(self, conv_id: int | None) -> tuple:
        turns, loss = self.turns.hexdigest(), self.loss.hexdigest()
        return conv_id, self.n_turns, turns, self.loss_chars, loss, self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read :func:`format_conversations` back, as written with :func:`turn_template`, one row per conversation.

    ``turns_sha256`` covers role, new line, text, new line of every turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        current, digest = None, None
        for frame in frames:
            rows = []
            columns = (frame[name] for name in ("conv_id", "turn_no", "formatted", "loss_start", "loss_end"))
            for conv_id, turn_no, text, start, end in zip(*columns, strict=True):
                if turn_no == 0:
                    rows += [digest.row(current)] if digest else []
                    current, digest = None if pd.isna(conv_id) else int(conv_id), _Digest()
                digest.add(text, start, end)
            yield pd.DataFrame(rows, columns=names, dtype=object)
        yield pd.DataFrame([digest.row(current)] if digest else [], columns=names, dtype=object)

    return formatted.mapInPandas(run, DIGESTS)
