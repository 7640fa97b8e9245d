"""Conversations as token ids with a loss mask.

A conversation begins with ``<s>``. A user's turn stands between ``[INST]`` and
``[/INST]``; an assistant's turn follows as it is and ends with ``</s>``. A turn
of any other role has its role between ``[ROLE]`` and ``[/ROLE]`` first and ends
with ``</s>`` too. These control strings are reserved ids outside the
vocabulary, spliced between texts that are encoded on their own, so no text can
produce one. So that the same holds for the formatted text, a control string
that a text contains gets a backslash behind its first character; one that has
backslashes there already gets another.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import received, send, text_blocks
from liftoff.llm.token_counts import PRE_TOKENS

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
BEGIN, END, USER, USER_END, ROLE, ROLE_END = range(len(CONTROLS))
_INSIDE = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROLS))
#: Ids of a row, beyond which a conversation goes on in a further row.
ROW_IDS = 1 << 20


def escape(text: str) -> str:
    return _INSIDE.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _INSIDE.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


class ChatTokenizer:
    """A byte-level vocabulary with the control strings as the ids behind it; it travels to the workers as plain data."""

    def __init__(self, ranks: bytes):
        self.ranks, self.encoding = ranks, None
        self.first_control = max(int(line.split()[1]) for line in ranks.splitlines()) + 1

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoding": None}

    def _ready(self) -> tiktoken.Encoding:
        if self.encoding is None:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            self.encoding = tiktoken.Encoding("chat", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        return self.encoding

    def encode(self, text: str) -> list[int]:
        return self._ready().encode_ordinary(escape(text))

    def decode(self, ids: np.ndarray) -> str:
        """The formatted text of ids without control ids; ``unescape`` gives the original."""
        return self._ready().decode_bytes(ids.tolist()).decode()


def chat_tokenizer(turns: DataFrame, ranks_file: str) -> Broadcast:
    """The tokenizer of a tiktoken rank file, read here and sent to the workers."""
    with open(ranks_file, "rb") as f:
        return send(turns.sparkSession, ChatTokenizer(f.read()))


def format_conversations(turns: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """(conv_id, part, input_ids, loss_mask): one row for each conversation of ``turns`` (conv_id, turn, role, text).

    The mask covers the texts of assistants. Turns come in the order of
    ``turn``, those of one number by role and text; repeated rows are turns of
    their own. A NULL text or role counts as empty, and turns without conv_id
    form one conversation. A conversation of over ``ROW_IDS`` ids goes on in
    rows of higher ``part``. Rows leave each task by conversation and part.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    base = received(tokenizer).first_control

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, 3):
            ids = [received(tokenizer).encode(t) for t in batch.column(3).to_pylist()]
            yield batch.set_column(3, "ids", pa.array(ids, pa.list_(pa.int32())))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, part, segments, size = None, -1, [], 0

        def row() -> pa.RecordBatch:
            lengths = np.array([len(s) for s, _ in segments])
            ends = np.cumsum(lengths)
            learned = np.array([m for _, m in segments])
            steps = np.zeros(ends[-1] + 1, dtype=np.int32)  # +1 where a learned text begins and -1 where it ends
            np.add.at(steps, (ends - lengths)[learned], 1)
            np.add.at(steps, ends[learned], -1)
            ids, mask = np.concatenate([s for s, _ in segments]).astype(np.int32), np.cumsum(steps[:-1]) > 0
            return pa.RecordBatch.from_arrays(
                [pa.array([open_id], id_arrow), pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))],
                ["conv_id", "part", "input_ids", "loss_mask"],
            )

        control = lambda *which: (np.array([base + w for w in which], dtype=np.int32), False)
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for conv, role, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                if part < 0 or conv != open_id:
                    if segments:
                        yield row()
                    open_id, part, segments, size = conv, 0, [control(BEGIN)], 1
                elif size > ROW_IDS:
                    yield row()
                    part, segments, size = part + 1, [], 0
                text = ids.values.to_numpy()
                size += len(text) + 4
                if role == "user":
                    segments += [control(USER), (text, False), control(USER_END)]
                elif role == "assistant":
                    segments += [(text, True), control(END)]
                else:
                    name = np.array(received(tokenizer).encode(role or ""), dtype=np.int32)
                    segments += [control(ROLE), (name, False), control(ROLE_END), (text, False), control(END)]
        if segments:
            yield row()

    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        encode, f"conv_id {id_type}, turn {turns.schema['turn'].dataType.simpleString()}, role string, ids array<int>"
    )
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(assemble, f"conv_id {id_type}, part int, input_ids array<int>, loss_mask array<boolean>")


def parse_turns(ids: np.ndarray, first_control: int) -> Iterator[tuple[str | np.ndarray, np.ndarray]]:
    """(role, ids of the text) of each turn of a row; a role other than the two fixed ones comes as ids."""
    marks = np.flatnonzero(ids >= first_control)
    kinds = ids[marks] - first_control
    i = int(len(marks) > 0 and kinds[0] == BEGIN)
    start = i
    while i < len(marks):
        if kinds[i] == USER:
            yield "user", ids[marks[i] + 1 : marks[i + 1]]
            i += 2
        elif kinds[i] == ROLE:
            yield ids[marks[i] + 1 : marks[i + 1]], ids[marks[i + 1] + 1 : marks[i + 2]]
            i += 3
        else:
            yield "assistant", ids[start : marks[i]]
            i += 1
        start = marks[i - 1] + 1


def summarize_formatted(formatted: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Reads conversations back from the rows of ``format_conversations``, in their order.

    Gives (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): digests of all turns (role, line end, text, line end) and
    of the text under the mask, without escapes, and the length of the
    formatted text. Digests run on from row to row, so no conversation is held
    whole.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, now = received(tokenizer), None
        base, widths = chat.first_control, np.array([len(c) for c in CONTROLS])
        for batch in batches:
            done = []
            finished = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
            for conv, part, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                if part == 0:
                    if now:
                        done.append(finished(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(ids, base):
                    role = role if isinstance(role, str) else unescape(chat.decode(role))
                    now[1] += 1
                    now[2].update(f"{role}\n{unescape(chat.decode(text))}\n".encode())
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                for a, b in edges.reshape(-1, 2):
                    learned = unescape(chat.decode(ids[a:b]))
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += int(widths[ids[ids >= base] - base].sum()) + len(chat.decode(ids[ids < base]))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types(batch), strict=True)], names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(finished(now), types(batch), strict=True)], names)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    return formatted.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
