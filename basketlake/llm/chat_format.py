"""Chat formatting: turns of a conversation become one training string with a loss mask.

Each turn is written as ``<s>[ROLE]role[/ROLE]text</s>``. Control strings that occur inside a
role or a text are broken by a backslash after their first character, and backslashes are
doubled, so no text can open or close a turn and every text can be read back exactly.

The strings are assembled column by column: segment lengths give cumulative offsets, and NumPy
scatters all headers and contents into one preallocated buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean, ragged, slices, text_bytes
from basketlake.session import table_path

OPEN, ROLE_END, CLOSE = "<s>[ROLE]", "[/ROLE]", "</s>"
# Strings with a meaning in this template or in common instruction templates.
CONTROL = r"(<)(/?s>|/?unk>|\|)|(\[)(/?ROLE\]|/?INST\])"
TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(ROLE_END) + "(.*?)" + re.escape(CLOSE), re.DOTALL)

FORMATTED = "conv_id bigint, part int, formatted string, loss_starts array<bigint>, loss_ends array<bigint>"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escape(column: pa.Array) -> pa.Array:
    doubled = pc.replace_substring(pc.fill_null(column, ""), "\\", "\\\\")
    return pc.replace_substring_regex(doubled, CONTROL, r"\1\3\\\2\4")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all formatted turns end to end, and the offset of each turn in them."""
    fixed = [np.frombuffer(s.encode(), np.uint8) for s in (OPEN, ROLE_END, CLOSE)]
    columns = [text_bytes(roles), text_bytes(texts)]
    n = len(roles)
    lengths = np.empty((n, 5), np.int64)
    for k, marker in zip((0, 2, 4), fixed):
        lengths[:, k] = len(marker)
    for k, (_, offsets) in zip((1, 3), columns):
        lengths[:, k] = np.diff(offsets)
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, marker in zip((0, 2, 4), fixed):
        out[starts[:, k, None] + np.arange(len(marker))] = marker
    for k, (data, _) in zip((1, 3), columns):
        out[ragged(starts[:, k], lengths[:, k])] = data
    return out, np.append(starts[:, 0], len(out))


def _format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for batch in slices(batches, "text"):
        ids = batch.column("conv_id").to_pylist()
        roles, texts = escape(batch.column("role")), escape(batch.column("text"))
        data, offsets = assemble(roles, texts)
        heads = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
        # The mask counts characters: those of each turn's markers, role and text.
        text_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        before = len(OPEN) + len(ROLE_END) + pc.utf8_length(roles).to_numpy(zero_copy_only=False)
        ends = np.cumsum(before + text_chars + len(CLOSE))
        spans = np.column_stack((ends - len(CLOSE) - text_chars, ends - len(CLOSE)))
        learn = pc.fill_null(pc.equal(batch.column("role"), "assistant"), False).to_numpy(zero_copy_only=False)
        parts, loss = [], []
        for lo, hi in zip(heads, [*heads[1:], len(ids)]):
            part = part + 1 if ids[lo] == last else 0
            last = ids[lo]
            parts.append(part)
            loss.append((spans[lo:hi] - (ends[lo - 1] if lo else 0))[learn[lo:hi]])
        bounds = pa.array(offsets[[*heads, len(ids)]], pa.int32())
        text = pa.StringArray.from_buffers(len(heads), bounds.buffers()[1], pa.py_buffer(data))
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[k] for k in heads], pa.int64()), pa.array(parts, pa.int32()), text,
             pa.array([x[:, 0] for x in loss], pa.list_(pa.int64())),
             pa.array([x[:, 1] for x in loss], pa.list_(pa.int64()))],
            ["conv_id", "part", "formatted", "loss_starts", "loss_ends"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training string per conversation, with the character spans that carry loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by turn, then role, then text (nulls first), so repeated turns have a defined order.
    Null roles and texts count as empty; turns without a conversation id form one conversation.
    The text of assistant turns carries loss. A very long conversation comes in several rows,
    numbered by ``part`` and cut between turns, so a task never holds more than a slice of it.
    """
    return (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(lean(_format_batches), FORMATTED))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted string."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current, done = None, []

    def finished():
        conv, turns, whole, learned, loss, chars = current
        return {"conv_id": conv, "n_turns": turns, "turns_sha256": whole.hexdigest(), "loss_chars": learned,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] == 0:
                done += [finished()] if current else []
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["formatted"]
            for role, content in parse_turns(text):
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
            for lo, hi in zip(row["loss_starts"], row["loss_ends"]):
                content = unescape(text[lo:hi])
                current[3] += len(content)
                current[4].update(content.encode())
            current[5] += len(text)
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if current:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and checksums of each formatted conversation, read back from its training string.

    They let a training job prove that formatting kept every turn: ``turns_sha256`` covers role and
    text of all turns, ``loss_sha256`` the text under the loss mask. The parts of a conversation
    follow each other in one partition, so the checksums are built up part by part.
    """
    return format_conversations(turns).mapInArrow(lean(_digest_batches), DIGESTS)


def format_conversation_table(spark, source_dir: str) -> DataFrame:
    """Digests of the formatted ``conversations`` table."""
    return conversation_digests(spark.read.parquet(table_path(source_dir, "conversations")))
