"""Format conversations for training with a compiled chat template.

Rows are gathered by conversation with one shuffle and sorted by turn; a task
then streams through its partition and holds one conversation at a time, which
is the unit a model is trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.templates import compile_template, unescape

#: Every turn between control strings; only what an assistant says is learnt.
CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|im_end|>\n{% endfor %}")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
BATCH_CHARS = 8 << 20


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """conv_id, formatted text and the spans a model is trained on, one row per conversation.

    Rows of a conversation are taken by turn, equal turns by role and text;
    null roles and texts are empty, and rows without an id form one
    conversation.  Spans are start and end in characters.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def build(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, spans = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, pa.list_(span))],
                                          names=["conv_id", "formatted", "learnt"])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))
        done, size = [], 0
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            text, marked = write(messages=[{"role": role or "", "text": said or ""} for _, role, said in own])
            done.append((conv_id, text, [{"start": i, "end": j} for i, j in marked]))
            size += len(text)
            if size > BATCH_CHARS:
                yield build(done)
                done, size = [], 0
        if done:
            yield build(done)

    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(render, "conv_id long, formatted string, learnt array<struct<start: long, end: long>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``CHAT_TEMPLATE`` was rendered from."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text, both read back from formatted conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, learnt in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "learnt"))):
                turns = read_turns(text)
                said = "".join(unescape(text[s["start"]:s["end"]]) for s in learnt)
                rows.append((conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(said), sha256(said.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=pa.schema(
                    [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

    return formatted.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
