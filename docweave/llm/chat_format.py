"""Chat turns as training text.

A turn is a list of typed parts: text, or an image, an audio clip or a document
that is attached by reference. A visitor writes the parts in order, text
escaped and attachments as placeholders, and notes each attachment's reference,
its place and the number of tokens that the placeholder stands for.

Every turn becomes one row, so a conversation of any length never has to fit
into one value. Control strings start with `<|`. Inside text, `<|` is written
`<\\|` and a backslash is doubled, so text can never end a turn or start one,
and reading back gives the original.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,reference:string,size:double>>"
# Tokens that stand for one unit of an attachment: a megapixel, a second, a page.
TOKENS_PER_UNIT = {"image": 1280.0, "audio": 25.0, "document": 800.0}
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*)<\|end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")
_FORMATTED = (
    "conv_id long, turn long, role string, formatted string, loss_start long, loss_end long, "
    "attachments array<struct<kind:string,reference:string,position:long,tokens:long>>, attachment_tokens long"
)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text)


class PartVisitor:
    """Writes the parts of one turn; add a `visit_<kind>` method to support a further kind."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.last = ""
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_document)(part)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)
        self.last = piece[-1:] or self.last

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        # A control string may also begin in one text and go on in the next.
        self.write("\\" + text if self.last == "<" and text.startswith("|") else text)

    def attach(self, part: dict, kind: str) -> None:
        tokens = math.ceil((part["size"] or 0.0) * TOKENS_PER_UNIT[kind])
        self.attachments.append({"kind": kind, "reference": part["reference"], "position": self.length, "tokens": tokens})
        self.write(f"<|{kind}|>")

    def visit_image(self, part: dict) -> None:
        self.attach(part, "image")

    def visit_audio(self, part: dict) -> None:
        self.attach(part, "audio")

    def visit_document(self, part: dict) -> None:
        self.attach(part, "document")


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per turn with its text in the template, its loss span and its attachments.

    `turns` has conv_id, turn and role, and either `parts` (see PARTS) or
    `text`, which then is the only part. `loss_start` and `loss_end` enclose,
    in code points of `formatted`, what a model learns to write: the content of
    turns of `learned_role`; other turns have an empty span. Attachment
    positions count from the start of `formatted`. Null roles, texts and parts
    are empty; a part of unknown kind is treated as a document. Other columns
    are not read.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in turns.columns else F.array(
        F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).alias("reference"), F.lit(None).alias("size"))).cast(PARTS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                visitor = PartVisitor()
                for part in row["parts"] or []:
                    if part:
                        visitor.visit(part)
                role = row["role"] or ""
                opening = f"<|turn|>{escape(role).replace(chr(10), chr(92) + 'n')}\n"
                start = len(opening)
                for attachment in visitor.attachments:
                    attachment["position"] += start
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "role": role,
                    "formatted": f"{opening}{''.join(visitor.pieces)}<|end|>\n",
                    "loss_start": start, "loss_end": start + visitor.length * (role == learned_role),
                    "attachments": visitor.attachments,
                    "attachment_tokens": sum(x["tokens"] for x in visitor.attachments),
                })
            schema = schema or pa.schema([
                ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
                ("loss_start", pa.int64()), ("loss_end", pa.int64()),
                ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()),
                                                    ("position", pa.int64()), ("tokens", pa.int64())]))),
                ("attachment_tokens", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", parts.alias("parts")).mapInArrow(write, _FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments leave no text."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(_PLACEHOLDER.sub("", content))


class _Digest:
    """Running checksums of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(_PLACEHOLDER.sub("", formatted[loss_start:loss_end]))
        self.turns += 1
        self.chars += len(formatted)
        self.loss_chars += len(learned)
        self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        self.loss.update(learned.encode("utf-8", "surrogatepass"))

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current = None
    for batch in batches:
        done = []
        for row in batch.select(["conv_id", "formatted", "loss_start", "loss_end"]).to_pylist():
            if current is None or row["conv_id"] != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Digest(row["conv_id"])
            current.add(row["formatted"], row["loss_start"], row["loss_end"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its formatted turns.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    `turns_sha256` covers role, newline, text, newline of each turn, and the
    loss columns the text inside the loss spans, unescaped. Turns are read in
    the order of `turn`, a missing number first and equal numbers by their
    text. A conversation streams through its task turn by turn.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "formatted")
    return ordered.mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
