"""Format conversations for training: token ids with reserved marks, a loss mask, and safe contents.

Every role and text is encoded on its own and the marks are spliced in as ids
that no text can produce, so contents can't forge a turn.  In the written form,
control strings inside contents are escaped with a backslash.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the three reserved marks are written: before a role, between role and text, after a text.
MARKS = ("### ", ": ", "</turn>\n")
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"
#: Neighbouring turns are digested together up to about this size.
PIECE_BYTES = 1 << 14

_CONTROL = re.compile(r"\\|###|:|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|:|</turn>)")


def escape(content: str) -> str:
    """Put a backslash before every control string and backslash."""
    return _CONTROL.sub(lambda found: "\\" + found[0], content)


def unescape(content: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPED.sub(r"\1", content)


class ChatTokenizer:
    """A byte-level vocabulary with three reserved ids after its last one."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.first_mark = self.tokenizer.get_vocab_size(with_added_tokens=True)

    @staticmethod
    @cache
    def shared(path: str) -> "ChatTokenizer":
        return ChatTokenizer(path)

    def encode(self, contents: list[str]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast([escape(c) for c in contents], add_special_tokens=False)
        return [np.array(c.ids, dtype=np.int32) for c in coded]

    def decode(self, ids: np.ndarray) -> str:
        """The written form of ids without marks."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def write(self, ids: np.ndarray) -> str:
        """The whole written form, marks included."""
        marks = np.flatnonzero(ids >= self.first_mark)
        parts, begin = [], 0
        for at in marks.tolist():
            parts += [self.decode(ids[begin:at]), MARKS[ids[at] - self.first_mark]]
            begin = at + 1
        return "".join([*parts, self.decode(ids[begin:])])

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Roles and texts, read back from the ids."""
        marks = np.flatnonzero(ids >= self.first_mark).reshape(-1, 3)
        return [
            (unescape(self.decode(ids[a + 1 : b])), unescape(self.decode(ids[b + 1 : c]))) for a, b, c in marks.tolist()
        ]


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids and loss mask of every turn, from ``conv_id``, ``turn``, ``role``, ``text``.

    A conversation is the rows of its ``conv_id`` in the order of ``place``, so its
    length isn't limited by what fits into one row.  Turns are ordered by ``turn``
    (null first), then role and text; repeated rows are kept.  Null roles and texts
    count as empty, a null ``conv_id`` is one more conversation.  The mask covers
    exactly the tokens of assistant texts.
    """
    path = tokenizer_file or default_tokenizer_file()
    keys = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges deal out a long conversation, too; the start of a text is enough to cut them.
    dealt = keys.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "role", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer.shared(path)
        mark = np.arange(3, dtype=np.int32) + tokenizer.first_mark
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            ids, masks = [], []
            for role, head, body in zip(roles, tokenizer.encode(roles), tokenizer.encode(texts), strict=True):
                ids.append(np.concatenate([mark[:1], head, mark[1:2], body, mark[2:]]))
                mask = np.zeros(len(ids[-1]), dtype=bool)
                mask[len(head) + 2 : -1] = role == LEARNED_ROLE
                masks.append(mask)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "place", "input_ids", "loss_mask"],
            )

    id_type = dict(keys.dtypes)["conv_id"]
    return placed.mapInArrow(encode, f"conv_id {id_type}, place long, input_ids array<int>, loss_mask array<boolean>")


def read_back(formatted: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of formatted conversations, from their ids and masks alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` all text under the loss mask.

    Turns are decoded wherever they are, and neighbours joined into pieces; only the
    digests go through a conversation in order, piece by piece.
    """
    path = tokenizer_file or default_tokenizer_file()
    id_type = dict(formatted.dtypes)["conv_id"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer.shared(path)
        for batch in batches:
            convs, places = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, pieces = [], []
            for i, (ids, mask) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                ids = np.asarray(ids.values)
                turns = tokenizer.read(ids)
                said = "".join(f"{role}\n{text}\n" for role, text in turns).encode("utf-8", "surrogatepass")
                learned = unescape(tokenizer.decode(ids[np.asarray(mask.values.cast(pa.int8())) > 0]))
                # Places that follow each other within a conversation have no turn between them.
                if not (i and convs[i] == convs[i - 1] and places[i] == places[i - 1] + 1 and len(pieces[-1][2]) < PIECE_BYTES):
                    rows.append(i)
                    pieces.append([places[i], 0, bytearray(), 0, bytearray(), 0])
                piece = pieces[-1]
                piece[1] += len(turns)
                piece[2] += said
                piece[3] += len(learned)
                piece[4] += learned.encode("utf-8", "surrogatepass")
                piece[5] += len(tokenizer.write(ids))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64())
            columns = [pa.array([bytes(v) if kind == pa.binary() else v for v in (piece[k] for piece in pieces)], kind) for k, kind in enumerate(kinds)]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["conv_id", "place", "n_turns", "said", "loss_chars", "learned", "formatted_chars"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

        def finished(done: list[list], id_kind: pa.DataType) -> pa.RecordBatch:
            rows = [(conv, n, said.hexdigest(), chars, learned.hexdigest(), size) for conv, n, said, chars, learned, size in done]
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate((id_kind, *kinds))], names=names)

        open_one, id_kind = [], None
        for batch in batches:
            id_kind = batch.schema.field(0).type
            for conv, _, n, said, chars, learned, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if not open_one or open_one[-1][0] != conv:
                    open_one.append([conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                row = open_one[-1]
                row[1] += n
                row[2].update(said)
                row[3] += chars
                row[4].update(learned)
                row[5] += size
            if len(open_one) > 1:
                yield finished(open_one[:-1], id_kind)
                open_one = open_one[-1:]
        if open_one:
            yield finished(open_one, id_kind)

    pieces = formatted.select("conv_id", "place", "input_ids", "loss_mask").mapInArrow(
        decode, f"conv_id {id_type}, place long, n_turns long, said binary, loss_chars long, learned binary, formatted_chars long"
    )
    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)
