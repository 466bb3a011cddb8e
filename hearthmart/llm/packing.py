"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of windows open and assigns each document to the tightest fit.
If no window has room, the fullest one is emitted and a new one is opened. Only windows still open at the
end of a partition are shuffled: a second pass merges them across partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_size,
    map_batches,
    map_groups,
)
from hearthmart.llm.token_ids import ID_TYPE, encoder_for
from hearthmart.sources.storage import materialize

_BYTES_PER_TOKEN = ID_TYPE.itemsize
_PIECE_SCHEMA = (
    "doc_id: long, doc_tokens: long, start: long, length: long, offset: long"
)
_SEQUENCE_SCHEMA = f"token_ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"

# Large blocks have proportionally fewer distinct words to tokenize.
_BLOCK_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 128
_PARTITIONS_PER_MERGE = 64


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to ``length`` tokens, and each document ends with ``end_id``.

    A document is split only if it is longer than a sequence, or to fill a window that would otherwise be
    emitted with more than ``max_padding`` unused positions.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if min(self.length, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "A layout needs a positive length and an open window, and no negative padding"
            )


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // _BYTES_PER_TOKEN

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split after at most ``length`` tokens. The head is copied so it doesn't keep a long document in memory."""
        head = self._replace(
            ids=memoryview(bytes(self.ids[: length * _BYTES_PER_TOKEN]))
        )
        return head, self._replace(
            start=self.start + head.length, ids=self.ids[length * _BYTES_PER_TOKEN :]
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        self.pieces.append(head)
        self.free -= head.length
        return remainder

    def as_row(self) -> tuple[bytes, list[tuple]]:
        piece_metadata, offset = [], 0
        for piece in self.pieces:
            piece_metadata.append(
                (piece.doc_id, piece.doc_tokens, piece.start, piece.length, offset)
            )
            offset += piece.length
        return b"".join(piece.ids for piece in self.pieces), piece_metadata


class BestFitPacker:
    """Best-fit bin packer that keeps its open ``windows`` sorted fullest first."""

    def __init__(self, config: PackingConfig, most_windows: int):
        self.layout = config
        self.most_windows = most_windows
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add ``piece`` and yield any windows closed as a result."""
        while piece.length:
            index = bisect_left(self.windows, piece.length, key=attrgetter("free"))
            if index < len(self.windows):
                window = self.windows.pop(index)
            elif (
                len(self.windows) < self.most_windows
                or piece.length >= self.layout.length
            ):
                window = Window(self.layout.length)
            elif self.windows[0].free > self.layout.max_padding:
                window = self.windows.pop(0)
            else:
                yield self.windows.pop(0)
                continue
            piece = window.take(piece)
            if window.free:
                insort(self.windows, window, key=attrgetter("free"))
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, filling the fullest from the emptiest so only the last can exceed ``max_padding``."""
        while self.windows:
            window = self.windows.pop(0)
            while self.windows and window.free > self.layout.max_padding:
                donor, free_before = self.windows[-1], window.free
                remainder = window.take(donor.pieces.pop())
                donor.free += free_before - window.free
                if remainder.length:
                    donor.pieces.append(remainder)
                if not donor.pieces:
                    self.windows.pop()
            yield window


def _pack_partition(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[tuple]:
    packer = BestFitPacker(config, config.open_windows)
    for piece in pieces:
        yield from ((*window.as_row(), False) for window in packer.place(piece))
    yield from (
        (*window.as_row(), window.free > config.max_padding)
        for window in packer.windows
    )


def _repack_underfilled(
    underfilled: pa.RecordBatch, config: PackingConfig
) -> list[tuple]:
    """Unpack underfilled windows and repack their pieces, longest first."""
    pieces = []
    for window in underfilled.sort_by("sequence_id").to_pylist():
        for piece in window["pieces"]:
            ids = memoryview(window["token_ids"])[piece["offset"] * _BYTES_PER_TOKEN :][
                : piece["length"] * _BYTES_PER_TOKEN
            ]
            pieces.append(
                Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)
            )
    packer = BestFitPacker(config, len(underfilled))
    closed = [
        window
        for piece in sorted(pieces, key=lambda piece: -piece.length)
        for window in packer.place(piece)
    ]
    return [window.as_row() for window in (*closed, *packer.drain())]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into one row per sequence: a unique ``sequence_id``, unpadded ``token_ids`` and ``pieces``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Each piece records its ``doc_id``, the document's
    token count (``doc_tokens``), its ``start`` in the document, its ``length`` and its ``offset`` in the
    sequence. Every token belongs to exactly one piece.

    Null or empty text produces only the end token. Rows are not deduplicated, and only ``doc_id`` and
    ``text`` are read. Both passes are materialized, so a task retry can't drop or duplicate a piece.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        end_token = config.end_id.to_bytes(_BYTES_PER_TOKEN, "little")
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                encoder_for(tokenizer_json.value).encode(batch["text"]),
            ):
                yield Piece(
                    doc_id,
                    len(ids) // _BYTES_PER_TOKEN + 1,
                    0,
                    memoryview(ids + end_token),
                )

    def pack(batches: Batches) -> Iterator[Columns]:
        rows = _pack_partition(tokenize_documents(batches), config)
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield dict(zip(("token_ids", "pieces", "is_leftover"), zip(*batch_rows)))

    packed = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        pack,
        f"{_SEQUENCE_SCHEMA}, is_leftover boolean",
    )
    merge_key = f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE} AS merge"
    packed = materialize(
        packed.selectExpr(
            "2 * monotonically_increasing_id() AS sequence_id", "*", merge_key
        )
    )
    merged = map_groups(
        packed.filter("is_leftover"),
        "merge",
        lambda rows: _repack_underfilled(rows, config),
        _SEQUENCE_SCHEMA,
    )
    merged = materialize(
        merged.selectExpr("2 * monotonically_increasing_id() + 1 AS sequence_id", "*")
    )
    return packed.filter("NOT is_leftover").select(merged.columns).unionByName(merged)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    ids = F.expr(
        f"substring(token_ids, int({_BYTES_PER_TOKEN} * offset + 1), int({_BYTES_PER_TOKEN} * length))"
    )
    return sequences.selectExpr(
        "sequence_id", "inline(pieces)", "token_ids"
    ).withColumn("token_ids", ids)
