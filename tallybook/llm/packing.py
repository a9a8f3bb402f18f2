"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition, so tokens are never shuffled and the order of a data mix is preserved.
Task memory is bounded by the open bins plus one Arrow batch, and a failed task can simply be retried.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.llm.tokens import ID_BYTES, Encoder
from tallybook.scale.sizing import estimate_size_bytes

SEQUENCE_COLUMNS = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, piece int, start long, length long, offset long>>
"""
# Every partition ends with a few partially filled bins, so smaller input partitions are coalesced.
MIN_STREAM_BYTES = 4 << 20
# Tokenizing takes about ten times the memory of the text, so batches are split down to about this size.
MAX_BATCH_BYTES = 12 << 20
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A chunk of a tokenized document: `number` is its index and `start` its token offset within the document."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Up to `limit` open bins, indexed by free space. Bit s of a bitset is set if some bin has exactly s tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[list[Piece]]] = defaultdict(list)
        self._spaces = self._count = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to the best-fitting bin, or a new one if none has room. Yield any bin closed as a result."""
        if self._spaces >> piece.length:
            free_space, pieces = self._take_tightest(piece.length)
        else:
            free_space, pieces = self._capacity, []
        pieces.append(piece)
        free_space -= piece.length
        self._by_space[free_space].append(pieces)
        self._spaces |= 1 << free_space
        self._count += 1
        if free_space == 0 or self._count > self._limit:
            yield self._take_tightest(0)[1]

    def close(self) -> Iterator[list[Piece]]:
        """Close and yield the remaining open bins, fullest first."""
        while self._count:
            yield self._take_tightest(0)[1]

    def _take_tightest(self, min_space: int) -> tuple[int, list[Piece]]:
        candidate_bits = self._spaces >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        pieces = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._count -= 1
        return free_space, pieces


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int, look_ahead: int
) -> Iterator[list[Piece]]:
    """Pack a stream into bins. Each batch of `look_ahead` pieces is placed longest first; 1 keeps the input order."""
    bins = OpenBins(capacity, open_bins)
    for batch in _batched(pieces, look_ahead):
        for piece in sorted(batch, key=lambda piece: -piece.length):
            yield from bins.place(piece)
    yield from bins.close()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 2048,
    look_ahead: int = 4096,
) -> DataFrame:
    """Return one row per packed sequence of at most `capacity` tokens: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers. `tokenizer_file` is a `tokenizers` JSON file on the driver.
    `end_id` is appended to every document. A document is split only if it exceeds `capacity`, in which case every
    piece but the first fills a whole sequence.

    A null or empty text produces just `end_id`, and texts are never truncated. Every row is packed, including
    duplicates and rows with a null `doc_id`. Pieces of equal length are placed in input order. Other columns are
    ignored, and empty input gives empty output.
    """
    if min(capacity, open_bins, look_ahead) < 1:
        raise ValueError("capacity, open_bins and look_ahead must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(SEQUENCE_COLUMNS)
    arrow_schema = to_arrow_schema(schema)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in chain.from_iterable(map(_split_batch, batches)):
            encoder = encoder or Encoder(tokenizer_json)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield from _split_document(doc_id, ids.as_py() + end_id_bytes, capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_best_fit(
            tokenize_to_pieces(batches), capacity, open_bins, look_ahead
        )
        numbered_bins = enumerate(bins, start=TaskContext.get().partitionId() << 32)
        for batch in _batched(numbered_bins, SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(*numbered_bin) for numbered_bin in batch], arrow_schema
            )

    n_partitions = min(estimate_size_bytes(docs) // MIN_STREAM_BYTES + 1, 2**31 - 1)
    return (
        docs.select("doc_id", "text")
        .coalesce(n_partitions)
        .mapInArrow(pack_partition, schema)
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`, `ids`."""
    ids = F.col("ids").substr(
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    if batch.nbytes <= MAX_BATCH_BYTES or batch.num_rows == 1:
        return [batch]
    return _split_batch(batch[: batch.num_rows // 2]) + _split_batch(
        batch[batch.num_rows // 2 :]
    )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    n_tokens, start = len(ids) // ID_BYTES, 0
    for piece_index, end in enumerate(
        range(n_tokens % capacity or capacity, n_tokens + 1, capacity)
    ):
        yield Piece(
            doc_id,
            piece_index,
            start,
            end - start,
            ids[start * ID_BYTES : end * ID_BYTES],
        )
        start = end


def _build_sequence(sequence_id: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        offset += piece.length
    ids = b"".join(piece.ids for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": ids,
        "pieces": piece_metadata,
    }


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch
