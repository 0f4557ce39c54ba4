"""Tokenize documents and pack them into windows with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows at each fill level. Each document is placed at the level that
minimizes the sum of the squared counts. This keeps gaps of every size available, so most documents
fill one exactly. Each partition is tokenized and packed as a stream, in one pass and without a
shuffle.
"""

import json
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cohortflow.llm.batches import ChunkEncoder, lengths_to_offsets, iter_slices
from cohortflow.llm.columns import text_or_empty
from cohortflow.session import add_library_to_worker_path

_TOKEN_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_PIECES_PER_BATCH = 2048
_IDS_PER_PARTITION = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at token offset `start`."""

    document: Any
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.document, self.start, self.ids[:length])
        return head, Piece(self.document, self.start + length, self.ids[length:])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    max_padding: int = 4,
    max_open: int = 8192,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, returning one row per piece.

    Each document is tokenized and terminated with `end_id`. Documents longer than a window first
    fill whole windows. At the end of the input, or once `max_open` windows are open, windows with a
    gap larger than `max_padding` are filled with pieces split from the emptiest windows. Set
    `max_padding` to `window` to disable this splitting. The tokenizer defaults to
    `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.

    Each row has `doc_id`, `row_id`, the piece's `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, and `ids`, encoded as
    little-endian uint32.

    A null or empty text produces only `end_id`. Rows with null or duplicate ids are all packed and
    can be distinguished by `row_id`. Ties between fill levels go to the fullest. Rows are sorted
    within each partition, so task retries produce the same pieces. Empty input returns an empty
    DataFrame.
    """
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    definition = Path(path).read_text(encoding="utf-8")
    sorted_docs = (
        docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
        .sortWithinPartitions(F.xxhash64("doc_id"), "text")
        .withColumn(
            "first_id", F.spark_partition_id().cast("long") * _IDS_PER_PARTITION
        )
    )
    schema = StructType(
        [sorted_docs.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next((batch for batch in batches if len(batch)), None)
        if first_batch is None:
            return
        first_id = first_batch["first_id"][0].as_py()
        tokenized = _tokenize(chain([first_batch], batches), definition, end_id)
        documents = (
            Piece((document_id, row_id, len(ids)), 0, ids)
            for row_id, (document_id, ids) in enumerate(tokenized, first_id)
        )
        windows = pack_stream(documents, window, max_padding, max_open)
        for rows in batched(_iter_piece_rows(windows, first_id), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return sorted_docs.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows with `sequence_id`, padded `ids` and piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * _TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_stream(
    documents: Iterable[Piece], window: int, max_padding: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack documents in arrival order, yielding each window as soon as it is complete."""
    counts = np.zeros(window + 1, np.int64)
    open_windows: list[list[list[Piece]]] = [[] for _ in range(window)]
    for piece in documents:
        while len(piece.ids) > window:
            full_piece, piece = piece.cut(window)
            yield [full_piece]
        level = best_fill_level(counts, len(piece.ids))
        pieces = open_windows[level].pop() if level else []
        counts[level] = len(open_windows[level])
        # Copy the slice so that it doesn't keep the whole batch's token buffer in memory.
        pieces.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == window:
            yield pieces
            continue
        open_windows[level].append(pieces)
        counts[level] += 1
        if len(pieces) == 1 and counts.sum() >= max_open:
            yield from _fill_open_windows(open_windows, window, max_padding)
            counts[:], open_windows = 0, [[] for _ in range(window)]
    yield from _fill_open_windows(open_windows, window, max_padding)


def best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which placing an item minimizes the sum of squared counts.

    Level 0 means opening a new window. `counts` is indexed by fill level, from empty to full, and
    is 0 at both ends.
    """
    max_level = len(counts) - 1 - size
    from_counts = counts[: max_level + 1]
    to_counts = counts[size:]
    cost_delta = np.where(from_counts > 0, 2 * (to_counts - from_counts) + 2, np.inf)
    cost_delta[0] = 2 * to_counts[0] + 1
    cost_delta[max_level] -= 1
    return max_level - int(np.argmin(cost_delta[::-1]))


def _fill_open_windows(
    open_windows: list[list[list[Piece]]], window: int, max_padding: int
) -> Iterator[list[Piece]]:
    emptiest_first = deque(chain.from_iterable(open_windows))
    while emptiest_first:
        pieces = emptiest_first.pop()
        gap = window - sum(len(piece.ids) for piece in pieces)
        while gap > max_padding and emptiest_first:
            donor = emptiest_first[0]
            head, tail = donor.pop().cut(gap)
            pieces.append(head)
            gap -= len(head.ids)
            if len(tail.ids):
                donor.append(tail)
            elif not donor:
                emptiest_first.popleft()
        yield pieces


def _iter_piece_rows(windows: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(windows, first_id):
        offset = 0
        for (doc_id, row_id, doc_tokens), start, ids in pieces:
            yield doc_id, row_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)


def _tokenize(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[Any, np.ndarray]]:
    encode = _get_encoder(definition)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_slices(batch["text"]):
            ids, offsets = encode(texts)
            terminated_ids = np.insert(
                ids.astype(_TOKEN_DTYPE, copy=False), offsets[1:], end_id
            )
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for start, end in zip(bounds, bounds[1:]):
                yield next(doc_ids), terminated_ids[start:end]


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an encoder that maps texts to token ids and offsets.

    Each worker reuses the encoder, along with its internal cache, across tasks.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_unchunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode_batch(texts.to_pylist())
        return np.fromiter(chain.from_iterable(ids), _TOKEN_DTYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    return (
        ChunkEncoder(encode_batch)
        if _splits_at_spaces(json.loads(definition))
        else encode_unchunked
    )


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether the tokenizer is guaranteed to start a new token at each space after a word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
