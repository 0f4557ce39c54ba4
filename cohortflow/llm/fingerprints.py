"""Fingerprint documents with invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph digest is inserted into three cells of a small table. Subtracting the tables of two
versions cancels out all shared paragraphs. The difference is decoded by peeling: a pure cell (one
with a single digest) reveals its digest, and removing that digest from its other cells exposes more
pure cells. If peeling stalls, both tables are rebuilt with twice as many cells. Paragraphs are
hashed in Spark, so only digests reach Python, where building and peeling are vectorized per batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import lengths_to_offsets
from cohortflow.llm.columns import (
    unique_column_name,
    stripped,
    text_or_empty,
    with_struct_fields,
    with_column_evaluated_once,
)
from cohortflow.session import add_library_to_worker_path

_NUM_SUBTABLES = 3
_CELL_DTYPE = np.dtype([("digest", "<u8"), ("check", "<u4"), ("count", "<i4")])
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, cells int"

# Entries in a batch of tables, as parallel arrays of table indices, digests and signs.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def paragraph_digests(text: Column | str, separator: str = "\n") -> Column:
    """Return the distinct XXH64 hashes of a text's paragraphs, after trimming whitespace."""
    paragraphs = F.transform(F.split(text_or_empty(text), separator), stripped)
    return F.array_distinct(
        F.transform(F.array_remove(paragraphs, ""), lambda p: F.xxhash64(p))
    )


def with_fingerprint(
    docs: DataFrame, cells: int = 24, separator: str = "\n", text: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column of 16 bytes per cell. `cells` must be a multiple of three.

    A text is treated as the set of its non-blank paragraphs, so identical texts have identical
    fingerprints. Null or blank text has an all-zero fingerprint. Empty input produces empty output.
    """
    add_library_to_worker_path(docs.sparkSession)
    _validate_cells(cells)

    @F.arrow_udf("binary")
    def compute_fingerprints(digests: pa.Array) -> pa.Array:
        return _serialize_tables(_build_tables(digests, cells))

    return docs.withColumn(
        "fingerprint", compute_fingerprints(paragraph_digests(text, separator))
    )


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Add the diff columns described in `compare_versions`, using only stored fingerprints.

    All fingerprints must be the same size. The columns are null if either fingerprint is null or
    the diff is too large to decode at that size; use `compare_versions` on the texts for such rows.
    """
    add_library_to_worker_path(pairs.sparkSession)

    @F.arrow_udf(_DIFF_SCHEMA)
    def compute_diff(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        both_valid = pc.and_(
            old_fingerprints.is_valid(), new_fingerprints.is_valid()
        ).to_numpy(zero_copy_only=False)
        old_tables = _deserialize_tables(old_fingerprints.filter(both_valid))
        new_tables = _deserialize_tables(new_fingerprints.filter(both_valid))
        entries, is_decoded = _peel_tables(_subtract_tables(old_tables, new_tables))
        old_sizes = old_tables["count"].sum(axis=1) // _NUM_SUBTABLES
        fields = _build_diff_columns(
            entries, old_sizes, np.full(len(old_tables), old_tables.shape[1])
        )
        diffs = pa.StructArray.from_arrays(
            fields.values(), list(fields), mask=pa.array(~is_decoded)
        )
        return diffs.take(pa.array(np.cumsum(both_valid) - 1, mask=~both_valid))

    return with_struct_fields(pairs, compute_diff(old, new))


def compare_versions(
    pairs: DataFrame, old: str, new: str, cells: int = 24, separator: str = "\n"
) -> DataFrame:
    """Add the paragraph-level diff between two text columns.

    - `old_fingerprint` and `new_fingerprint`: as computed by `with_fingerprint`.
    - `removed` and `added`: the `paragraph_digests` present in only one version, sorted ascending.
    - `likeness`: the Jaccard similarity of the two paragraph sets.
    - `cells`: the table size needed to decode the diff.

    Null and blank texts have no paragraphs, and two such texts have likeness 1. Paragraph order and
    duplicates are ignored. Each row gets its complete diff regardless of text length, independently
    of other rows. Empty input produces empty output.
    """
    add_library_to_worker_path(pairs.sparkSession)
    _validate_cells(cells)

    @F.arrow_udf(f"old_fingerprint binary, new_fingerprint binary, {_DIFF_SCHEMA}")
    def compute_diff(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        old_tables = _build_tables(old_digests, cells)
        new_tables = _build_tables(new_digests, cells)
        fields = {
            "old_fingerprint": _serialize_tables(old_tables),
            "new_fingerprint": _serialize_tables(new_tables),
        }
        old_sizes = old_tables["count"].sum(axis=1) // _NUM_SUBTABLES
        pending = np.arange(len(old_digests))
        required_cells = np.full(len(old_digests), cells)
        decoded_entries = []
        while True:
            (table_indices, digests, signs), is_decoded = _peel_tables(
                _subtract_tables(old_tables, new_tables)
            )
            decoded_entries.append((pending[table_indices], digests, signs))
            pending = pending[~is_decoded]
            if not len(pending):
                break
            required_cells[pending] = next_size = 2 * old_tables.shape[1]
            old_tables = _build_tables(old_digests.take(pending), next_size)
            new_tables = _build_tables(new_digests.take(pending), next_size)
        fields |= _build_diff_columns(
            tuple(map(np.concatenate, zip(*decoded_entries))), old_sizes, required_cells
        )
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    old_digests_col = unique_column_name(pairs, "old")
    new_digests_col = unique_column_name(pairs, "new")
    digests_df = with_column_evaluated_once(
        pairs, old_digests_col, paragraph_digests(old, separator)
    )
    digests_df = with_column_evaluated_once(
        digests_df, new_digests_col, paragraph_digests(new, separator)
    )
    return with_struct_fields(
        digests_df, compute_diff(old_digests_col, new_digests_col)
    ).drop(old_digests_col, new_digests_col)


def _validate_cells(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"cells must be a positive multiple of {_NUM_SUBTABLES}, not {cells}"
        )


def _splitmix64(values: np.ndarray, salt: int) -> np.ndarray:
    """Salt the values and apply the SplitMix64 finalizer."""
    mixed = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _checksums(digests: np.ndarray) -> np.ndarray:
    return _splitmix64(digests, 0).astype(np.uint32)


def _insert_entries(tables: np.ndarray, entries: _Entries) -> np.ndarray:
    """Insert each digest into one cell per subtable and return the updated cells' flat indices.

    The hash is salted with the table size, so a collision does not carry over to a larger table.
    """
    table_indices, digests, signs = entries
    cells = tables.shape[1]
    flat_cells = tables.reshape(-1)
    checksums = _checksums(digests)
    updated_indices = []
    subtable_size = cells // _NUM_SUBTABLES
    for subtable in range(_NUM_SUBTABLES):
        buckets = (
            _splitmix64(digests, cells + subtable) % np.uint64(subtable_size)
        ).astype(np.int64)
        updated_indices.append(
            table_indices * cells + subtable * subtable_size + buckets
        )
        np.bitwise_xor.at(flat_cells["digest"], updated_indices[-1], digests)
        np.bitwise_xor.at(flat_cells["check"], updated_indices[-1], checksums)
        np.add.at(flat_cells["count"], updated_indices[-1], signs)
    return np.concatenate(updated_indices)


def _build_tables(digest_lists: pa.Array, cells: int) -> np.ndarray:
    tables = np.zeros((len(digest_lists), cells), _CELL_DTYPE)
    table_indices = np.repeat(
        np.arange(len(tables)), pc.list_value_length(digest_lists).to_numpy()
    )
    digests = digest_lists.flatten().to_numpy().view(np.uint64)
    _insert_entries(tables, (table_indices, digests, np.ones(len(digests), np.int32)))
    return tables


def _subtract_tables(old_tables: np.ndarray, new_tables: np.ndarray) -> np.ndarray:
    tables = new_tables.copy()
    tables["digest"] ^= old_tables["digest"]
    tables["check"] ^= old_tables["check"]
    tables["count"] -= old_tables["count"]
    return tables


def _peel_tables(tables: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Peel in place, returning the entries of fully decoded tables and a mask of those tables."""
    cells = tables.shape[1]
    flat_cells = tables.reshape(-1)
    candidate_indices = np.arange(len(flat_cells))
    peeled = []
    # Each pass permanently empties a cell, so the cell count bounds the number of passes.
    for _ in range(cells):
        candidates = flat_cells[candidate_indices]
        is_pure = (np.abs(candidates["count"]) == 1) & (
            candidates["check"] == _checksums(candidates["digest"])
        )
        pure_cells = candidates[is_pure]
        table_indices = candidate_indices[is_pure] // cells
        order = np.lexsort((pure_cells["digest"], table_indices))
        pure_cells = pure_cells[order]
        table_indices = table_indices[order]
        is_first = np.ones(len(pure_cells), bool)
        is_first[1:] = (np.diff(table_indices) != 0) | (
            np.diff(pure_cells["digest"]) != 0
        )
        pure_cells = pure_cells[is_first]
        table_indices = table_indices[is_first]
        peeled.append((table_indices, pure_cells["digest"], pure_cells["count"]))
        if not len(pure_cells):
            break
        candidate_indices = _insert_entries(
            tables, (table_indices, pure_cells["digest"], -pure_cells["count"])
        )
    is_decoded = ~tables.view(np.uint64).any(axis=1)
    entries = tuple(map(np.concatenate, zip(*peeled)))
    return tuple(column[is_decoded[entries[0]]] for column in entries), is_decoded


def _build_diff_columns(
    entries: _Entries, old_sizes: np.ndarray, cells: np.ndarray
) -> dict[str, pa.Array]:
    table_indices, digests, signs = entries
    order = np.lexsort((digests.view(np.int64), table_indices))

    def collect_digests(sign: int) -> tuple[pa.Array, np.ndarray]:
        entry_indices = order[signs[order] == sign]
        counts = np.bincount(table_indices[entry_indices], minlength=len(old_sizes))
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        return (
            pa.ListArray.from_arrays(offsets, digests[entry_indices].view(np.int64)),
            counts,
        )

    (removed, removed_counts), (added, added_counts) = collect_digests(
        -1
    ), collect_digests(1)
    union_sizes = old_sizes + added_counts
    return {
        "removed": removed,
        "added": added,
        "likeness": pa.array(
            np.where(
                union_sizes > 0,
                (old_sizes - removed_counts) / np.maximum(union_sizes, 1),
                1.0,
            )
        ),
        "cells": pa.array(cells, pa.int32()),
    }


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return pa.array([table.tobytes() for table in tables], pa.binary())


def _deserialize_tables(fingerprints: pa.Array) -> np.ndarray:
    serialized = fingerprints.to_pylist()
    sizes = set(map(len, serialized)) or {_NUM_SUBTABLES * _CELL_DTYPE.itemsize}
    if len(sizes) > 1:
        raise ValueError("fingerprints of different sizes can't be compared")
    return np.frombuffer(b"".join(serialized), _CELL_DTYPE).reshape(
        -1, sizes.pop() // _CELL_DTYPE.itemsize
    )
