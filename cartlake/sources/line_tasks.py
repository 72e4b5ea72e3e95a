"""Track the quote state of CSV lines within the task that reads them.

A window function could do the same, but would shuffle all the text. Lines have the columns `file`, `block`, `opens`
(the line ends inside quotes if it starts outside) and `stays_open` (it ends inside quotes if it starts inside).
A block's lines must be contiguous and ordered within a single partition, as they are after a text scan.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle the task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _group_by_block(batches: Batches) -> Iterator[tuple[tuple[str, int], Batches]]:
    def split_at_block_boundaries() -> Batches:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "block")
                )
            )
            boundaries = [
                0,
                *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(
        split_at_block_boundaries(),
        lambda batch: (batch["file"][0].as_py(), batch["block"][0].as_py()),
    )


def _flags_to_numpy(lines: pa.RecordBatch, column: str) -> np.ndarray:
    return lines[column].to_numpy(zero_copy_only=False)


def _lines_end_in_quotes(lines: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. Each line sets, keeps or flips the quote state."""
    opens, stays_open = (
        np.append(starts_open, _flags_to_numpy(lines, name))
        for name in ("opens", "stays_open")
    )
    flipped = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return ((opens ^ flipped)[last_reset_index] ^ flipped)[1:]


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Reduce the line-level `opens`, `stays_open` and `has_text` flags to one row per block."""

    def summarize_partition(batches: Batches) -> Batches:
        for (file, block), block_batches in _group_by_block(batches):
            summary = {
                "file": file,
                "block": block,
                "opens": False,
                "stays_open": True,
                "has_text": False,
            }
            for batch in block_batches:
                summary |= {
                    name: bool(_lines_end_in_quotes(batch, summary[name])[-1])
                    for name in ("opens", "stays_open")
                }
                summary["has_text"] |= bool(_flags_to_numpy(batch, "has_text").any())
            yield pa.RecordBatch.from_pylist([summary])

    schema = (
        "file string, block bigint, opens boolean, stays_open boolean, has_text boolean"
    )
    return lines.select("file", "block", "opens", "stays_open", "has_text").mapInArrow(
        summarize_partition, schema
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each line that ends inside quotes with the next line in its block.

    The input must also have the block-level `starts_open` and `has_header` flags. The result has `file`, `block`,
    `text` and `is_header`. Only a block's first row can be flagged `starts_open`, and only its last `ends_open`.
    """

    def join_partition_lines(batches: Batches) -> Batches:
        for (file, block), block_batches in _group_by_block(batches):
            for texts, header_index, starts_open, ends_open in _join_block(
                block_batches
            ):
                row_indices = np.arange(len(texts))
                columns = {
                    "file": pa.repeat(file, len(texts)),
                    "block": pa.repeat(block, len(texts)),
                    "text": texts,
                }
                flags = {
                    "is_header": row_indices == header_index,
                    "starts_open": (row_indices == 0) & starts_open,
                }
                yield pa.record_batch(
                    columns | flags | {"ends_open": pa.repeat(ends_open, len(texts))}
                )

    schema = "file string, block bigint, text string, is_header boolean, starts_open boolean, ends_open boolean"
    return lines.mapInArrow(join_partition_lines, schema)


def _join_block(batches: Batches) -> Iterator[tuple[pa.Array, int, bool, bool]]:
    """Yield tuples of (joined texts, header index or -1, first text starts in quotes, last text ends in quotes)."""
    buffered_lines = starts_open = header_pending = None
    for batch in batches:
        if buffered_lines is None:
            buffered_lines = []
            starts_open = batch["starts_open"][0].as_py()
            header_pending = batch["has_header"][0].as_py()
        end_offsets = (
            np.flatnonzero(
                ~_lines_end_in_quotes(batch, starts_open or bool(buffered_lines))
            )
            + 1
            + sum(map(len, buffered_lines))
        )
        buffered_lines.append(batch["text"])
        if len(end_offsets):
            texts = pa.concat_arrays(buffered_lines)
            joined_lines = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, end_offsets), texts), "\n"
            )
            header_index = (
                pc.index(pc.match_substring_regex(joined_lines, r"[^\r]"), True).as_py()
                if header_pending
                else -1
            )
            yield joined_lines, header_index, starts_open, False
            buffered_lines = (
                [texts[end_offsets[-1] :]] if end_offsets[-1] < len(texts) else []
            )
            starts_open = False
            header_pending = header_pending and header_index < 0
    if buffered_lines:
        trailing_fragment = "\n".join(pa.concat_arrays(buffered_lines).to_pylist())
        yield pa.array([trailing_fragment]), (
            0 if header_pending else -1
        ), starts_open, True
