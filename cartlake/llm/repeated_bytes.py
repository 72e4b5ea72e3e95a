"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A suffix array only finds repeats within its shard, so the data is partitioned by content. A *window* is a substring
of the minimum length. Its *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have
equal anchors. Consecutive windows with the same anchor form a *segment*, and segments are sharded by anchor.

Two optimizations are lossless: anchors that occur once are dropped, as they cannot be part of a repeat, and identical
segments are sent to their shard once, with a count. Skewed anchors too large for a shard are split by longer anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from cartlake.llm.corpus import (
    rows_to_columns,
    deduplicate_by_id,
    map_slices,
    text_or_empty,
)
from cartlake.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

MIN_LENGTH = 400
# At this size a shard's arrays fit in the CPU cache. A single anchor may take up a few times as much.
SHARD_BYTES = 1 << 18
_SHARDS_PER_ANCHOR = 4
_WINDOW_BATCH_SIZE = 1 << 18


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_GAMMA
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def split_anchored_segments(
    text: bytes, window_size: int, hashes_per_window: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each segment's start, size and anchor, and whether the anchor repeats within the segment.

    Each window of `window_size` bytes is anchored by the minimum of `hashes_per_window` substring hashes and
    belongs to exactly one segment.
    """
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
        block = data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1].astype(
            np.uint64
        )
        hashes = _sliding_reduce(
            block, window_size - hashes_per_window + 1, _combine_hashes
        ).view(np.int64)
        anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)
        for run_start, run_end in pairwise(
            [*find_run_starts(anchors).tolist(), len(anchors)]
        ):
            anchor = anchors[run_start]
            for start in range(run_start, run_end, window_size):
                num_windows = min(window_size, run_end - start)
                anchor_repeats = (
                    np.count_nonzero(
                        hashes[start : start + num_windows + hashes_per_window - 1]
                        == anchor
                    )
                    > 1
                )
                yield offset + start, num_windows + window_size - 1, int(anchor), bool(
                    anchor_repeats
                )


def find_repeated_windows(
    segments: list[bytes], segment_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return runs of repeated-window start offsets in a shard as segment index, first offset and exclusive end."""
    sizes = np.array([len(segment) for segment in segments])
    starts = lengths_to_offsets(sizes + 1)[:-1]
    # UTF-8 uses neither 0xFE nor 0xFF. Adding one turns them into a separator and the zero terminator.
    text = np.frombuffer(b"\xfe".join(segments) + b"\xff", np.uint8) + np.uint8(1)
    suffix_array = build_suffix_array(text)
    is_group_start = (
        compute_permuted_lcp(text, suffix_array)[suffix_array] < window_size
    )

    occurrences = np.zeros(len(text), np.int32)
    occurrences[concat_ranges(starts, sizes - window_size + 1)] = np.repeat(
        np.minimum(segment_counts, 2), sizes - window_size + 1
    )
    group_ids = np.cumsum(is_group_start)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array] = (np.bincount(group_ids, occurrences[suffix_array]) > 1)[
        group_ids
    ]

    first, end = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(starts, first, "right") - 1
    return (
        segment_indices,
        first - starts[segment_indices],
        end - starts[segment_indices],
    )


def _find_candidate_segments(
    texts: DataFrame, window_size: int, hashes_per_window: int
) -> DataFrame:
    """Return `owner`, `start`, `size`, `anchor` and `digest` for segments whose anchor occurs more than once."""

    def segment_batch(batch: pa.RecordBatch) -> list:
        rows = [
            (
                source_id,
                start,
                size,
                anchor,
                anchor_repeats,
                xxh3_128_digest(text[start : start + size]),
            )
            for source_id, text in zip(
                batch["owner"].to_pylist(), batch["text"].to_pylist()
            )
            for start, size, anchor, anchor_repeats in split_anchored_segments(
                text, window_size, hashes_per_window
            )
        ]
        return rows_to_columns(rows, 6)

    source_id_type = dict(texts.dtypes)["owner"]
    schema = f"owner {source_id_type}, start int, size int, anchor bigint, recurs boolean, digest binary"
    segments = stage(map_slices(texts, segment_batch, schema))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    return skew_safe_join(
        segments.drop("recurs"),
        anchor_counts.filter(col("uses") > 1),
        "anchor",
        "left_semi",
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `anchor`, `digest`, `copies` and `text` for each segment, slicing the source text at `place`."""
    request = struct("place.start", "size", "anchor", "digest", "copies")
    requests = segments.groupBy(col("place.owner").alias("owner")).agg(
        collect_list(request).alias("requests")
    )

    # Spark's built-in `substring` would copy the full text once per segment.
    def extract_segments(batch: pa.RecordBatch) -> list:
        rows = [
            (
                segment["anchor"],
                segment["digest"],
                segment["copies"],
                text[segment["start"] : segment["start"] + segment["size"]],
            )
            for text, requested_segments in zip(
                batch["text"].to_pylist(), batch["requests"].to_pylist()
            )
            for segment in requested_segments
        ]
        return rows_to_columns(rows, 4)

    schema = "anchor bigint, digest binary, copies bigint, text binary"
    return map_slices(texts.join(requests, "owner"), extract_segments, schema)


def _search_shards(segments: DataFrame, window_size: int, num_shards: int) -> DataFrame:
    """Shard segments by anchor and return `digest`, `first` and `end` for each run of repeated windows."""

    def search_shard(shard: pa.Table) -> pa.Table:
        segment_indices, first, end = find_repeated_windows(
            shard["text"].to_pylist(), shard["copies"].to_numpy(), window_size
        )
        return pa.table(
            {
                "digest": shard["digest"].take(segment_indices),
                "first": first,
                "end": end,
            }
        )

    sharded = segments.select(
        "digest",
        "copies",
        "text",
        pmod(xxhash64("anchor"), lit(num_shards)).alias("shard"),
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "digest binary, first bigint, end bigint"
    )


def _find_repeated_runs(
    texts: DataFrame, window_size: int, hashes_per_window: int, shard_bytes: int
) -> DataFrame:
    """Return `owner`, `first` and `end` for each run of repeated-window start offsets in `texts`."""
    candidates = stage(_find_candidate_segments(texts, window_size, hashes_per_window))
    distinct_segments = candidates.groupBy("anchor", "digest", "size").agg(
        count("*").alias("copies"), F.min(struct("owner", "start")).alias("place")
    )
    # With one hash per window, the anchor already covers the whole window and cannot be split further.
    is_skewed = (F.sum("size") > _SHARDS_PER_ANCHOR * shard_bytes) & lit(
        hashes_per_window > 1
    )
    distinct_segments = stage(
        skew_safe_join(
            distinct_segments,
            distinct_segments.groupBy("anchor").agg(is_skewed.alias("heavy")),
            "anchor",
        )
    )
    bytes_by_skew_flag = dict(distinct_segments.groupBy("heavy").sum("size").collect())

    regular_segments = _with_segment_text(
        distinct_segments.filter(~col("heavy")), texts
    )
    runs = _search_shards(
        regular_segments,
        window_size,
        1 + bytes_by_skew_flag.get(False, 0) // shard_bytes,
    )
    if True in bytes_by_skew_flag:
        skewed_segments = stage(
            _with_segment_text(distinct_segments.filter("heavy"), texts)
        )
        # Two copies are enough for the recursive call to detect a repeated segment.
        replicated = skewed_segments.withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(2))))
        )
        segment_texts = replicated.select(
            struct("digest", "copy").alias("owner"), "text"
        )
        skewed_runs = _find_repeated_runs(
            segment_texts, window_size, max(1, hashes_per_window // 20), shard_bytes
        )
        runs = runs.union(
            skewed_runs.filter(col("owner.copy") == 1).select(
                "owner.digest", "first", "end"
            )
        )

    runs_with_offsets = skew_safe_join(
        candidates.select("owner", "start", "digest"), runs, "digest", "inner"
    )
    return runs_with_offsets.select(
        "owner", *((col("start") + col(name)).alias(name) for name in ("first", "end"))
    )


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document; matches never cross document
    boundaries. Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` bytes for each
    document. A span boundary may split a multi-byte character. `shard_bytes` controls suffix array size and does not
    affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """

    def remove_spans(batch: pa.RecordBatch) -> list:
        rows = []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            boundaries = []
            for run in runs or ():
                if boundaries and run["first"] <= boundaries[-1]:
                    boundaries.pop()
                else:
                    boundaries.append(run["first"])
                boundaries.append(run["end"] + min_length - 1)
            remaining_bytes = b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *boundaries[1::2]], [*boundaries[::2], len(text)]
                )
            )
            rows.append(
                (
                    len(text),
                    list(zip(boundaries[::2], boundaries[1::2])),
                    remaining_bytes,
                )
            )
        return [batch["owner"], *rows_to_columns(rows, 3)]

    content = make_valid_utf8(text_or_empty()).cast("binary")
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").alias("owner"), content.alias("text")
    )
    runs = _find_repeated_runs(
        texts, min_length, max(1, min_length * 3 // 4), shard_bytes
    )
    runs_by_doc = runs.groupBy("owner").agg(
        sort_array(collect_list(struct("first", "end"))).alias("runs")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return map_slices(texts.join(runs_by_doc, "owner", "left"), remove_spans, schema)
