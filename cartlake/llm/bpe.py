"""BPE encoding using a pair occurrence index, and BPE decoding.

Instead of merging word by word, each task concatenates the distinct words in a large slice of its partition,
indexes the positions of every mergeable pair, and applies each merge once across all of its positions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from cartlake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from cartlake.llm.corpus import map_slices, text_or_empty
from cartlake.llm.vocabulary import NO_MERGE, Vocabulary

# Maximum bytes of text per index. A merge costs about the same regardless of its number of positions, so larger
# values are faster, but a task needs roughly 15 times this much memory.
MAX_INDEX_BYTES = 4 << 20

_DECODE_BATCH_SIZE = 64
_NONE = -1


class PairIndex:
    """A linked list of symbols for each word, with an index from merge rank to pair start positions.

    Pairs created by a merge are appended to the index. Stale entries are removed lazily when their rank is processed.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        self.symbols = symbols
        self._vocabulary = vocabulary
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[word_offsets[1:] - 1] = _NONE
        self._previous[word_offsets[:-1]] = _NONE
        self._places: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active_ranks: list[int] = []
        self._add_pairs(np.arange(len(symbols), dtype=np.int32))

    def _add_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self._next[positions] != _NONE]
        ranks = self._vocabulary.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks != NO_MERGE)
        rank_order = mergeable[np.argsort(ranks[mergeable])]
        positions = positions[rank_order]
        ranks = ranks[rank_order]
        for start, end in pairwise([*find_run_starts(ranks).tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self._places:
                heapq.heappush(self._active_ranks, rank)
            self._places[rank].append(positions[start:end])

    def _leftmost_of_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right, e.g. every other pair in `aaaaa`."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def merge_all(self) -> None:
        """Apply all matching merges in ascending rank order, setting each merged pair's right symbol to `_NONE`."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._vocabulary.merges[rank].tolist()
            positions = np.concatenate(self._places.pop(rank))
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self._next[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._leftmost_of_overlaps(positions)
            right_positions = self._next[positions]
            successors = self._next[right_positions]
            (
                self.symbols[positions],
                self.symbols[right_positions],
                self._next[positions],
            ) = (merged, _NONE, successors)
            self._previous[successors[successors != _NONE]] = positions[
                successors != _NONE
            ]
            predecessors = self._previous[positions]
            changed_positions = np.sort(
                np.concatenate([positions, predecessors[predecessors != _NONE]])
            )
            self._add_pairs(changed_positions[find_run_starts(changed_positions)])


def _encode_words(
    vocabulary: Vocabulary, words: Sequence[str | int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words and return their concatenated token ids and the word offsets."""
    word_bytes = [word.encode() if isinstance(word, str) else b"?" for word in words]
    data = np.frombuffer(b"".join(word_bytes), np.uint8)
    offsets = lengths_to_offsets(list(map(len, word_bytes)))
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    for i, word in enumerate(words):
        if isinstance(word, int):
            symbols[offsets[i]] = word
    index = PairIndex(vocabulary, symbols, offsets)
    index.merge_all()
    token_positions = np.flatnonzero(index.symbols != _NONE)
    return index.symbols[token_positions], np.searchsorted(token_positions, offsets)


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode non-null texts to token ids using one shared pair index."""
    word_to_id = defaultdict(count().__next__)
    word_ids_per_text = [
        np.fromiter(
            map(word_to_id.__getitem__, vocabulary.splitter.split(t.as_py())), np.int32
        )
        for t in texts
    ]
    tokens, word_offsets = _encode_words(vocabulary, list(word_to_id))
    lengths = np.diff(word_offsets)
    text_offsets = lengths_to_offsets(
        [lengths[word_ids].sum() for word_ids in word_ids_per_text]
    )
    ids = np.empty(text_offsets[-1], np.int32)
    for word_ids, (start, end) in zip(word_ids_per_text, pairwise(text_offsets)):
        ids[start:end] = tokens[
            concat_ranges(word_offsets[word_ids], lengths[word_ids])
        ]
    return pa.ListArray.from_arrays(text_offsets, ids)


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> Iterator[str]:
    """Decode each list of token ids to text. Invalid UTF-8 becomes U+FFFD, and null or unknown ids are skipped."""
    for start in range(0, len(ids), _DECODE_BATCH_SIZE):
        batch = ids[start : start + _DECODE_BATCH_SIZE]
        flat_ids = batch.flatten().fill_null(_NONE).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(batch).fill_null(0).to_numpy()
        )
        unknown_positions = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
        )
        token_bytes = vocabulary.spellings.take(
            np.delete(flat_ids, unknown_positions)
        ).fill_null(b"")
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_positions, offsets), token_bytes
        )
        yield from (
            text.as_py().decode(errors="replace")
            for text in pc.binary_join(tokens, vocabulary.separator)
        )


def _build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], *extra_fields: str
) -> str:
    return ", ".join(
        [
            *(
                f"`{name}` {dtype}"
                for name, dtype in df.select(*passthrough_cols).dtypes
            ),
            *extra_fields,
        ]
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full `text`, returning `passthrough_cols` and `token_ids` without a shuffle.

    With `round_trip`, the same task also decodes the ids into a `decoded` column. No special tokens are added, but
    those already in the text map to their own ids. Null and empty texts produce no tokens. Duplicate rows and rows
    with a null id are encoded like any other, and other columns are ignored.
    """

    def encode_slice(batch: pa.RecordBatch) -> list:
        ids = encode_texts(vocabulary, batch["_text"])
        decoded = (
            [pa.array(decode_ids(vocabulary, ids), pa.string(), size=len(ids))]
            if round_trip
            else []
        )
        return [*batch.columns[:-1], ids, *decoded]

    texts_df = docs_df.select(
        *passthrough_cols, make_valid_utf8(text_or_empty()).alias("_text")
    )
    schema = _build_output_schema(
        docs_df,
        passthrough_cols,
        "token_ids array<int>",
        *["decoded string"] * round_trip,
    )
    return map_slices(texts_df, encode_slice, schema, ["_text"], MAX_INDEX_BYTES)


def decode(
    df: DataFrame, vocabulary: Vocabulary, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, returning `passthrough_cols` and `decoded`.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. A null list gives empty text.
    """

    def decode_slice(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:-1], list(decode_ids(vocabulary, batch["_ids"]))]

    ids_df = df.select(
        *passthrough_cols, col("token_ids").cast("array<int>").alias("_ids")
    )
    return map_slices(
        ids_df,
        decode_slice,
        _build_output_schema(df, passthrough_cols, "decoded string"),
        ["_ids"],
    )
