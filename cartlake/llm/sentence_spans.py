"""Passage deduplication using a sliding window of sentences."""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, make_valid_utf8
from xxhash import xxh3_128_digest

from cartlake.llm.corpus import rows_to_columns, deduplicate_by_id, map_slices
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

# A newline or CJK terminator always ends a sentence; other terminators only do so before whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]{0,3}\s)\s*"""
)

# A 96-bit digest makes a hash collision unlikely even across a trillion spans.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them reproduces the input."""
    indent = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text, indent)]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as `length` consecutive sentences, with two exceptions.

    A span is extended until it reaches `min_bytes`, since short sentences repeat by chance. It ends early once it
    reaches `ample_bytes`, so passages of one or two long sentences are also detected. Whitespace is normalized to
    single spaces.
    """

    length: int = 3
    min_bytes: int = 120
    ample_bytes: int = 200

    def spans(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield (first sentence index, exclusive end, content) for the spans that start or end at each sentence."""
        sentences = [
            " ".join([*sentence.split(), ""]).encode()
            for sentence in split_sentences(text)
        ]
        content = b"".join(sentences)
        offsets = [0, *accumulate(map(len, sentences))]
        span_ranges = set()
        for index, offset in enumerate(offsets):
            end = max(
                index + self.length, bisect_left(offsets, offset + self.min_bytes)
            )
            span_ranges.add(
                (index, min(end, bisect_left(offsets, offset + self.ample_bytes)))
            )
            first = min(
                index - self.length, bisect_right(offsets, offset - self.min_bytes) - 1
            )
            span_ranges.add(
                (
                    max(first, bisect_right(offsets, offset - self.ample_bytes) - 1),
                    index,
                )
            )
        for first, end in sorted(span_ranges):
            if first >= 0 and end <= len(sentences):
                yield first, end, content[offsets[first] : offsets[end]]


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return `doc_id` and the sentence range (`first`, `end`) of each span that also occurs earlier in the corpus."""

    def hash_spans(batch: pa.RecordBatch) -> list:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            seen = set()
            for first, end, content in rule.spans(text or ""):
                digest = xxh3_128_digest(content)
                rows.append(
                    (
                        doc_id,
                        first,
                        end,
                        digest in seen,
                        *struct.unpack_from("<qi", digest),
                    )
                )
                seen.add(digest)
        return rows_to_columns(rows, 6)

    schema = "doc_id bigint, first int, end int, seen_above boolean, digest_high bigint, digest_low int"
    spans = stage(map_slices(texts, hash_spans, schema))
    digest_stats = spans.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("owner"), count("*").alias("occurrences")
    )
    repeated_spans = skew_safe_join(
        spans, digest_stats.filter(col("occurrences") > 1), _DIGEST_COLUMNS, "inner"
    )
    return repeated_spans.filter(
        col("seen_above") | (col("doc_id") != col("owner"))
    ).select("doc_id", "first", "end")


def _cut_sentences(batch: pa.RecordBatch) -> list:
    rows = []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        sentences = split_sentences(text or "")
        removed_indices = {
            index for span in spans or () for index in range(span["first"], span["end"])
        }
        remaining_text = text and "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        rows.append(
            (
                len(sentences),
                len(removed_indices),
                sum(len(sentences[index]) for index in removed_indices),
                remaining_text,
            )
        )
    return [batch["doc_id"], *rows_to_columns(rows, 4)]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a second or later occurrence of a span.

    Occurrences are ordered by `doc_id`, then by position in the text, so repeats within a document are also removed.
    Returns `doc_id`, `n_sentences`, `n_removed`, `chars_removed` and the remaining `text` for each document.

    Texts that are null, empty or too short for a span are returned unchanged. Texts are never truncated. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", make_valid_utf8("text")
    )
    spans_to_remove = (
        _find_duplicate_spans(texts, rule)
        .groupBy("doc_id")
        .agg(collect_list(F.struct("first", "end")).alias("spans"))
    )
    schema = "doc_id bigint, n_sentences bigint, n_removed bigint, chars_removed bigint, text string"
    return map_slices(
        texts.join(stage(spans_to_remove), "doc_id", "left"), _cut_sentences, schema
    )
