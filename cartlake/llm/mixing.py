"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, repeated as needed, and packed into blocks with a fixed word count. The
van der Corput sequence, mapped through the cumulative source weights, assigns a source to each slot of the mix,
and a source's n-th slot gets its n-th block. Any contiguous range of slots thus approximates the target proportions.
Planning shuffles only ids and sizes, and no step loads a whole source, or the list of sources, into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.corpus import broadcast_if_small, deduplicate_by_id, text_or_empty
from cartlake.operators.groups import LargeGroups, running_count
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

BLOCK_WORDS = 2048
MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts by code point, with the null source last."""
    source = col("source").cast("string")
    return coalesce(concat(lit("+"), source), lit("-")).alias("key")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order with nulls last."""
    sources = (
        docs.filter(col("doc_id").isNotNull())
        .select("source")
        .distinct()
        .select("source", _source_key())
    )
    numbered = LargeGroups([]).windows(sources, ["key"], number=running_count(lit(1)))
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate `target` word counts by weight, redistributing the excess until no source exceeds its cap."""
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of `index` to get its base-2 van der Corput value, scaled by 2 ** `bits`."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit), reversed_bits, lit(0).cast("bigint")
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each `slot` of the mix a source `key` and a `block` index within that source.

    Each source gets an interval with one point per block. The sequence visits every point once, so each block is
    scheduled exactly once. Slots whose point falls beyond the last interval stay empty.
    """
    block_counts = sources.filter(col("quota") > 0).select(
        "key", ceil(col("quota") / block_words).alias("blocks")
    )
    intervals = stage(
        LargeGroups([]).windows(block_counts, ["key"], end=running_count("blocks"))
    )
    source_count, point_count = intervals.agg(
        count("*"), coalesce(F.max("end"), lit(0))
    ).first()
    bits = max(point_count - 1, 0).bit_length()
    start = col("end") - col("blocks")
    end = col("end")
    point = col("point")

    # Bin the range join. With about one bin per source, each point needs only a few comparisons.
    def to_bin(value: Column) -> Column:
        return floor(value / max(1, point_count // max(1, source_count)))

    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    binned_intervals = intervals.withColumn(
        "cell", explode(sequence(to_bin(start), to_bin(end - 1)))
    )
    slots = skew_safe_join(
        points.withColumn("cell", to_bin(point)), binned_intervals, "cell", "inner"
    ).filter(point.between(start, end - 1))
    ranked = LargeGroups(["key"]).windows(
        slots.select("key", "slot"), ["slot"], rank=running_count(lit(1))
    )
    return ranked.select("slot", "key", (col("rank") - 1).alias("block"))


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each `block` of a source. Documents are reshuffled every epoch."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    doc_epochs = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .select("key", "doc_id", "size", "quota", explode(epochs).alias("epoch"))
        .withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    )
    doc_offsets = LargeGroups(["key"]).windows(
        doc_epochs, ["epoch", "lot", "doc_id"], through=running_count("size")
    )
    start = col("through") - col("size")
    end = least("through", "quota")
    overlapping_blocks = sequence(
        floor(start / block_words), floor((end - 1) / block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < end)
        .withColumn("block", explode(overlapping_blocks))
        .select(
            "key",
            "block",
            (span_start - block_start).alias("position"),
            "doc_id",
            "epoch",
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan.

    `documents` has `doc_id`, `source`, `size`, `source_size` and the source's `target`. `stretches` lists the spans
    in the mix, to be read in `slot` and `position` order. Each covers `n_words` words of a `doc_id`, starting at
    `first_word`, in a given `epoch`.
    """

    documents: DataFrame
    stretches: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each, including repeats."""
        sampled_word_counts = self.stretches.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_word_counts, "doc_id", "left").fillna(
            0, "taken"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs`, sampling each `source` by its `weight`.

    No source is used for more than `max_epochs` epochs. Each contributes its target rounded to a whole word, so its
    last block may be partial and its last document truncated. The result is deterministic for the same ids and
    seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and duplicate weights are
    summed. Null or blank texts have size 0 and are never sampled; long texts span several blocks. Rows with a null
    id are dropped, duplicate ids count once, and other columns are ignored. Empty input produces an empty mix.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = stage(
        deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
            "doc_id", "source", _source_key(), word_count
        )
    )
    weight = F.sum("weight").cast("double").alias("weight")
    weights = weights.filter(col("weight") > 0).groupBy(_source_key()).agg(weight)
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = _with_targets(stage(sources.fillna(0.0, "weight")), share, max_epochs)
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))

    documents = skew_safe_join(doc_sizes, sources, "key")
    spans = _schedule_blocks(sources, block_words).join(
        _pack_blocks(documents, block_words, seed), ["key", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.drop("key", "block"),
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` samples it, preserving all columns.

    Texts are never truncated: a source's one partial document is included if at least half of it is sampled.
    """
    docs = deduplicate_by_id(docs)
    usage = plan_mix(docs, weights, **options).usage().filter(col("taken") > 0)
    repeat_counts = broadcast_if_small(
        usage.select(
            "doc_id", F.round(col("taken") / col("size")).cast("int").alias("times")
        )
    )
    sampled_docs = docs.select("doc_id", struct("*").alias("row")).join(
        repeat_counts, "doc_id"
    )
    return sampled_docs.select("row", explode(array_repeat(lit(0), "times"))).select(
        "row.*"
    )


def mix_blocks(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Return the text of the mix planned by `plan_mix`, one row per block, to be read in `slot` order.

    Each block has a `source`, `n_words` and its ordered `passages` (`doc_id`, `text`). Words keep their trailing
    whitespace, so concatenating a document's passages reproduces its text from the first word on. Each text is
    tokenized once, however often it is sampled, and no group exceeds one block or one document's list of blocks.
    Nulls, duplicate rows and empty input are handled as in `plan_mix`.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    span_list = collect_list(struct("slot", "position", "first_word", "n_words")).alias(
        "stretches"
    )
    spans_by_doc = stage(
        plan_mix(docs, weights, **options).stretches.groupBy("doc_id").agg(span_list)
    )
    # The explode stops Spark from inlining tokenization into the loop over a span's words.
    words = explode(
        array(regexp_extract_all("text", lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0))
    )
    tokenized = docs.join(spans_by_doc, "doc_id").withColumn("words", words)

    def with_text(span: Column) -> Column:
        word_indices = sequence(
            span["first_word"], span["first_word"] + span["n_words"] - 1
        )
        return span.withField(
            "text", concat_ws("", transform(word_indices, lambda i: col("words")[i]))
        )

    passages = tokenized.select(
        "doc_id", "source", inline(transform("stretches", with_text))
    )
    sorted_passages = sort_array(
        collect_list(struct("position", struct("doc_id", "text").alias("passage")))
    )
    return passages.groupBy("slot", "source").agg(
        F.sum("n_words").alias("n_words"), sorted_passages["passage"].alias("passages")
    )
