"""License notice detection by diagonal voting, using only built-in Spark functions.

Document word n-grams are joined to template n-grams by hash. Each match votes for a *diagonal*: the word offset at
which the template would start. An exact copy puts all its votes on one diagonal, while insertions and deletions
shift later votes to a nearby one. Neighbouring diagonals are merged into a candidate span, which is then verified
against the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    deduplicate_by_id,
    semi_join_ids,
    text_or_empty,
)
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

TEMPLATE_SCHEMA = "label string, text string, min_score double"

# License names require an exact match. Standard notices allow a fuzzy match.
COMMON_TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License", 1.0),
    ("all-rights-reserved", "All rights reserved", 1.0),
    ("cc-by-sa", "CC BY-SA", 1.0),
    ("cc0", "CC0 1.0 Universal", 1.0),
    ("gpl-2", "GNU General Public License, version 2", 1.0),
    ("gpl-3", "GNU General Public License, version 3", 1.0),
    ("lgpl", "GNU Lesser General Public License", 1.0),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.8,
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.8,
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.8,
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.8,
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.8,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)

NGRAM_WORDS = 3
MAX_DRIFT = 5

# ASCII digits and letters, plus all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def word_count() -> Column:
    """Count the words in `text`, using the same tokenization as the license scan."""
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(df: DataFrame, ngram_words: int, position_col: str) -> DataFrame:
    """Explode `words` into one row per n-gram, with its offset in `position_col` and its hash in `gram`."""
    words = col("words")
    starts = when(
        size(words) >= ngram_words, sequence(lit(0), size(words) - ngram_words)
    )
    hashes = transform(
        starts, lambda start: xxhash64(*(words[start + i] for i in range(ngram_words)))
    )
    return df.select(
        *df.drop("words").columns, posexplode(hashes).alias(position_col, "gram")
    )


def _drop_dominated_diagonals(
    diagonals: DataFrame, neighbour_window: WindowSpec
) -> DataFrame:
    """Drop each diagonal whose template range is covered by a neighbour with more votes.

    These come from phrases repeated next to a notice. Merging them would widen its span until it fails verification.
    """
    start = col("first") - col("diagonal")
    end = col("last") - col("diagonal")
    neighbours = collect_list(
        struct("votes", start.alias("start"), end.alias("end"))
    ).over(neighbour_window)

    def dominates(neighbour: Column) -> Column:
        return (
            (neighbour["votes"] > col("votes"))
            & (neighbour["start"] <= start)
            & (neighbour["end"] >= end)
        )

    return (
        diagonals.withColumn("neighbours", neighbours)
        .filter(~exists("neighbours", dominates))
        .drop("neighbours")
    )


def _find_candidate_spans(
    texts: DataFrame, templates: DataFrame, ngram_words: int, max_drift: int
) -> DataFrame:
    """Return `doc_id`, `template`, `first_word` and `end_word` for each band of diagonals with enough votes."""
    is_exact = col("min_score") >= 1
    # Each changed word loses up to `ngram_words` votes.
    min_votes = (
        size("words")
        - ngram_words
        + 1
        - ngram_words * ceil((1 - col("min_score")) * size("words"))
    )
    rules = templates.select(
        "template",
        "words",
        when(is_exact, 0).otherwise(max_drift).alias("drift"),
        min_votes.alias("needed"),
    )
    template_ngrams = broadcast_if_small(_explode_ngrams(rules, ngram_words, "offset"))
    matches = skew_safe_join(
        _explode_ngrams(texts.select("doc_id", _words()), ngram_words, "position"),
        template_ngrams,
        "gram",
        "inner",
    )

    group_keys = ["doc_id", "template", "drift", "needed"]
    diagonals = matches.groupBy(
        *group_keys, (col("position") - col("offset")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    diagonals = _drop_dominated_diagonals(
        diagonals, diagonal_window.rangeBetween(-max_drift, max_drift)
    )
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )
    spans = bands.groupBy(*group_keys, "band").agg(
        F.sum("votes").alias("votes"),
        F.min("first").alias("first_word"),
        (F.max("last") + ngram_words).alias("end_word"),
    )
    return spans.filter(col("votes") >= col("needed")).select(
        "doc_id", "template", "first_word", "end_word"
    )


def _with_passages(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `passage` column with the words in each span. Only documents with a span are tokenized again."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("template", "first_word", "end_word")).alias("spans")
    )
    candidate_docs = semi_join_ids(texts, spans_by_doc.select("doc_id")).join(
        spans_by_doc, "doc_id"
    )
    # The explode stops Spark from inlining tokenization into the loop over a span's words.
    tokenized = candidate_docs.withColumn("words", explode(array(_words())))

    def with_passage(span: Column) -> Column:
        span_words = transform(
            sequence(span["first_word"], span["end_word"] - 1),
            lambda i: col("words")[i],
        )
        return span.withField("passage", concat_ws(" ", span_words))

    return tokenized.select("doc_id", inline(transform("spans", with_passage)))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return one row per template match: `doc_id`, `label`, `wording`, `first_word`, `end_word` and `score`.

    A template has a `label`, a `text` of at least `ngram_words` words, and a `min_score`. ASCII case and punctuation
    are ignored; `wording` is the normalized template. Word offsets are 0-based and end-exclusive. The score is 1
    minus the edit distance divided by the longer string's length. For a template with `min_score` 1, every
    occurrence is reported, including overlapping ones. Other templates tolerate deletions and insertions of up to
    `max_drift` words each, and an exact copy is found even when surrounded by repeats of its own phrases.

    Null and empty texts have no matches, and texts are never truncated. Duplicate templates count once.
    Rows with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    templates = (
        templates.select("label", "text", "min_score")
        .dropna()
        .select("label", "min_score", _words())
    )
    templates = stage(
        templates.distinct().withColumn(
            "template", xxhash64("label", "min_score", "words")
        )
    )
    if short_template := templates.filter(size("words") < ngram_words).first():
        raise ValueError(
            f"a template of {short_template.label} has fewer than {ngram_words} words"
        )

    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    passages = _with_passages(
        stage(_find_candidate_spans(texts, templates, ngram_words, max_drift)), texts
    )
    normalized_templates = templates.select(
        "template", "label", "min_score", concat_ws(" ", "words").alias("wording")
    )
    distance = levenshtein("passage", "wording") / greatest(
        length("passage"), length("wording")
    )
    score = when(col("passage") == col("wording"), 1.0).otherwise(1 - distance)
    scored = skew_safe_join(
        passages, normalized_templates, "template", "inner"
    ).withColumn("score", score)
    verified = scored.filter(col("score") >= col("min_score"))
    return verified.select(
        "doc_id", "label", "wording", "first_word", "end_word", "score"
    )
