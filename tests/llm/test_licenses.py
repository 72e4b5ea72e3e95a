"""Tests for license notice detection on synthetic texts."""

import re

import pytest

from cartlake.llm.corpus import create_literal_df
from cartlake.llm.licenses import COMMON_TEMPLATES, TEMPLATE_SCHEMA, find_licenses
from cartlake.llm.queries import BASE_PHRASES, license_scan
from tests.llm.support import (
    documents,
    ascii_lower,
    make_edge_case_df,
    generate_text,
    read_texts,
    with_edge_cases,
    write_table,
)
from tests.support import assert_rows_equal


def brute_force_license_scan(texts):
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
        matches = [
            (i, label)
            for i in range(len(words))
            for tokens, label in phrases
            if words[i : i + len(tokens)] == tokens
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def assert_valid_license_scan(result, texts):
    assert_rows_equal([row[:6] for row in result], brute_force_license_scan(texts))
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_counts_every_phrase_occurrence(spark, tmp_path):
    texts = [None, "", "cc by", "CC BY-NC cc_by_nc cc by cc by nc"]
    texts += ["Under the\nMIT license; Apache License, Version 2.0"]
    texts += [
        "under the MIT licenses",
        "under the\u00a0mit license",
        "under the mit x the mit license",
        "écc by nc",
    ]
    texts += [
        f"{generate_text(1, 100_000)} cc by nc",
        "cc by nc " * 5000,
        "😀 cc\0by\x7fnc",
        "All rights reserved.",
    ]
    texts = dict(enumerate(texts))
    result = license_scan(
        spark, write_table(tmp_path, with_edge_cases(documents(texts)))
    ).collect()
    assert_valid_license_scan(result, texts)
    assert max(result).labels == "all-rights-reserved"


def test_matches_edited_notices_but_not_reordered_words(spark):
    notice = next(text for label, text, _ in COMMON_TEMPLATES if label == "gpl")
    edited = notice.replace("you can", "you, dear reader, can").replace(
        "the terms of ", ""
    )
    words = notice.split()
    reordered = " ".join(words[18:] + words[9:18] + words[:9])
    texts = {
        1: f"{generate_text(1, 10)} {notice} {notice}",
        2: f"{generate_text(2, 5)} {edited} {generate_text(3, 5)}",
        3: reordered,
    }
    matches = find_licenses(
        make_edge_case_df(spark, texts),
        create_literal_df(spark, COMMON_TEMPLATES * 2, TEMPLATE_SCHEMA),
    )
    actual = [
        (row.doc_id, row.label, row.first_word, row.end_word, row.score == 1)
        for row in matches.collect()
    ]
    assert_rows_equal(
        actual,
        [(1, "gpl", 10, 39, True), (1, "gpl", 39, 68, True), (2, "gpl", 5, 33, False)],
    )


def test_matches_notice_adjacent_to_repeated_fragments(spark):
    notice = next(text for label, text, _ in COMMON_TEMPLATES if label == "unlicense")
    texts = {
        1: f"{notice} The public domain belongs to all.",
        2: f"This is free! {notice}",
        3: f"{notice} {'the public domain ' * 2000}{'this is free ' * 2000}{notice}",
    }
    matches = find_licenses(
        make_edge_case_df(spark, texts),
        create_literal_df(spark, COMMON_TEMPLATES, TEMPLATE_SCHEMA),
    )
    assert_rows_equal(
        matches.select("doc_id", "first_word", "end_word", "score"),
        [(1, 0, 11, 1.0), (2, 3, 14, 1.0), (3, 0, 11, 1.0), (3, 12_011, 12_022, 1.0)],
    )


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(
            make_edge_case_df(spark, {1: "x"}),
            create_literal_df(spark, [("mit", "MIT License", 1.0)], TEMPLATE_SCHEMA),
        )


def test_sample_corpus_matches_brute_force(spark, sample):
    assert_valid_license_scan(license_scan(spark, sample).collect(), read_texts(sample))
