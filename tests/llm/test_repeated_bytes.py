"""Tests for suffix arrays and exact substring deduplication on synthetic texts, checked against brute force."""

import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from cartlake.llm import suffix_arrays
from cartlake.llm.queries import suffix_array_dedup
from cartlake.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import make_edge_case_df, generate_text, read_texts
from tests.support import assert_rows_equal


def brute_force_repeated_bytes(texts, length):
    """Yield the expected rows by counting every `length`-byte window in the corpus and removing the repeated ones."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for doc_id, text in encoded.items():
        is_repeated = np.zeros(len(text), bool)
        for offset, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                is_repeated[offset : offset + length] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), list(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~is_repeated].tobytes()


def assert_matches_brute_force(spark, texts, length, **options):
    result = remove_repeated_bytes(
        make_edge_case_df(spark, texts), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert_rows_equal(actual, brute_force_repeated_bytes(texts, length))


@pytest.mark.parametrize("wide_bucket", [0, 10**9], ids=["by-bucket", "by-suffix"])
def test_suffix_and_lcp_arrays_match_naive_sort(monkeypatch, wide_bucket):
    monkeypatch.setattr(suffix_arrays, "_WIDE_BUCKET", wide_bucket)
    rng, fibonacci = random.Random(2), [b"a", b"ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_inputs = [
        bytes(rng.choices(range(1, rng.choice([3, 5, 256])), k=rng.randrange(150)))
        for _ in range(150)
    ]
    for content in [
        b"",
        b"a" * 300,
        b"ab" * 99,
        b"mississippi",
        *fibonacci,
        *random_inputs,
        random_inputs[5] * 4,
    ]:
        content += b"\0"
        text, expected = np.frombuffer(content, np.uint8), sorted(
            range(len(content)), key=lambda offset: content[offset:]
        )
        suffix_array = suffix_arrays.build_suffix_array(text)
        assert suffix_array.tolist() == expected
        expected_lcp = [
            0,
            *(
                len(commonprefix([content[left:], content[right:]]))
                for left, right in pairwise(expected)
            ),
        ]
        assert (
            suffix_arrays.compute_permuted_lcp(text, suffix_array)[
                suffix_array
            ].tolist()
            == expected_lcp
        )


def test_handles_length_threshold_overlaps_and_edge_cases(spark):
    at_threshold = generate_text(1, 200, "abcdef")[:400]
    below_threshold = generate_text(2, 200, "abcdef")[:399]
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        at_threshold[:200],
        at_threshold[200:],
        "a" * 400,
    ]
    texts += [
        "b" * 401,
        "ü" * 5000,
        "xyz" * 134,
        "uvw" * 135,
        long_text,
        f"é{long_text[300_000:301_000]}é",
        long_text[-400:],
    ]
    texts += [f"{generate_text(3, 100)}{suffix}" for suffix in "äö"] + [
        generate_text(4, 90) * 2,
        "\0" * 500,
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts, -2)), 400)


def test_skewed_anchor_is_split_across_shards_without_losing_matches(spark):
    passage = generate_text("passage", 30)
    line = generate_text("line", 10)[:50]
    texts = {
        n: f"{generate_text(n, 20, 'ab')} {(passage, line, '')[n % 3]} {generate_text(n % 70, 20, 'ab')}"
        for n in range(200)
    }
    assert_matches_brute_force(spark, texts, 64, shard_bytes=250)


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeated_bytes(
            read_texts(sample), 400
        )
    ]
    assert_rows_equal(suffix_array_dedup(spark, sample), expected)
