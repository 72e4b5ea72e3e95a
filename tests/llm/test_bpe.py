"""Test BPE against the reference library that produced the tokenizer files, using synthetic edge-case texts."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm import bpe
from cartlake.llm.queries import TOKENIZER_FILE, bpe_round_trip
from cartlake.llm.vocabulary import Vocabulary
from tests.llm.support import make_edge_case_df, generate_text, read_texts
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\r\n\t x \u00a0\u2028\x1c\x85\u180e",
    "It's THEY'RE 'S ''ll",
    "ΟΔΟΣ İstanbul ẞ ǅ K",
    "e\u0301 \u0301 Å 한글",
    "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|><|endoftext|>",
    "12 ½ ٣ Ⅷ",
    "👩‍👩‍👧 \x00\ufffd",
    "a" * 1001,
    "ab" * 500,
    "." * 77,
    "\U00011935\U00011930 \U00010d50a \u1ac0\u0323",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return Vocabulary.from_file(tokenizer_path(request.param)), Tokenizer.from_file(
        str(tokenizer_path(request.param))
    )


def assert_matches_reference_tokenizer(vocabulary, reference_tokenizer, texts):
    expected_ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    actual_ids = bpe.encode_texts(vocabulary, pa.array(texts))
    assert [
        text
        for text, actual, expected in zip(texts, actual_ids.to_pylist(), expected_ids)
        if actual != expected
    ] == []
    assert list(
        bpe.decode_ids(vocabulary, actual_ids)
    ) == reference_tokenizer.decode_batch(expected_ids, skip_special_tokens=False)


def test_matches_reference_on_edge_case_and_repetitive_texts(both):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices("aaooh! \n'sé", k=rng.randrange(60))) for _ in range(3000)
    ]
    assert_matches_reference_tokenizer(*both, EDGE_CASE_TEXTS + repetitive_texts)
    assert_matches_reference_tokenizer(*both, [""])


def test_matches_reference_across_unicode_planes(both):
    characters = [
        chr(code)
        for code in (
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x20000, 0x34000, 16),
        )
    ]
    assert_matches_reference_tokenizer(
        *both, [f"a{character}1" for character in characters]
    )


def test_rows_round_trip_through_spark(spark):
    vocabulary = Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))
    docs = make_edge_case_df(
        spark, dict(enumerate([None, *EDGE_CASE_TEXTS, generate_text("long", 200_000)]))
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_rows_equal(decoded_df, docs.select("doc_id", "text").fillna("").collect())


def test_decode_skips_null_and_unknown_ids(both):
    vocabulary, reference_tokenizer = both
    ids = pa.array([None, [70, None, -5, 10**6, 127]], pa.list_(pa.int32()))
    assert list(bpe.decode_ids(vocabulary, ids)) == [
        "",
        reference_tokenizer.decode([70, 127]),
    ]


def test_rejects_out_of_order_merges(tmp_path):
    config = json.loads(tokenizer_path(TOKENIZER_FILE).read_text())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="precedes one of its parts"):
        Vocabulary.from_file(tmp_path / "reversed.json")


def test_matches_reference_on_sample_corpus(spark, sample):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    expected = []
    for doc_id, text in read_texts(sample).items():
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, sample), expected)
