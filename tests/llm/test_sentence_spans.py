"""Tests for sentence span deduplication on synthetic texts."""

from cartlake.llm.queries import sentence_span_dedup
from cartlake.llm.sentence_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.support import make_edge_case_df, generate_text, read_texts
from tests.support import assert_rows_equal


def brute_force_span_dedup(texts):
    """Scan the documents in ID order and remove previously seen sentence spans.

    A span is tracked if it meets the minimum length and dropping either its first or its last
    sentence (at least one of the two) would make it too short.
    """

    def meets_min_length(span):
        size = sum(len(sentence.encode()) + 1 for sentence in span)
        return size >= 200 or (len(span) >= 3 and size >= 120)

    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        sentences, duplicate_indices = split_sentences(text or ""), set()
        normalized = tuple(" ".join(sentence.split()) for sentence in sentences)
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = normalized[start:end]
                if meets_min_length(span[1:]) and meets_min_length(span[:-1]):
                    break
                if meets_min_length(span):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        deduped_text = text and "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        rows.append(
            (
                doc_id,
                len(sentences),
                len(duplicate_indices),
                len(text or "") - len(deduped_text or ""),
                deduped_text,
            )
        )
    return rows


def test_sentence_splitting_is_lossless():
    sentences = [
        ' \nHe said "Go!" ',
        "Version 2.0 is out... ",
        "a line\n\n",
        "你好。",
        "the end",
    ]
    assert split_sentences("".join(sentences)) == sentences
    assert split_sentences("") == []


def test_removes_all_but_first_occurrence(spark):
    passage = generate_text("passage", 64)
    long_sentence = generate_text("rambling", 60).replace(".", "") + "."
    texts = {
        5: f"{generate_text(5, 16)} {passage}\n{generate_text(6, 16)}",
        -1: f"{generate_text(1, 24)}\n{passage} {long_sentence}",
        7: passage.replace(" ", " \t"),
        8: f"{generate_text(8, 8)} {long_sentence} {generate_text(9, 8)}",
        9: f"{generate_text(10, 40)} " * 2000,
        10: "Yes. No. Maybe.",
        11: "Yes. No. Maybe.",
        12: None,
        13: "",
        14: " \n",
        2**63 - 1: generate_text("long", 40_000),
    }
    result = remove_repeated_spans(make_edge_case_df(spark, texts)).collect()
    assert_rows_equal(result, brute_force_span_dedup(texts))
    changed = {row.doc_id: row.text for row in result if row.text != texts[row.doc_id]}
    assert changed == {
        5: f"{generate_text(5, 16)} {generate_text(6, 16)}",
        7: "",
        8: f"{generate_text(8, 8)} {generate_text(9, 8)}",
        9: f"{generate_text(10, 40)} ",
    }


def test_deduplicates_spans_with_fixed_sentence_count(spark):
    docs = make_edge_case_df(spark, {1: "A. B. C. D.", 2: "X. B. C. Y. D."})
    result = remove_repeated_spans(docs, SpanRule(length=2, min_bytes=0))
    assert_rows_equal(
        result.select("doc_id", "text"), [(1, "A. B. C. D."), (2, "X. Y. D.")]
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    assert_rows_equal(
        sentence_span_dedup(spark, sample), brute_force_span_dedup(read_texts(sample))
    )
