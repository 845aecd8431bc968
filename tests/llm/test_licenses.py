import random

import pytest

from lauter.llm import queries
from lauter.llm.license_templates import (
    COMMON_NAMES,
    TEMPLATES,
    notice_template,
    phrase_template,
    tokenize,
)
from lauter.llm.licenses import scan_licenses
from tests.llm.samples import generate_text, read_sample_rows, create_partitioned_df
from tests.support import rows


def brute_force_license_scan(text, templates, threshold=0.8, stride=64):
    words, matches = tokenize(text or ""), []
    block_length = (
        stride + max(len(tokenize(template.text)) for template in templates) - 1
    )
    for template_index, template in enumerate(templates):
        template_words = tokenize(template.text)
        for start in range(0, len(words), 1 if template.is_phrase else stride):
            if template.is_phrase:
                score = float(
                    words[start : start + len(template_words)] == template_words
                )
            else:
                block = set(words[start : start + block_length])
                has_keywords = block >= set(tokenize(template.key_words))
                score = (
                    has_keywords
                    * len(block & set(template_words))
                    / len(set(template_words))
                )
            if score >= threshold:
                matches.append((start, template_index, template.label, score))
    return len(words), sorted(matches)


def collect_matches(result):
    return [
        (i, n_words, list(map(tuple, matches))) for i, n_words, matches in rows(result)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(25)]

    def build_text(length):
        return " ".join(rng.choices(words, [1 / n for n in range(1, 26)], k=length))

    templates = [
        notice_template(f"n{n}", rng.choice(["", "w3"]), build_text(n))
        for n in range(3, 16)
    ]
    templates += [
        phrase_template("pair", "w0 w0"),
        phrase_template("triple", "w1 w0 w2"),
    ]
    records = [(doc_id, build_text(doc_id)) for doc_id in range(90)]
    result = scan_licenses(
        create_partitioned_df(spark, records), templates, threshold, block_words=8
    )
    assert collect_matches(result) == [
        (i, *brute_force_license_scan(t, templates, threshold, 8)) for i, t in records
    ]


def test_handles_edge_case_rows_and_reworded_notices(spark, as_if_large):
    wrapped_notice = "// Permission is granted, free of charge, to any\n// person obtaining a copy of "
    records = [
        (None, "CC-BY"),
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 64 * 2_000 - 2)} GNU general.\nPublic_LICENSE"),
        (4, "MİT License, émit license, MIT licensed, by cc"),
        *[(5, f"{wrapped_notice}this software and its documentation files")] * 2,
    ]
    result = collect_matches(scan_licenses(create_partitioned_df(spark, records)))
    assert result == [
        (i, *brute_force_license_scan(text, TEMPLATES)) for i, text in records
    ]
    labels = [[label for _, _, label, _ in matches] for _, _, matches in result]
    assert labels == [["cc-by"], [], [], ["gpl"], [], ["mit"], ["mit"]]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_partitioned_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    def format_labels(matches):
        return ",".join(sorted({label for _, _, label, _ in matches}))

    expected = []
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        (n_words, name_matches), (_, all_matches) = (
            brute_force_license_scan(text, t) for t in (COMMON_NAMES, TEMPLATES)
        )
        first, last = (
            (name_matches[0][0], name_matches[-1][0]) if name_matches else (None, None)
        )
        max_score = max((score for *_, score in all_matches), default=0.0)
        stats = (n_words, len(name_matches), first, last)
        expected.append(
            (
                doc_id,
                *stats,
                format_labels(name_matches),
                format_labels(all_matches),
                max_score,
            )
        )
    assert rows(queries.license_report(spark, sample_dir)) == expected
