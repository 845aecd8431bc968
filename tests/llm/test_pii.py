"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lauter.llm import queries
from lauter.llm.pii import detect_pii, redact, format_spans
from lauter.llm.pii_mentions import find_mentions, find_rule_matches
from tests.llm.samples import generate_text, read_sample_rows, create_partitioned_df
from tests.support import create_df, rows

FRAGMENTS = [
    *"@.-_+ ()a1é",
    "b.c",
    "25",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "1.2.3",
    "[at]",
]


def is_valid_card_number(digits):
    luhn_digits = "".join(
        str(int(d) * 2) if i % 2 else d for i, d in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


def find_pii_by_regex(text):
    def extract_digits(value):
        return "".join(re.findall("[0-9]", value))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: is_valid_card_number(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_discovered_pii(spark, texts, **options):
    detections = rows(
        detect_pii(create_partitioned_df(spark, list(enumerate(texts))), **options)
    )
    return {
        texts[i][s.start : s.end]: s.kind
        for i, spans in detections
        for s in spans
        if not s.by_rule
    }


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_rules_match_reference_regexes(text):
    expected = find_pii_by_regex(text)
    assert list(find_rule_matches(text)) == expected
    for kind, start, end in find_mentions(text):
        assert kind or not any(
            start < rule_end and rule_start < end
            for _, rule_start, rule_end in expected
        )


def test_discovered_identifiers_bootstrap_new_patterns(spark, as_if_large):
    local_numbers = [f"555-01{n:02}" for n in range(40)]
    texts = [
        f"{generate_text(n, 3)} call me on +1 202 555 {n:04} {generate_text(-n, 3)}"
        for n in range(1, 300)
    ]
    texts += [
        f"{generate_text(n, 3)} call me on {number}"
        for n, number in enumerate(local_numbers)
    ]
    texts += [f"Fax: {number}" for number in [*local_numbers, "(030) 555/0199"]]
    texts += [f"Write to user{n}@mail.example" for n in range(20)]
    texts += ["Write to jo [at] mail [dot] example", "Order 123456789 of 2024-01-02"]
    assert get_discovered_pii(spark, texts) == {
        **dict.fromkeys([*local_numbers, "(030) 555/0199"], "phone"),
        "jo [at] mail [dot] example": "email",
    }


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    words = ["badge", "pass", "permit", "ticket", "token", "voucher"]
    shared_ids = [f"AB-{n}" for n in range(1000, 1030)]
    ids_by_step = [
        [f"AB-2{step}{n:02}" for n in range(10)] for step in range(len(words) + 1)
    ]
    # The shared IDs alone leave a pattern below the confidence threshold, so each pattern
    # is accepted only once the IDs from the previous step are known.
    texts = [
        f"{word} {value}"
        for step, word in enumerate(words)
        for value in shared_ids + ids_by_step[step] + ids_by_step[step + 1]
    ]
    seeds = create_df(
        spark,
        [(v, "badge") for v in shared_ids + ids_by_step[0]],
        "value string, kind string",
    )
    assert get_discovered_pii(spark, texts, seeds=seeds) == {
        text.split()[1]: "badge" for text in texts
    }


def test_learns_new_pii_type_from_seeds_and_ignores_duplicate_mentions(spark):
    seed_rows = [(f"AB-{n}", "badge") for n in range(1000, 1020)]
    seeds = create_df(spark, seed_rows, "value string, kind string")
    texts = [f"staff badge AB-{n}" for n in range(1000, 1021)]
    texts += ["host 192.0.2.1"] * 50 + ["host 20240102"]
    assert get_discovered_pii(spark, texts, seeds=seeds) == {
        f"AB-{n}": "badge" for n in range(1000, 1021)
    }


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    repetitive_text = " ".join(part * 200_000 for part in ("a", "1", "1.", "a@", "+"))
    records = [
        (None, "🙂 a@b.example"),
        (1, None),
        (2, ""),
        (3, f"{'é' * 10**6} 192.0.2.1"),
    ]
    records += [
        *[(4, "x +4222222222222 y a@b.example!")] * 2,
        (5, repetitive_text.replace("1.", "999.")),
    ]
    docs = create_partitioned_df(spark, records)
    pii_df = detect_pii(docs)
    assert rows(pii_df.select("doc_id", format_spans(F.col("spans")))) == [
        (None, "email:2:13"),
        (1, ""),
        (2, ""),
        (3, "ip:1000001:1000010"),
        *[(4, "email:19:30,card:3:16,phone:2:16")] * 2,
        (5, ""),
    ]
    joined_df = pii_df.filter("doc_id = 4").join(
        docs.select("doc_id", "text"), "doc_id"
    )
    assert (
        joined_df.select(redact(F.col("text"), F.col("spans"))).first()[0]
        == "x <phone> y <email>!"
    )


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(create_partitioned_df(spark, [])).count() == 0


def test_report_matches_reference_regexes_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_pii_by_regex(text)
        )
        counts = [spans.count(f"{kind}:") for kind in ("email", "ip", "card", "phone")]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert rows(queries.personal_data_report(spark, sample_dir)) == expected
