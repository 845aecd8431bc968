import random
from os.path import commonprefix

import pytest

from lauter.llm import line_dedup, queries
from lauter.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    generate_text,
    uses_python_udf,
    read_sample_rows,
    create_partitioned_df,
)
from tests.support import get_executed_plan, rows


def is_within_edit_distance(left, right, max_edits):
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    skips = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def brute_force_line_dedup(records, max_edits):
    seen_by_length, result = {}, []
    for doc_id, text in sorted(records):
        retained_lines = []
        for line in text.split("\n"):
            trimmed = line.strip(" \t\r")
            lengths = range(len(trimmed) - max_edits, len(trimmed) + max_edits + 1)
            candidates = (
                other
                for length in lengths
                for other in seen_by_length.get(length, ())
                if other
            )
            if not trimmed or not any(
                is_within_edit_distance(trimmed, other, max_edits)
                for other in candidates
            ):
                retained_lines.append(line)
            seen_by_length.setdefault(len(trimmed), set()).add(trimmed)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def build_corpus_with_typos(lengths, n_lines):
    """Build documents from synthetic lines, each with up to three random edits."""
    rng, lines = random.Random(0), []
    originals = ["".join(rng.choices("abé🙂 ", k=length)) for length in lengths]
    for _ in range(n_lines):
        line = rng.choice(originals + ["ab" * (lengths[-1] // 2)])
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "x"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    return [
        (doc_id, "\n".join(lines[doc_id::100]))
        for doc_id in rng.sample(range(100), 100)
    ]


@pytest.mark.parametrize(
    ("max_edits", "lengths"),
    [
        (0, [0, 3, 20]),
        (1, [*range(18), 63, 64, 65, 72, 73, 97, 256, 1_057, 2_500]),
        (2, range(16)),
    ],
)
def test_deduplication_matches_brute_force(spark, max_edits, lengths):
    records = build_corpus_with_typos(lengths, 40 * len(lengths))
    result = dedup_lines(create_partitioned_df(spark, records), max_edits)
    assert rows(result, "doc_id", "text") == brute_force_line_dedup(records, max_edits)


def test_handles_skew_from_a_line_shared_by_all_documents(spark, as_if_large):
    records = [
        (i, f"Menu\n{generate_text(i, 9)}\nPage {i} of the manual") for i in range(120)
    ]
    result = dedup_lines(create_partitioned_df(spark, records))
    assert rows(result, "doc_id", "text") == brute_force_line_dedup(records, 1)


def test_templated_lines_use_salted_join_key(spark, as_if_large):
    columns = [
        "id AS place",
        "id div 99 AS context",
        "string(id) AS window",
        "2 AS width",
    ]
    windows_df = spark.range(100).selectExpr(*columns)
    shared_df = line_dedup._filter_shared_contexts(windows_df, lambda df, purpose: df)
    assert "_salt" in get_executed_plan(shared_df)
    assert rows(shared_df, "place") == [(position,) for position in range(99)]


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 40_000)
    docs = create_partitioned_df(
        spark,
        [
            (None, "first of all"),
            (1, None),
            (2, ""),
            (3, f"first of all!\n\n \n{long_line}\n\n"),
            (4, f"{long_line[:1000]}{long_line[1001:]}\n\tfirst of all\r\nown"),
            *[(5, "said twice\nsaid twice")] * 2,
        ],
    ).withColumnRenamed("pos", "removed_lines")
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines_"]
    assert rows(result, "doc_id", "text", "removed_lines_", "lines") == [
        (None, "first of all", [], "other"),
        (1, None, [], "other"),
        (2, "", [], "other"),
        (3, f"\n \n{long_line}\n\n", [0], "other"),
        (4, "own", [0, 1], "other"),
        *[(5, "said twice", [1], "other")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_partitioned_df(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    records = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert rows(result, "doc_id", "text") == brute_force_line_dedup(records, 1)
    assert not uses_python_udf(result)
