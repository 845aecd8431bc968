"""The corpus here, insults included, is made up for the tests."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import generate_text, replace_words, create_partitioned_df
from tests.support import create_arrow_table, rows, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_transforms_input_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        n: f"{generate_text(n, 120)}\nAll pages end with this line" for n in range(60)
    }
    texts |= {
        n: f"{generate_text(n, 40)} nitwit buffoon scoundrel" for n in range(60, 90)
    }
    texts |= {90: texts[1], 91: replace_words(generate_text(2, 120), 1, 0)}
    texts |= {92: None, 93: "", 94: generate_text(94, 50_000)}
    records = [
        (n, text, None, f"source {n % 3}", len(text or "")) for n, text in texts.items()
    ]
    records += [(None, "a text that has no id", None, None, None), records[3]]
    labels = [(n, int(n >= 60)) for n in range(85)]
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )

    docs = create_partitioned_df(spark, records, DOCUMENTS_SCHEMA)
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = results[name] = spark.read.parquet(str(tmp_path / name))

    clean_ids = [None, *range(60), 92, 93, 94]
    assert set(values(results["toxicity"], "doc_id")) == {*clean_ids, 90, 91}
    assert set(values(results["line_dedup"], "doc_id")) == {*clean_ids, 91}
    assert rows(
        results["line_dedup"].filter("doc_id < 2"), "doc_id", "text", "n_chars"
    ) == [
        (0, texts[0], len(texts[0])),
        (1, generate_text(1, 120), len(generate_text(1, 120))),
    ]
    assert values(results["near_duplicates"], "doc_id") == clean_ids
    mixed_ids = values(results["mixing"], "doc_id")
    assert set(mixed_ids) < set(clean_ids)
    assert len(mixed_ids) > len(set(mixed_ids))
    assert values(results["packing"].filter("start = 0"), "doc_id") == mixed_ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(create_arrow_table([], LABELS_SCHEMA), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_sequences_except_last_are_full_on_sample_data(spark, sample_dir):
    sequence_lengths = rows(
        corpus_pipeline.run(spark, sample_dir).groupBy("sequence_id").sum("length")
    )
    assert [sequence_id for sequence_id, _ in sequence_lengths] == list(
        range(len(sequence_lengths))
    )
    assert {n_tokens for _, n_tokens in sequence_lengths[:-1]} == {2048}
