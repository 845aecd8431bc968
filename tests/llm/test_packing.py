import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lauter.llm import queries
from lauter.llm.packing import assemble_sequences, pack_documents
from lauter.llm.tokens import Encoder
from tests.llm.samples import generate_text, read_sample_rows, create_partitioned_df
from tests.support import get_executed_plan

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
ENCODER = Encoder(VOCABULARY.read_text("utf-8"))
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　aZé语🙂1.,'", "  ", "'s", "word", "<|endoftext|>"]


def get_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [get_token_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = VOCABULARY.with_name("word_bpe_49k.json")
    texts = ["Two  Words", None, "é\n"]
    expected = [get_token_ids(text, Tokenizer.from_file(str(path))) for text in texts]
    assert encode_texts(Encoder(path.read_text("utf-8")), texts) == expected


def test_sequences_preserve_all_tokens_in_order(spark):
    records = [
        (1, generate_text(1, 30)),
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, generate_text(2, 30_000)),
    ]
    records += [(5, "twice"), (5, "twice"), (6, "été 🙂")]
    expected_tokens = [
        token for _, text in records for token in [*get_token_ids(text), 1]
    ]
    chunks_df = pack_documents(
        create_partitioned_df(spark, records), VOCABULARY, end_id=1, sequence_length=100
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(chunks_df)

    sequences = sorted(
        assemble_sequences(chunks_df, pad_id=7, sequence_length=100).collect()
    )
    assert [
        token for s in sequences for token in unpack_token_ids(s.ids)[: s.n_tokens]
    ] == expected_tokens
    assert {s.n_tokens for s in sequences[:-1]} == {100}
    packed_doc_ids = [b.doc_id for s in sequences for b in s.boundaries if b.start == 0]
    assert packed_doc_ids == [doc_id for doc_id, _ in records]


@pytest.mark.parametrize(
    ("n_docs", "expected"), [(3, [1, 1, 1, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_docs, expected
):
    docs = create_partitioned_df(spark, [(doc_id, "") for doc_id in range(n_docs)])
    [sequence] = assemble_sequences(
        pack_documents(docs, VOCABULARY, 1, 6), 9, 6
    ).collect()
    assert unpack_token_ids(sequence.ids) == expected


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_partitioned_df(spark, []), VOCABULARY, 1).count() == 0


def test_each_token_in_sample_data_is_in_exactly_one_chunk(spark, sample_dir):
    tokens_by_doc = {
        i: [*get_token_ids(t), 1]
        for i, t in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for chunk in (
        queries.packed_pieces(spark, sample_dir).sort("sequence_id", "offset").collect()
    ):
        assert (chunk.start, chunk.offset) == (
            doc_offsets[chunk.doc_id],
            sequence_offsets[chunk.sequence_id],
        )
        ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start :][: chunk.length].tobytes()
        )
        assert chunk.doc_tokens == len(ids)
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert set(list(sequence_offsets.values())[:-1]) == {2048}
