"""The insults and their obfuscated variants are synthetic test data."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from lauter.llm import char_model, deobfuscation, queries
from lauter.llm.deobfuscation import DOUBLING_COST
from lauter.llm.toxicity import (
    STEM_LENGTHS,
    Lexicon,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import generate_text, read_sample_rows, create_partitioned_df
from tests.support import create_df, rows, values

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "blockhead", "scoundrel", "buffoon"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "N I T W I T": "nitwit",
    "bl0ckh3@d!!": "blockhead",
    "b.l.o.c.k.h.e.a.d": "blockhead",
    "$coundre1": "scoundrel",
    "scouuuunndrel": "scoundrel",
    "buffooooon": "buffoon",
    "b u f f 0 0 n": "buffoon",
    "n*twit": "nitwit",
    "n i t w i t b u f f o o n": "nitwit buffoon",
}


def random_words(seed, n_words, length):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(n_words)]


@pytest.fixture(scope="module")
def model(spark):
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        words = (
            generate_text(doc_id, 60).split()
            + rng.sample(INSULTS, 2 * is_toxic)
            + [str(doc_id)]
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(is_toxic)))
    docs += [(doc_id, f"{docs[0][1]} teapot") for doc_id in range(400, 430)] + [
        (None, None)
    ]
    labels += [(doc_id, 1) for doc_id in range(400, 430)] + [
        (None, 1),
        (1, None),
        (999, 1),
        (0, 1),
    ]
    return fit_toxicity(
        create_partitioned_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_deobfuscates_insults_and_preserves_plain_words(spark, model):
    cases = OBFUSCATIONS | {
        "Buffoon, 315 bade-lima.": "buffoon 315 bade lima",
        "?!": "",
        "": "",
    }
    docs = create_partitioned_df(spark, list(enumerate(cases)))
    assert dict(docs.select("text", model.restored("text")).collect()) == cases


def test_deobfuscation_is_robust_to_millions_of_unrelated_words(spark):
    texts = [f"{generate_text(n, 60)} {' '.join(INSULTS)} {n}" for n in range(40)]
    texts += [" ".join(random_words(n, 10_000, 6)) for n in range(200)]
    ngram_counts = char_model.count_char_ngrams(
        create_partitioned_df(spark, list(enumerate(texts)))
    )
    restored = (
        deobfuscation.Deobfuscator(ngram_counts)
        .restore(pa.array(list(OBFUSCATIONS)))
        .joined()
    )
    assert dict(zip(OBFUSCATIONS, restored.to_pylist())) == OBFUSCATIONS


@pytest.mark.parametrize("n_keys", [0, 1, 100_000])
def test_count_table_returns_stored_counts_and_zero_for_unseen_keys(n_keys):
    keys = np.arange(2 * n_keys + 1) << char_model.SYMBOL_BITS
    counts = np.arange(n_keys) + 2**40
    table = char_model.CountTable(keys[:n_keys], counts)
    assert table.look_up(keys).tolist() == [*counts, *[0] * (n_keys + 1)]


def test_decoder_finds_minimum_cost_path(model):
    ngram_counts = model.characters.value
    rng = random.Random(1)

    def advance(context, character):
        symbol = char_model.to_symbols(np.array([ord(character)]))
        context = np.array([context])
        [neg_log_prob] = char_model.negative_log_probability(
            ngram_counts, context, symbol
        )
        return char_model.advance_contexts(context, symbol)[0], neg_log_prob

    def enumerate_paths(remaining, prefix, context, cost):
        is_in_word = context != char_model.WORD_START_CONTEXT
        if not remaining:
            yield cost + is_in_word * advance(context, " ")[1], prefix.split()
            return
        for code_point, edit_cost in deobfuscation.get_char_candidates(remaining[0]):
            if code_point == deobfuscation.NOTHING or (
                chr(code_point) == " " and not is_in_word
            ):
                yield from enumerate_paths(
                    remaining[1:], prefix, context, cost + edit_cost
                )
                continue
            next_context, neg_log_prob = advance(context, chr(code_point))
            yield from enumerate_paths(
                remaining[1:],
                prefix + chr(code_point),
                next_context,
                cost + edit_cost + neg_log_prob,
            )
            if chr(code_point).isalpha() and prefix.endswith(chr(code_point)):
                yield from enumerate_paths(
                    remaining[1:], prefix, context, cost + edit_cost + DOUBLING_COST
                )

    spans = ["".join(rng.sample("nitlob10$.-@", 5)) for _ in range(60)]
    for span, decoded in zip(
        spans, deobfuscation.decode(pa.array(spans), ngram_counts).to_pylist()
    ):
        paths = list(enumerate_paths(span, "", char_model.WORD_START_CONTEXT, 0.0))
        assert decoded.split() in [
            words for cost, words in paths if cost < min(paths)[0] + 1e-9
        ]


def test_drops_obfuscated_insults_and_keeps_clean_documents(spark, model):
    toxic_texts = [
        f"{generate_text(-n, 25)} {variant} ba bl0ckhead buff00n"
        for n, variant in enumerate(OBFUSCATIONS)
    ]
    clean_texts = [f"{generate_text(1_000 + n, 50)} teapot" for n in range(30)]
    docs = create_partitioned_df(spark, list(enumerate(toxic_texts + clean_texts)))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "text") == sorted(clean_texts)


def test_learns_toxicity_from_multiple_weak_features(spark):
    rng = random.Random(2)
    toxic_words = [f"grr{word}" for word in set(generate_text(7, 60).split())]

    def build_text(doc_id):
        return " ".join(
            [
                generate_text(doc_id, 30),
                *rng.sample(toxic_words, 3 if doc_id % 4 else 9),
            ]
        )

    docs = create_partitioned_df(
        spark, [(doc_id, build_text(doc_id)) for doc_id in range(1_500)]
    )
    labels = create_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1_000)],
        LABELS_SCHEMA,
    )
    scores = rows(
        score_toxicity(docs.filter("doc_id >= 1000"), fit_toxicity(docs, labels))
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 == 0) for doc_id, score in scores]) > 0.9
    )


def test_learns_stem_from_few_documents_with_multiple_word_forms(spark):
    def build_text(doc_id, n_forms):
        forms = [
            f"nitwit{suffix}" for suffix in generate_text(-doc_id - 1, n_forms).split()
        ]
        return " ".join([generate_text(doc_id, 40), *forms])

    toxic_rows = [(doc_id, build_text(doc_id, 3)) for doc_id in range(3)]
    toxic_rows += [
        (doc_id, f"{build_text(doc_id, 0)} buffoon blockhead")
        for doc_id in range(3, 30)
    ]
    clean_rows = [(doc_id, build_text(doc_id, 0)) for doc_id in range(30, 200)]
    labels = create_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(200)], LABELS_SCHEMA
    )
    trained_model = fit_toxicity(
        create_partitioned_df(spark, toxic_rows + clean_rows), labels
    )
    held_out_df = create_partitioned_df(
        spark,
        [(doc_id, build_text(doc_id, doc_id % 2 * 3)) for doc_id in range(200, 210)],
    )
    assert values(drop_toxic(held_out_df, trained_model), "doc_id") == list(
        range(200, 210, 2)
    )


def test_lexicon_contains_all_frequent_words_and_stems(spark):
    rng = random.Random(3)
    # No word repeats a letter, so deobfuscation leaves every word unchanged.
    words = ["".join(rng.sample(ascii_lowercase, 9)) for _ in range(60_000)]
    docs = create_partitioned_df(
        spark, [(n, " ".join(rng.sample(words, len(words)))) for n in range(10)]
    )
    trained_model = fit_toxicity(
        docs, create_df(spark, [(n, int(n == 0)) for n in range(10)], LABELS_SCHEMA)
    )
    n_features = sum(
        len({word[:length] for word in words}) for length in (None, *STEM_LENGTHS)
    )
    assert len(Lexicon(*trained_model.lexicon.value).features) == n_features


def test_model_trained_without_words_drops_no_documents(spark):
    docs = create_partitioned_df(spark, [(1, ""), (2, None), (3, "?!")])
    trained_model = fit_toxicity(
        docs, create_df(spark, [(1, 0), (2, 0), (3, 0)], LABELS_SCHEMA)
    )
    assert drop_toxic(docs, trained_model).count() == 3


def test_handles_edge_case_rows(spark, model):
    filler = generate_text(5, 100_000)
    records = [
        (None, "nitwit buffoon"),
        (1, None),
        (2, ""),
        (3, filler),
        (4, "1l0!" * 20_000),
    ]
    records += [(5, f"{filler} {' '.join(INSULTS * 200)}"), *[(6, "unheard")] * 2]
    scores = [
        score
        for _, score in rows(
            score_toxicity(create_partitioned_df(spark, records), model)
        )
    ]
    assert [score >= 0.3 for score in scores] == [
        True,
        *[False] * 4,
        True,
        False,
        False,
    ]
    assert scores[1] == scores[2] == scores[6] == scores[7] > 0


def test_model_trained_on_empty_input_drops_no_documents(spark):
    untrained_model = fit_toxicity(
        create_partitioned_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(create_partitioned_df(spark, []), untrained_model).count() == 0
    )
    assert (
        drop_toxic(
            create_partitioned_df(spark, [(1, "n1twit"), (2, None)]), untrained_model
        ).count()
        == 2
    )


def test_held_out_precision_and_recall_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
