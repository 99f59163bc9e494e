"""Test subword sampling for segmentation distribution, reproducibility and round-trip decoding."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm.piece_lattice import PieceVocabulary
from stallwatch.llm.pieces import DEFAULT_MODEL, decode, encode_sampled, load_vocabulary
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁\nthe<s>ﬁ"), max_size=5),
    st.floats(0, 5),
)
def test_text_round_trips_with_custom_and_sentencepiece_decoders(
    vocabulary, library, texts, alpha
):
    ids = vocabulary.sample(pa.array(texts, pa.string()), np.arange(len(texts)), alpha)
    assert vocabulary.spell(ids).cast(pa.string()).to_pylist() == texts
    assert [
        piece_ids if piece_ids is None else library.decode(piece_ids) or ""
        for piece_ids in ids.to_pylist()
    ] == texts


@pytest.mark.parametrize("alpha", [0, 0.5, 2])
def test_segmentations_are_sampled_in_proportion_to_weight(alpha):
    scores = {"a": -1.0, "b": -2.0, "ab": -1.5, "ba": -2.5, "aba": -4.0, "bab": -3.0}
    piece_bytes = [
        *(bytes([byte]) for byte in range(256)),
        *(piece.encode() for piece in scores),
    ]
    small_vocabulary = PieceVocabulary(
        piece_bytes,
        dict(enumerate(scores.values(), 256)),
        list(range(256)),
        dummy_prefix=False,
    )

    def enumerate_segmentations(text: str) -> list[tuple]:
        prefixes = [piece for piece in [*scores, "?"] if text.startswith(piece)]
        return (
            [
                (prefix, *rest)
                for prefix in prefixes
                for rest in enumerate_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        path: math.exp(alpha * sum(scores.get(piece, 0) for piece in path))
        for path in enumerate_segmentations("ababa?ab")
    }
    ids = small_vocabulary.sample(
        pa.array(["ababa?ab"] * 50_000), np.arange(50_000), alpha
    ).to_pylist()
    sample_counts = Counter(
        tuple(piece_bytes[piece_id].decode() for piece_id in piece_ids)
        for piece_ids in ids
    )
    assert set(sample_counts) <= set(weights)
    expected_probabilities = [
        weight / sum(weights.values()) for weight in weights.values()
    ]
    assert [sample_counts[path] / 50_000 for path in weights] == pytest.approx(
        expected_probabilities, abs=0.008
    )


def test_sampling_depends_only_on_key_text_and_seed(spark, vocabulary):
    rng = random.Random(0)
    docs_df = create_docs_df(
        spark, enumerate([generate_prose(rng) for _ in range(20)] * 2)
    )

    def encode_to_dict(df, **options) -> dict:
        return dict(
            values(encode_sampled(df, vocabulary, **options), "doc_id", "piece_ids")
        )

    baseline = encode_to_dict(docs_df)
    assert (
        encode_to_dict(docs_df.filter("doc_id % 3 = 0").repartition(5)).items()
        <= baseline.items()
    )
    assert (
        baseline[0] != baseline[20]
        and baseline[0] != encode_to_dict(docs_df, seed=1)[0]
    )


def test_sampling_long_repeated_sequences_is_independent_of_batching(vocabulary):
    texts = pa.array(
        [
            pattern * repeats
            for pattern in (" ", "=", "the", "é🍚")
            for repeats in range(200, 220)
        ]
    )
    batched_ids = vocabulary.sample(texts, np.arange(len(texts)), 0.2).to_pylist()
    unbatched_ids = [
        vocabulary.sample(texts[i : i + 1], np.array([i]), 0.2)[0].as_py()
        for i in range(len(texts))
    ]
    assert batched_ids == unbatched_ids


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters(
    vocabulary, library
):
    ids = vocabulary.sample(
        pa.array(["café 🍚 日本"] * 200), np.arange(200), 0
    ).to_pylist()
    fallback_pieces = {
        tuple(
            library.id_to_piece(piece_id)
            for piece_id in piece_ids
            if library.is_byte(piece_id)
        )
        for piece_ids in ids
    }
    assert fallback_pieces == {tuple(f"<0x{byte:02X}>" for byte in "🍚".encode())}


def test_handles_edge_cases_and_empty_input(spark, vocabulary):
    docs = [
        (None, "twice"),
        (None, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 20_000)]),
    ]
    encoded_df = encode_sampled(
        add_conflicting_columns(create_docs_df(spark, docs), "piece_ids"), vocabulary
    ).cache()
    assert_conflicting_columns_preserved(encoded_df)
    assert (
        collect_sorted_rows(
            encoded_df.select("doc_id", decode("piece_ids", vocabulary))
        )
        == docs
    )
    first_row, second_row, null_row, empty_row, *other_rows = values(
        encoded_df, "doc_id", "piece_ids", "n_pieces", "lossless"
    )
    assert (
        first_row == second_row
        and null_row == (0, None, 0, True)
        and empty_row == (1, [], 0, True)
    )
    assert all(
        len(ids) == num_pieces and lossless
        for _, ids, num_pieces, lossless in other_rows
    )
    assert (
        collect_sorted_rows(encode_sampled(create_docs_df(spark, []), vocabulary)) == []
    )


def test_decode_handles_special_and_invalid_ids(spark, vocabulary, library):
    ids = [
        library.bos_id(),
        *library.encode("chicken rice"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    assert collect_sorted_rows(
        make_dataframe(spark, "ids array<int>", [(ids,)]).select(
            decode("ids", vocabulary)
        )
    ) == [("chicken rice�",)]
