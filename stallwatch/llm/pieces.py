"""Encode text as sampled SentencePiece ids for subword regularization, and decode ids back to text."""

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from stallwatch.llm.frames import with_fields
from stallwatch.llm.piece_lattice import PieceVocabulary
from stallwatch.llm.words import iter_chunks

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"


def load_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    Only the driver needs the file. A unigram model scores its pieces by log-probability. A BPE model
    only ranks them, so their probabilities are approximated from the rank using Zipf's law.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte pieces, so it cannot encode every text without loss"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]
    scores = [model.get_score(piece) for piece in normal_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)]
    piece_bytes = {
        piece: model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
        for piece in normal_ids
    }
    piece_bytes.update((piece, bytes([byte])) for byte, piece in enumerate(byte_ids))
    return PieceVocabulary(
        [piece_bytes.get(piece, b"") for piece in range(len(model))],
        dict(zip(normal_ids, scores)),
        byte_ids,
        dummy_prefix=model.encode("a", out_type=str)[0].startswith(SPACE_MARKER),
    )


def encode_sampled(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add `piece_ids` (a sampled segmentation of `text`), `n_pieces` and `lossless` (whether the text round-trips).

    An `alpha` of 0 makes all segmentations equally likely, and larger values favor the most probable. Sampling
    depends only on the text, the row's `key` and `seed`, so it is deterministic across retries and repartitioning.
    Use a different seed for each epoch. Rows with equal texts and equal or null keys get the same ids.

    Text is not normalized, and out-of-vocabulary characters fall back to byte pieces. An empty text has no
    pieces. A null text has null ids and 0 pieces. Both count as lossless.
    """

    @arrow_udf("piece_ids array<int>, n_pieces int, lossless boolean")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for chunk in iter_chunks(pc.binary_length(texts)):
                ids = vocabulary.sample(texts[chunk], seeds[chunk].to_numpy(), alpha)
                is_lossless = pc.equal(
                    vocabulary.spell(ids), texts[chunk].cast(pa.binary())
                )
                columns = [
                    ids,
                    ids.value_lengths().fill_null(0),
                    is_lossless.fill_null(True),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["piece_ids", "n_pieces", "lossless"]
                )

    return with_fields(docs, encode_batches("text", xxhash64(lit(seed), key)))


def decode(piece_ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode a list of piece ids to text. A null list decodes to null.

    Control, null and unknown ids are skipped. Invalid UTF-8 sequences are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_chunks(ids.value_lengths()):
                yield vocabulary.spell(ids[chunk])

    return make_valid_utf8(decode_batches(piece_ids).cast("string"))
