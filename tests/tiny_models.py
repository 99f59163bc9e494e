"""Synthetic ONNX models, small enough to verify by hand, with the same directory layout as real exports.

Each word in `WORDS` has a one-hot embedding, and all other tokens map to the zero vector. The
`onnx` package is not a dependency, so the few protobuf fields that a model needs are encoded directly.
"""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

WORDS = ["price", "portion", "taste", "service"]
TOKENS = ["[PAD]", "[UNK]", "[SEP]", *WORDS]
EMBEDDINGS = np.eye(len(TOKENS), dtype=np.float32)[:, -len(WORDS) :]

# ONNX enum values for two tensor element types and the integer attribute type.
FLOAT, INT64, INTEGER_ATTRIBUTE = 1, 7, 2


def write_encoder(model_dir: Path) -> str:
    """Write a model that outputs the embedding of each token."""
    return _write_model(
        model_dir,
        ["input_ids"],
        {"embeddings": EMBEDDINGS},
        [_encode_node("Gather", "embeddings input_ids", "out")],
    )


def write_entailment_model(model_dir: Path) -> str:
    """Write a model whose last logit counts occurrences of the hypothesis word in the premise."""
    initializers = {
        "embeddings": EMBEDDINGS,
        "sides": np.array([[0], [1]], np.float32),
        "token_axis": np.array([1], np.int64),
        "head": np.array([[-1, 0, 1]] * len(WORDS), np.float32),
    }
    nodes = [
        _encode_node("Gather", "embeddings input_ids", "tokens"),
        _encode_node("Gather", "sides token_type_ids", "side"),
        _encode_node("Mul", "tokens side", "hypothesis_tokens"),
        _encode_node("Sub", "tokens hypothesis_tokens", "premise_tokens"),
        _encode_node(
            "ReduceSum", "hypothesis_tokens token_axis", "hypothesis", keepdims=0
        ),
        _encode_node("ReduceSum", "premise_tokens token_axis", "premise", keepdims=0),
        _encode_node("Mul", "premise hypothesis", "shared"),
        _encode_node("MatMul", "shared head", "out"),
    ]
    return _write_model(model_dir, ["input_ids", "token_type_ids"], initializers, nodes)


def _write_model(
    model_dir: Path,
    inputs: list[str],
    initializers: dict[str, np.ndarray],
    nodes: list[bytes],
) -> str:
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "tiny"),
        *((5, _encode_tensor(name, array)) for name, array in initializers.items()),
        *((11, _encode_value_info(name, INT64)) for name in inputs),
        (12, _encode_value_info("out", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKENS)}, "[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "$A [SEP]", "$A [SEP] $B:1 [SEP]:1", [("[SEP]", 2)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def _encode_node(op_type: str, inputs: str, output: str, **attributes: int) -> bytes:
    attribute_fields = (
        (5, _encode_message((1, name), (3, value), (20, INTEGER_ATTRIBUTE)))
        for name, value in attributes.items()
    )
    return _encode_message(
        *((1, name) for name in inputs.split()),
        (2, output),
        (4, op_type),
        *attribute_fields,
    )


def _encode_tensor(name: str, array: np.ndarray) -> bytes:
    element_type = FLOAT if array.dtype == np.float32 else INT64
    return _encode_message(
        *((1, size) for size in array.shape),
        (2, element_type),
        (8, name),
        (9, array.tobytes()),
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
