"""Pretrained model loaders for `stallwatch.learning.serving`. No model weights ship with this package.

An ONNX model is a directory containing `model.onnx` and `tokenizer.json`. It must be accessible to every
executor, for example via `spark-submit --archives`. Model dependencies are imported lazily at load time.
"""

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np

from stallwatch.learning.serving import Classifier, Encoder, Lemmatiser

# The hypothesis that a text must entail to match a label in zero-shot classification.
HYPOTHESIS_TEMPLATE = "This example is {}."


class OnnxTextModel:
    """A transformer that processes text of any length in overlapping windows of `window` tokens."""

    def __init__(
        self,
        folder: str,
        window: int = 384,
        batch_size: int = 32,
        providers: Sequence[str] | None = None,
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        self.batch_size = batch_size
        self.tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
        self.pad_id = (self.tokenizer.padding or {}).get("pad_id", 0)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(
            window, stride=window // 8, strategy="only_first"
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            f"{folder}/model.onnx", options, providers
        )

    def run(
        self,
        inputs: list[str] | list[tuple[str, str]],
        postprocess: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of `postprocess(output, mask)` per window, and the starting row offset of each input."""
        window_groups = [
            [encoding, *encoding.overflowing]
            for encoding in self.tokenizer.encode_batch(inputs)
        ]
        windows = [window for group in window_groups for window in group]
        # Batch windows of similar length together to reduce padding overhead.
        order = np.argsort([len(window) for window in windows], kind="stable")
        batches = batched((windows[index] for index in order), self.batch_size)
        batch_results = [postprocess(*self._infer(batch)) for batch in batches]
        window_counts = np.array([len(group) for group in window_groups])
        return (
            np.concatenate(batch_results)[np.argsort(order)],
            np.cumsum(window_counts) - window_counts,
        )

    def _infer(self, windows: Sequence) -> tuple[np.ndarray, np.ndarray]:
        max_length = max(1, len(windows[-1]))
        for window in windows:
            window.pad(max_length, pad_id=self.pad_id)
        tensors = {
            "input_ids": np.array([window.ids for window in windows], np.int64),
            "attention_mask": np.array(
                [window.attention_mask for window in windows], np.int64
            ),
            "token_type_ids": np.array(
                [window.type_ids for window in windows], np.int64
            ),
        }
        outputs = self.session.run(
            None, {spec.name: tensors[spec.name] for spec in self.session.get_inputs()}
        )
        return outputs[0], tensors["attention_mask"]


def onnx_entailment_classifier(
    folder: str,
    entailment_index: int = -1,
    hypothesis: str = HYPOTHESIS_TEMPLATE,
    **options,
) -> Classifier:
    """Load an entailment model as a zero-shot classifier (Yin, Hay and Roth, EMNLP 2019).

    A label's logit is the maximum entailment logit for its `hypothesis` across all windows of the text.
    """
    model = OnnxTextModel(folder, **options)

    def classify(texts: list[str], labels: Sequence[str]) -> np.ndarray:
        pairs = [(text, hypothesis.format(label)) for text in texts for label in labels]
        logits, offsets = model.run(
            pairs, lambda output, mask: output[:, entailment_index]
        )
        return np.maximum.reduceat(logits, offsets).reshape(len(texts), len(labels))

    return classify


def onnx_sentence_encoder(folder: str, **options) -> Encoder:
    """Load an encoder that mean-pools a transformer's token embeddings across all windows of a text."""
    model = OnnxTextModel(folder, **options)

    def sum_and_count_tokens(output: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.einsum("wtd,wt->wd", output, mask), mask.sum(axis=1)]
        )

    def encode(texts: list[str]) -> np.ndarray:
        totals = np.add.reduceat(*model.run(texts, sum_and_count_tokens))
        return totals[:, :-1] / np.maximum(totals[:, -1:], 1)

    return encode


def spacy_lemmatiser(model_name: str) -> Lemmatiser:
    """Load a lemmatiser from an installed spaCy model."""
    import spacy

    nlp = spacy.load(model_name, disable=["parser", "ner"])
    return lambda words: [
        "".join(token.lemma_ for token in doc).lower() for doc in nlp.pipe(words)
    ]
