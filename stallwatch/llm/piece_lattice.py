"""Sample segmentations from the lattice of a SentencePiece vocabulary, vectorized over a batch of texts.

The lattice has an edge for every piece that matches somewhere in a text's bytes. The forward pass sums
the weights of all paths to each position. The backward pass then starts from the end and samples each edge
in proportion to the weight of the paths through it, which yields an exact path sample (Kudo, ACL 2018).

Texts are split into independent segments, mostly words, at byte pairs that occur in no piece, since no
piece can span them. The forward pass runs once for each distinct segment.

All pieces that end at a position are suffixes of the longest one, so only the longest is stored for
each position. The others are found through the vocabulary's suffix links.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stallwatch.llm.words import GOLDEN_GAMMA, mix64, to_utf8_buffers
from stallwatch.operators.matrices import list_sizes, to_list_array

NO_PIECE = -1
MIN_VECTORIZED_SEGMENTS = 16


@dataclass(frozen=True)
class Lattice:
    """Result of the forward pass. Each segment has a position before its first byte, and one after every byte.

    `longest` is the longest piece that ends at each position, or `NO_PIECE` at the start of a segment.
    `totals` is the log of the total weight of all paths to each position. `weights` holds the pieces' log-weights.
    """

    longest: np.ndarray
    totals: np.ndarray
    weights: np.ndarray


class PieceVocabulary:
    """SentencePiece vocabulary: each id's bytes, the normal pieces' log-probabilities, and 256 byte-fallback pieces.

    With `dummy_prefix`, a text is encoded as if it began with a space.
    """

    def __init__(
        self,
        piece_bytes: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        dummy_prefix: bool,
    ):
        self._spellings = pa.array([*piece_bytes, b""], pa.large_binary())
        self._byte_ids = np.array(byte_ids)
        self._dummy_prefix = dummy_prefix
        self._scores = np.full(len(piece_bytes), min(scores.values()))
        self._scores[list(scores)] = list(scores.values())
        self._sizes = np.array([len(byte_seq) for byte_seq in piece_bytes])
        self._shorter = _build_suffix_links(piece_bytes, scores, byte_ids)
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        # Build a trie with transitions keyed by node * 256 + byte. Transition i leads to node i + 1.
        transitions, piece_by_node = {}, {}
        for piece in scores:
            node = 0
            for byte in piece_bytes[piece]:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            for pair in pairwise(piece_bytes[piece]):
                self._adjacent[pair] = True
        self._steps = pd.Index(list(transitions))
        self._pieces_at = np.array(
            [piece_by_node.get(node, NO_PIECE) for node in range(len(transitions) + 1)]
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample ids for each text in proportion to P(pieces) ** alpha. Deterministic for a given text and seed."""
        data, offsets = to_utf8_buffers(texts)
        if self._dummy_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
            offsets = offsets + np.append(0, np.cumsum(is_nonempty))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_data, distinct_offsets = to_utf8_buffers(segments.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)

        # Each random value is a hash of the text's seed and the position in the text.
        stream_seeds = (
            mix64(seeds.view(np.uint64)) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )
        stream_seeds = np.repeat(
            stream_seeds, np.diff(np.searchsorted(segment_offsets, offsets))
        )
        positions = (distinct_offsets[1:] + np.arange(len(distinct_offsets) - 1))[
            segments.indices.to_numpy()
        ]
        piece_by_end = self._sample_backward(
            lattice, positions, segment_offsets[1:], stream_seeds
        )
        ends = np.flatnonzero(piece_by_end != NO_PIECE)
        list_offsets = np.searchsorted(ends, offsets, side="right").astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, piece_by_end[ends], mask=texts.is_null()
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null, unknown and control ids are skipped."""
        flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
        empty_id = len(self._spellings) - 1
        parts = to_list_array(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            ),
            list_sizes(ids),
        )
        decoded = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        if self._dummy_prefix:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, b""),
                decoded,
            )
        return pc.if_else(ids.is_valid(), decoded, None).cast(pa.binary())

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte within its segment, defaulting to the byte-fallback piece."""
        longest = self._byte_ids[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        cursors = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(cursors):
            nodes = self._steps.get_indexer(nodes * 256 + data[cursors]) + 1
            pieces = self._pieces_at[nodes]
            matches = np.flatnonzero(pieces != NO_PIECE)
            longest[cursors[matches]] = pieces[matches]
            active = np.flatnonzero((nodes > 0) & ~is_last[cursors])
            cursors = cursors[active] + 1
            nodes = nodes[active]
        return longest

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> Lattice:
        """Run the forward pass byte by byte, vectorized across segments. The last few long ones finish individually."""
        longest = np.insert(self._longest_pieces(data, offsets), offsets[:-1], NO_PIECE)
        lattice = Lattice(
            np.append(longest, NO_PIECE), np.zeros(len(longest)), alpha * self._scores
        )
        positions = np.flatnonzero(longest == NO_PIECE) + 1
        while len(positions) >= MIN_VECTORIZED_SEGMENTS:
            pieces = longest[positions]
            rows = np.arange(len(positions))
            log_totals = self._through(lattice, positions, pieces)
            while len(
                active := np.flatnonzero((pieces := self._shorter[pieces]) != NO_PIECE)
            ):
                pieces, rows = pieces[active], rows[active]
                log_totals[rows] = np.logaddexp(
                    log_totals[rows], self._through(lattice, positions[rows], pieces)
                )
            lattice.totals[positions] = log_totals
            positions = positions[lattice.longest[positions + 1] != NO_PIECE] + 1
        with_suffixes = cache(self._with_suffixes)
        for position in positions.tolist():
            while (piece := lattice.longest[position]) != NO_PIECE:
                lattice.totals[position] = np.logaddexp.reduce(
                    self._through(lattice, position, with_suffixes(piece))
                )
                position += 1
        return lattice

    def _sample_backward(
        self,
        lattice: Lattice,
        positions: np.ndarray,
        ends: np.ndarray,
        stream_seeds: np.ndarray,
    ) -> np.ndarray:
        """Return the sampled piece that ends at each byte offset of the texts, or `NO_PIECE`.

        Each segment is traversed backward from its last lattice position and its end offset in the texts. The last
        few long segments are sampled at all positions at once, keeping only the samples on the resulting path.
        """
        piece_by_end = np.full(ends.max(initial=0) + 1, NO_PIECE, np.int32)
        while len(positions) >= MIN_VECTORIZED_SEGMENTS:
            piece_by_end[ends] = pieces = self._draw(
                lattice, positions, _sample_uniform(stream_seeds, ends)
            )
            sizes = self._sizes[pieces]
            positions, ends = positions - sizes, ends - sizes
            active = np.flatnonzero(lattice.longest[positions] != NO_PIECE)
            positions = positions[active]
            ends = ends[active]
            stream_seeds = stream_seeds[active]
        for position, end, stream_seed in zip(
            positions.tolist(), ends.tolist(), stream_seeds
        ):
            distances = np.arange(np.argmax(lattice.longest[position::-1] == NO_PIECE))
            pieces = self._draw(
                lattice,
                position - distances,
                _sample_uniform(stream_seed, end - distances),
            )
            distance = 0
            while distance < len(pieces):
                piece_by_end[end - distance] = pieces[distance]
                distance += self._sizes[pieces[distance]]
        return piece_by_end

    def _with_suffixes(self, piece: int) -> np.ndarray:
        pieces = [piece]
        while (piece := self._shorter[piece]) != NO_PIECE:
            pieces.append(piece)
        return np.array(pieces)

    def _through(
        self, lattice: Lattice, positions: np.ndarray | int, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of the paths that end at each position with the given piece."""
        return lattice.weights[pieces] + lattice.totals[positions - self._sizes[pieces]]

    def _draw(
        self, lattice: Lattice, positions: np.ndarray, random_values: np.ndarray
    ) -> np.ndarray:
        """Choose a piece ending at each position by inverse CDF sampling, trying candidates from longest to shortest."""
        pieces = candidates = lattice.longest[positions]
        rows = np.arange(len(positions))
        remaining = random_values
        while len(rows):
            remaining = remaining - np.exp(
                self._through(lattice, positions, candidates)
                - lattice.totals[positions]
            )
            candidates = self._shorter[candidates]
            active = np.flatnonzero((remaining >= 0) & (candidates != NO_PIECE))
            rows = rows[active]
            remaining = remaining[active]
            positions = positions[active]
            candidates = candidates[active]
            pieces[rows] = candidates
        return pieces


def _sample_uniform(stream_seeds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (mix64(stream_seeds + offsets.view(np.uint64) * GOLDEN_GAMMA) >> 32).view(
        np.int64
    ) / 2**32


def _build_suffix_links(
    piece_bytes: list[bytes], normal_ids: Iterable[int], byte_ids: list[int]
) -> np.ndarray:
    """Map each piece to its longest proper suffix piece, using byte fallback for an out-of-vocabulary last character."""
    piece_by_bytes = {piece_bytes[piece]: piece for piece in normal_ids}
    suffix_links = np.full(len(piece_bytes), NO_PIECE)
    for byte_seq, piece in piece_by_bytes.items():
        if len(byte_seq.decode()) > 1:
            suffixes = (
                piece_by_bytes[byte_seq[start:]]
                for start in range(1, len(byte_seq))
                if byte_seq[start:] in piece_by_bytes
            )
            suffix_links[piece] = next(suffixes, byte_ids[byte_seq[-1]])
    return suffix_links
