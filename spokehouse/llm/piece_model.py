"""Array representation of a SentencePiece model for batched encoding and decoding.

Throughout this module, a plain space represents the model's word boundary marker U+2581.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from itertools import pairwise

import numpy as np
import sentencepiece

from spokehouse.llm.batches import lengths_to_offsets

SPACE_MARKER = "▁"
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Hash tables have 2^20 slots, indexed by the top bits of the hash.
_SLOT_SHIFT = 44
_NO_MERGE = np.inf

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX = 3, 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """The pieces of a unigram or BPE model, without user-defined or unused pieces."""

    def __init__(self, model_file: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        message = _parse_proto_fields(model_file)
        piece_types = [
            _read_proto_field(piece, _PIECE_TYPE, _NORMAL) for piece in message[_PIECES]
        ]
        model_type = _read_proto_field(
            b"".join(message[_TRAINER]), _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        texts = [
            self.processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in range(len(piece_types))
        ]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == _NORMAL
        }
        scores = np.array(
            [self.processor.get_score(piece_id) for piece_id in range(len(piece_types))]
        )

        self.unknown = self.processor.unk_id()
        self.longest = max(map(len, vocab))
        self.byte_pieces = np.array(
            [
                texts.index(f"<0x{byte:02X}>")
                for byte in range(256)
                if _BYTE in piece_types
            ],
            np.int32,
        )
        # Unigram models score individual pieces. BPE scores only rank the merges, so adjacent pairs are scored instead.
        self.merges = MergeChecker(vocab, scores) if model_type == _BPE else None
        self.scores = np.zeros_like(scores) if self.merges else scores
        self.scores[self.unknown] = self.scores.min() - 10
        self._index_keys(vocab)

        # Whether two bytes are adjacent in any piece, indexed by the pair as a big-endian integer.
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            [
                first << 8 | second
                for text in vocab
                for first, second in pairwise(text.encode())
            ]
        ] = True

        surfaces = [
            _decode_piece(text, piece_type)
            for text, piece_type in zip(texts, piece_types)
        ]
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_offsets = lengths_to_offsets(
            [len(surface) for surface in surfaces]
        )
        # Pieces whose leading space is the encoder's dummy prefix when they start a text.
        self.has_added_space = np.zeros(len(piece_types), bool)
        if _read_proto_field(b"".join(message[_NORMALIZER]), _DUMMY_PREFIX, 1):
            self.has_added_space[
                [piece_id for text, piece_id in vocab.items() if text[0] == " "]
            ] = True

    def _index_keys(self, vocab: dict[str, int]) -> None:
        keys = np.ones(len(vocab), np.uint64)
        code_points = np.array(list(vocab)).view(np.uint32).reshape(len(vocab), -1)
        lengths = np.array([len(text) for text in vocab])
        for i in range(self.longest):
            keys = np.where(i < lengths, (keys + code_points[:, i]) * HASH_FACTOR, keys)
        order = np.argsort(keys)
        self._keys, self._pieces = (
            keys[order],
            np.array(list(vocab.values()), np.int32)[order],
        )

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """Occupancy flags and start offsets into the sorted keys, indexed by the top bits of a hash."""
        offsets = lengths_to_offsets(
            np.bincount((self._keys >> _SLOT_SHIFT).view(np.int64), minlength=1 << 20)
        )
        return np.diff(offsets) > 0, offsets.astype(np.int32)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes in the vocabulary and return the indices of the matches and their piece IDs.

        A piece's key starts at 1 and is updated to ``(key + c) * HASH_FACTOR`` for each code point ``c``.
        """
        (is_occupied, slot_offsets), slots = self._directory, (
            hashes >> _SLOT_SHIFT
        ).view(np.int64)
        candidates = np.flatnonzero(is_occupied[slots])
        lookup_keys = hashes[candidates]
        positions = slot_offsets[slots[candidates]]
        collisions = np.flatnonzero(self._keys[positions] < lookup_keys)
        positions[collisions] = np.searchsorted(
            self._keys[:-1], lookup_keys[collisions]
        )
        is_match = self._keys[positions] == lookup_keys
        return candidates[is_match], self._pieces[positions[is_match]]


class MergeChecker:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is valid, so a Viterbi
    pass can find that encoding. For each piece, this stores the intermediate states of its merge sequence: the
    first and last symbols, and the rank of the next merge.
    """

    def __init__(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        self._count = len(scores)
        ranks = {text: -float(scores[piece_id]) for text, piece_id in vocab.items()}
        # State 0 represents the unknown piece, which never merges.
        states = [(self._count, self._count, _NO_MERGE)]
        merge_ranks = {}
        self._first_state = np.zeros(self._count, np.int64)
        self._is_unreachable = np.zeros(self._count, bool)
        if not all(char in vocab for text in vocab for char in text):
            raise ValueError("every character of a piece must itself be a piece")
        for text, piece_id in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merge_ranks[
                        self._pair(vocab[text[:split]], vocab[text[split:]])
                    ] = ranks[text]
            self._first_state[piece_id], symbols, rank = len(states), list(text), 0.0
            while rank != _NO_MERGE:
                candidates = (
                    (ranks.get(left + right, _NO_MERGE), i)
                    for i, (left, right) in enumerate(pairwise(symbols))
                )
                rank, i = min(candidates, default=(_NO_MERGE, 0))
                states.append((vocab[symbols[0]], vocab[symbols[-1]], rank))
                self._is_unreachable[piece_id] = len(symbols) > 1
                symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
        self._first_symbol, self._last_symbol, self._next_rank = map(
            np.array, zip(*states)
        )
        self._join_keys, self._join_ranks = map(
            np.array, zip(*sorted({-1: _NO_MERGE, **merge_ranks}.items()))
        )

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache. Each slot stores the latest pair hashed to it, with the result in the lowest bit."""
        return np.full(1 << 20, -1, np.int64)

    def fits(self, left: int, right: int) -> bool:
        """Scalar version of :meth:`fit`."""
        pair = self._pair(left, right)
        entry = self._remembered.item(
            pair * int(HASH_FACTOR) % (1 << 64) >> _SLOT_SHIFT
        )
        return (
            entry & 1
            if entry >> 1 == pair
            else self.fit(np.array([left]), np.array([right]))[0]
        )

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether encoding the concatenated text produces the same two pieces."""
        pairs = self._pair(left.astype(np.int64), right)
        slots = (pairs.view(np.uint64) * HASH_FACTOR >> _SLOT_SHIFT).view(np.int64)
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = self._remembered[slots[misses]] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first. Reject pairs where a cross-boundary merge comes first."""
        is_valid = ~self._is_unreachable[right]
        pending = np.arange(len(left))
        left_state = self._first_state[left]
        right_state = self._first_state[right]
        while len(pending):
            pairs = self._pair(
                self._last_symbol[left_state], self._first_symbol[right_state]
            )
            positions = np.searchsorted(self._join_keys[:-1], pairs)
            boundary_rank = np.where(
                self._join_keys[positions] == pairs,
                self._join_ranks[positions],
                _NO_MERGE,
            )
            left_rank = self._next_rank[left_state]
            right_rank = self._next_rank[right_state]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE
            )
            left_state = left_state + (left_rank <= right_rank)
            right_state = right_state + (left_rank > right_rank)
            pending = pending[is_active]
            left_state = left_state[is_active]
            right_state = right_state[is_active]
        return is_valid

    def _pair[Ids: (int, np.ndarray)](self, left: Ids, right: Ids) -> Ids:
        return left * (self._count + 1) + right


def _decode_piece(text: str, piece_type: int) -> bytes:
    """Return the decoded bytes of a piece."""
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5])
    return {_NORMAL: text, _UNKNOWN: " ⁇ ", _CONTROL: ""}[piece_type].encode()


def _read_proto_field(message: bytes, field_number: int, default: int) -> int:
    return (_parse_proto_fields(message)[field_number] or [default])[-1]


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: varints as integers, everything else as bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + length])
            offset += length
    return fields
