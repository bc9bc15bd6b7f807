"""SentencePiece encoding (batched Viterbi) and decoding. Both are narrow transformations, with no shuffle.

Texts are split into words at boundaries that no piece can span. Each distinct word in a slice is segmented once,
vectorised across words of the same length, and its pieces are copied to every occurrence.
"""

from __future__ import annotations

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spokehouse.llm.batches import (
    SLICE_SIZE,
    apply_in_slices,
    lengths_to_offsets,
    concat_ranges,
)
from spokehouse.llm.columns import column, sanitise_text, with_struct_fields
from spokehouse.llm.piece_model import HASH_FACTOR, SPACE_MARKER, PieceModel

# Minimum number of equal-length long words needed to offset the fixed overhead of batched Viterbi.
_MIN_BATCH_SIZE = 8
_CHARS_PER_BATCH = 1 << 16


def encode_pieces(
    df: DataFrame, model_path: str | Path, text: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation and add the columns ``ids``, ``n_tokens`` and ``round_trips``.

    The ids match the sentencepiece library, without BOS or EOS tokens. Null or empty text produces no ids.
    ``round_trips`` is true if the ids decode back to the text. It is false only where the model is lossy, for example
    when it converts a literal U+2581 to a space. All rows are kept, including duplicates, and existing columns with
    the output names are overwritten.
    """
    model = _broadcast_model(df, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model.value, texts)
        results = [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(decode_ids(model.value, ids), texts),
        ]
        return pa.StructArray.from_arrays(results, ["ids", "n_tokens", "round_trips"])

    return with_struct_fields(
        df,
        apply_in_slices(
            encode,
            sanitise_text(text),
            "ids array<int>, n_tokens bigint, round_trips boolean",
        ),
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode piece ids into the ``text`` column, overwriting it if it exists.

    A null or empty id list decodes to an empty string, and control pieces are skipped. Null or out-of-vocabulary ids
    are treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    decoded = apply_in_slices(
        lambda id_lists: decode_ids(model.value, id_lists),
        column(ids),
        "string",
        SLICE_SIZE // 4,
    )
    return df.withColumn(text, decoded)


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast[PieceModel]:
    return df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as a list of piece ids. The texts must not be null."""
    normalised = [
        model.processor.normalize(text).replace(SPACE_MARKER, " ").encode()
        for text in texts.to_pylist()
    ]
    text_offsets = lengths_to_offsets([len(text) for text in normalised])
    data = np.frombuffer(b"".join(normalised), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ] & _is_utf8_start_byte(data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = _to_binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = _encode_words(model, words.dictionary)
    word_indices = words.indices.to_numpy()
    counts = np.diff(id_offsets)[word_indices]
    ids = ids[concat_ranges(id_offsets[word_indices], counts)]
    offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
    if not len(model.byte_pieces):
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != model.unknown) | (ids[:-1] != model.unknown)
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids)


def _encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated piece ids of all words and each word's offset into them."""
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_char_start = _is_utf8_start_byte(data)
    char_offsets = lengths_to_offsets(is_char_start)
    word_starts = char_offsets[offsets[:-1]]
    lengths = np.diff(char_offsets[offsets])

    piece_by_end = np.empty(len(chars), np.int32)
    for length in np.unique(lengths):
        positions = word_starts[lengths == length] + np.arange(length)[:, None]
        if length > model.longest and positions.shape[1] < _MIN_BATCH_SIZE:
            for word_positions in positions.T:
                piece_by_end[word_positions] = _viterbi_single(
                    model, chars[word_positions]
                )
        else:
            piece_by_end[positions] = _viterbi_batch(model, chars[positions])

    piece_by_byte = piece_by_end[char_offsets[1:] - 1]
    ids = np.where(is_char_start, piece_by_byte, -1)
    if len(model.byte_pieces):
        ids = np.where(piece_by_byte == model.unknown, model.byte_pieces[data], ids)
    return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]


def _viterbi_batch(model: PieceModel, chars: np.ndarray) -> np.ndarray:
    """Segment equal-length words, one per column. Return the best-path piece ending at each character, or -1."""
    length, num_words = chars.shape
    all_words = np.arange(num_words)
    best_scores = np.zeros((length + 1, num_words))
    last_piece = np.full((length + 1, num_words), model.unknown, np.int32)
    backpointer = np.zeros((length + 1, num_words), np.int32)
    # Row ``n`` holds the hashes of the length-``n`` substrings ending at the current character.
    hashes = np.ones((min(length, model.longest) + 1, num_words), np.uint64)
    for end in range(1, length + 1):
        max_length = min(end, model.longest)
        hashes[1 : max_length + 1] = (
            hashes[:max_length] + chars[end - 1]
        ) * HASH_FACTOR
        matches, pieces = model.probe(hashes[1 : max_length + 1].ravel())
        lookback, words = np.divmod(matches, num_words)
        if model.merges:
            is_compatible = model.merges.fit(
                last_piece[end - 1 - lookback, words], pieces
            )
            lookback = lookback[is_compatible]
            words = words[is_compatible]
            pieces = pieces[is_compatible]
        # The longest piece comes first, so it wins ties. An out-of-vocabulary character maps to the unknown piece.
        path_scores = np.full((num_words, max_length), -np.inf)
        candidates = np.full((num_words, max_length), model.unknown, np.int32)
        path_scores[:, -1] = best_scores[end - 1] + model.scores[model.unknown]
        path_scores[words, max_length - 1 - lookback] = (
            best_scores[end - 1 - lookback, words] + model.scores[pieces]
        )
        candidates[words, max_length - 1 - lookback] = pieces
        best_indices = path_scores.argmax(axis=1)
        best_scores[end], last_piece[end] = (
            path_scores[all_words, best_indices],
            candidates[all_words, best_indices],
        )
        backpointer[end] = end - max_length + best_indices

    piece_by_end = np.full((length, num_words), -1, np.int32)
    words = all_words
    ends = np.full(num_words, length)
    while len(words):
        piece_by_end[ends - 1, words] = last_piece[ends, words]
        ends = backpointer[ends, words]
        words, ends = words[ends > 0], ends[ends > 0]
    return piece_by_end


def _viterbi_single(model: PieceModel, chars: np.ndarray) -> np.ndarray:
    """Segment one long word like :func:`_viterbi_batch`, with vectorised lookups and per-character maximisation."""
    is_compatible = model.merges.fits if model.merges else lambda left, right: True
    best_scores = array("d", [0])
    last_piece = array("i", [model.unknown])
    backpointer = array("i", [0])
    unknown_score = model.scores.item(model.unknown)
    for batch_start in range(0, len(chars), _CHARS_PER_BATCH):
        window_start = max(0, batch_start - model.longest)
        window = chars[window_start : batch_start + _CHARS_PER_BATCH]
        hashes = np.ones(len(window), np.uint64)
        candidates_by_end = [[] for _ in window]
        for lookback in range(min(model.longest, len(window))):
            hashes = (
                hashes[: len(window) - lookback] + window[lookback:]
            ) * HASH_FACTOR
            starts, pieces = model.probe(hashes)
            for start, piece, score in zip(
                starts.tolist(), pieces.tolist(), model.scores[pieces].tolist()
            ):
                candidates_by_end[start + lookback].append(
                    (window_start + start, piece, score)
                )
        for candidates in candidates_by_end[batch_start - window_start :]:
            best_candidate = (
                best_scores[-1] + unknown_score,
                model.unknown,
                len(best_scores) - 1,
            )
            for start, piece, score in candidates:
                if best_scores[start] + score >= best_candidate[0] and is_compatible(
                    last_piece[start], piece
                ):
                    best_candidate = best_scores[start] + score, piece, start
            best_scores.append(best_candidate[0])
            last_piece.append(best_candidate[1])
            backpointer.append(best_candidate[2])

    piece_by_end = np.full(len(chars), -1, np.int32)
    end = len(chars)
    while end:
        piece_by_end[end - 1], end = last_piece[end], backpointer[end]
    return piece_by_end


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, model.unknown)
    starts = model.surface_offsets[ids]
    lengths = np.diff(model.surface_offsets)[ids]

    nonempty_indices = np.append(np.flatnonzero(lengths), len(ids))
    leading_indices = nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])]
    leading_indices = leading_indices[leading_indices < offsets[1:]]
    leading_indices = leading_indices[model.has_added_space[ids[leading_indices]]]
    starts[leading_indices] += 1
    lengths[leading_indices] -= 1

    texts = _to_binary_array(
        model.surface_bytes[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[offsets],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
