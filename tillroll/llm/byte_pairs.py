"""Byte-level BPE as a monoid: encodings of adjacent spans combine into the encoding of the whole.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to
itself. In that case no merge can be the first to cross a token boundary, since it would also have
been the first within that pair. This property allows a join to terminate early.
"""

import struct
from collections.abc import Callable, Iterable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.pieces import PreTokenizer

# Packed token ids, each a little-endian integer of _ID_BYTES bytes.
Tokens = bytes
_ID_BYTES = 4

_LEAF_IDS = 1 << 12
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHE_KEY_LENGTH = 32


class _BoundedCache(dict):
    """Caches a function's results for short keys, evicting all entries when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Codec:
    """Encodes texts to token ids, packed as little-endian 32-bit integers, and decodes them."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._splitter = PreTokenizer(pattern)
        self._tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._ids = {
            token: rank.to_bytes(_ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._piece_ids = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self.reduce)
        self._windows = _BoundedCache(self._encode_afresh)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids. No token spans two matches of the split pattern."""
        return self.encode_all([text])[0].as_py()

    def encode_all(self, texts: Iterable[str]) -> pa.LargeBinaryArray:
        """Encode a batch of texts as :meth:`encode` does, looking up each distinct piece once."""
        text_pieces = [self._splitter.pieces(text) for text in texts]
        pieces = (
            pa.chunked_array(text_pieces, pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._piece_ids.__getitem__, distinct)), pa.large_binary()
        )
        offsets = np.cumsum([0, *map(len, text_pieces)])
        ids_by_text = pa.LargeListArray.from_arrays(offsets, ids.take(pieces.indices))
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))

    def _encode_piece(self, data: bytes) -> bytes:
        return self._ids.get(data) or self.reduce(data)

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively splitting it down to single bytes and joining the results.

        The split point is a power of two. In a long run of one character that is a token boundary,
        so the join does not have to shift every subsequent token.
        """
        if len(data) <= 1:
            return self._ids[data] if data else b""
        middle = 1 << (len(data) * 2 // 3).bit_length() - 1
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        A window of tokens around the boundary is re-encoded. If the outermost token on a side is
        unchanged, it is still compatible with its neighbour, so all tokens beyond it remain valid.
        Otherwise, that side of the window doubles.
        """
        left_width = right_width = _ID_BYTES
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._windows[window]
            if reencoded == window:
                return left + right
            left_stable = (
                left_width >= len(left) or reencoded[:_ID_BYTES] == window[:_ID_BYTES]
            )
            right_stable = (
                right_width >= len(right)
                or reencoded[-_ID_BYTES:] == window[-_ID_BYTES:]
            )
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def _encode_afresh(self, window: Tokens) -> Tokens:
        ids = struct.unpack(f"<{len(window) // _ID_BYTES}I", window)
        reencoded = self.merge(b"".join(map(self._tokens.item, ids)))
        # Most windows are unchanged. Returning the input lets the cache store one object, not two.
        return window if reencoded == window else reencoded

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a window, repeatedly merging the leftmost lowest-rank pair."""
        get_rank, size = self._ranks.get, len(data)
        # Tokens form a linked list indexed by start offset. Offsets inside a token have end 0.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            if not (middle := ends[start]) or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(data[prev_starts[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], stop))
            if stop < size and (rank := get_rank(data[start : ends[stop]])) is not None:
                heappush(heap, (rank, start, ends[stop]))
        return b"".join(
            [self._ids[data[pos : ends[pos]]] for pos in range(size) if ends[pos]]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to bytes, recursively splitting long inputs in half."""
        if len(ids) > _LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        try:
            return b"".join(self._tokens[ids.astype(np.uint32, copy=False)].tolist())
        except (IndexError, TypeError) as error:
            raise ValueError("Some ids are not in the vocabulary.") from error
