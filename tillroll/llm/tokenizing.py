"""Encode a corpus to byte-level BPE token ids and decode the ids back to bytes."""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import Codec
from tillroll.llm.pieces import SPLIT_PATTERN
from tillroll.llm.texts import iter_texts, slice_by_bytes

# The vocabulary is broadcast to every executor. The largest public ones are about 2 MB.
MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Byte-level BPE tokenizer that applies merge ranks to whole texts without special tokens.

    Null text is treated as empty and produces no tokens. Rows are processed independently with no
    shuffle. Each input row yields one output row, so duplicates are preserved and an empty corpus
    returns no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if sum(len(token) + 4 for token in ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError("The vocabulary is too large to send to every executor.")
        vocab_broadcast = spark.sparkContext.broadcast({"ranks": dict(ranks)})

        def get_worker_codec() -> Codec:
            """Return the codec, cached in the worker's broadcast value for later tasks to reuse."""
            if "codec" not in (cache := vocab_broadcast.value):
                cache["codec"] = Codec(cache["ranks"], pattern)
            return cache["codec"]

        self._worker_codec = get_worker_codec

    def encode(self, text: str | Column) -> Column:
        """Encode each text as an array of integer token ids."""
        get_worker_codec = self._worker_codec

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = get_worker_codec()
            for texts in batches:
                chunks = (
                    codec.encode_all(iter_texts(chunk))
                    for chunk in slice_by_bytes(texts)
                )
                ids = [
                    np.frombuffer(packed.as_py(), "<i4")
                    for chunk in chunks
                    for packed in chunk
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        return encode(text)

    def decode(self, token_ids: str | Column) -> Column:
        """Decode each array of token ids to bytes, which may end mid-character.

        A null array is treated as empty. A null or out-of-vocabulary id raises an error.
        """
        get_worker_codec = self._worker_codec

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = get_worker_codec()
            for arrays in batches:
                ids = (
                    row.values.fill_null(-1).to_numpy() for row in arrays.fill_null([])
                )
                yield pa.array(map(codec.decode, ids), pa.binary())

        return decode(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

        Ids are packed as little-endian uint32, the format that training data loaders memory-map.
        """
        get_worker_codec = self._worker_codec

        def encode_and_decode(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = get_worker_codec()
            for chunk in (
                chunk for batch in batches for chunk in slice_by_bytes(batch)
            ):
                packed = codec.encode_all(iter_texts(chunk["text"])).cast(pa.binary())
                decoded = [
                    codec.decode(np.frombuffer(ids.as_py(), "<u4")) for ids in packed
                ]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "packed_ids": packed,
                        "decoded": decoded,
                    }
                )

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            encode_and_decode, "doc_id bigint, packed_ids binary, decoded binary"
        )
