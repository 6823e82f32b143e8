"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_index import POSITIONS, find_near_duplicate_edges
from tillroll.llm.components import connected_components
from tillroll.llm.corpus import text_key, drop_duplicate_members
from tillroll.llm.texts import CHUNK_CHARACTERS, iter_utf8
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

_SEED = 42
_SPACE_OR_END = re.compile(rb"\s|\Z")


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all shingles, one chunk of text at a time."""

    def hash_shingles(shingles) -> np.ndarray:
        joined = map(b" ".join, shingles)
        return np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(_SEED)), "<u8")

    start, words, is_short = 0, [], True
    while start < len(text):
        stop = _SPACE_OR_END.search(text, start + CHUNK_CHARACTERS).end()
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield hash_shingles(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = stop
    if is_short and words:
        yield hash_shingles([words])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in _iter_shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in over half of a text's shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is treated as one shingle, and a
    null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(data, shingle_words) for data in iter_utf8(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Documents are linked when the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest ``doc_id``, which is
    null only if all its ids are null. Null and blank texts have fingerprint 0 and are linked like
    any other. Duplicate rows are each counted and returned. An empty corpus returns no rows.

    Fingerprints are deduplicated before indexing. ``shard_size`` is the threshold for splitting an
    index shard further and does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, shard_size).selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id as component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicates` component."""
    members = _assign_components(docs, shingle_words, max_distance, shard_size).filter(
        "component_size > 1"
    )
    is_canonical = (
        "doc_id <=> keeper.doc_id and text_key = keeper.text_key as is_keeper"
    )
    return drop_duplicate_members(
        docs,
        text_key(),
        members.selectExpr("doc_id", "text_key as digest", is_canonical),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's id, text key, fingerprint, canonical row (``keeper``) and component size."""
    if shingle_words < 1 or not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"Shingles need a word, and the distance must be 0 to {POSITIONS - 1}."
        )
    fingerprinted = materialize(
        docs.select(
            "doc_id",
            text_key(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_key")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, shard_size)
    )
    with_roots = materialize(
        distinct_fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    components = Lookup(
        with_roots.groupBy("root").agg(
            F.min("claim").alias("keeper"),
            F.sum("copies").alias("component_size"),
            F.count("*").alias("members"),
        ),
        "root",
        rows_per_key="members",
    )
    linked = components.attach_by_shuffle(with_roots).select(
        "fingerprint", "keeper", "component_size"
    )
    assignments = distinct_fingerprints.join(linked, "fingerprint", "left").selectExpr(
        "fingerprint",
        "copies",
        "nvl(keeper, claim) as keeper",
        "nvl(component_size, copies) as component_size",
    )
    return Lookup(assignments, "fingerprint", rows_per_key="copies").attach_by_shuffle(
        fingerprinted
    )
