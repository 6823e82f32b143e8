"""Tests for SimHash fingerprints, edges and connected components against brute-force results."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    collect_sorted_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples, collect_tuples
from tillroll.llm import queries
from tillroll.llm.byte_index import find_near_duplicate_edges, count_filter
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(edges):
    """Return the connected components of an edge list."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def make_clustered_fingerprints():
    """Generate one large cluster varying in a subset of bits, and small ones varying in any bit."""
    rng = Random(3)
    centres = [(-1, rng.sample(range(64), 22))] * 300
    centres += [(rng.getrandbits(64), range(64)) for _ in range(40)] * 5
    variants = {
        (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))) % 2**64
        for centre, bits in centres
    }
    return np.array(sorted(variants), np.uint64).view(np.int64)


def test_fingerprints_match_reference_implementation(spark):
    texts = [row[1] for row in make_edge_case_rows()]
    texts += ["One", "one TWO", "a\vb\fc\x1cd É", "a b c d", "a " * 9]
    actual = documents(spark, texts).orderBy("doc_id").select(fingerprint("text"))
    assert [value % 2**64 for (value,) in collect_tuples(actual)] == list(
        map(plain_fingerprint, texts)
    )


def test_query_matches_brute_force(spark, corpus, tmp_path):
    edited_docs = corpus.filter("doc_id < 100").selectExpr(
        "-1 - doc_id", "text || ' one more'"
    )
    docs = corpus.select("doc_id", "text").union(edited_docs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in docs.collect()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = {
        member: min(component)
        for component in find_components(edges)
        for member in component
    }
    expected = [
        (doc, f"{fingerprints[doc]:016x}", component_ids.get(doc, doc))
        for doc in sorted(fingerprints)
    ]
    actual = queries.simhash_near_dedup(spark, str(tmp_path)).drop("component_size")
    assert collect_sorted_tuples(actual) == expected


def test_count_filter_returns_exactly_the_pairs_with_enough_shared_bytes():
    fingerprints = make_clustered_fingerprints()
    fingerprint_bytes = fingerprints.view(np.uint8).reshape(-1, 8)
    shared_byte_counts = (fingerprint_bytes[:, None] == fingerprint_bytes[None]).sum(
        axis=2
    )
    actual = [
        pair for batch in count_filter(fingerprints, 0, 6) for pair in zip(*batch)
    ]
    assert actual == list(zip(*np.nonzero(np.triu(shared_byte_counts >= 6, 1))))


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 1024), (2, 1024), (2, 3), (3, 60)]
)
def test_splitting_oversized_shards_preserves_components(spark, distance, shard_size):
    fingerprints = make_clustered_fingerprints().tolist()
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert find_components(
        collect_tuples(find_near_duplicate_edges(df, distance, shard_size))
    ) == find_components(expected_edges)


def test_connected_components_of_chain_star_and_pair(spark, as_if_huge):
    edges = (
        [(n, n + 1) for n in range(25)]
        + [(500, n) for n in range(460, 540)]
        + [(-1, -2)] * 2
    )
    roots = collect_tuples(
        connected_components(spark.createDataFrame(edges, "node long, other long"))
    )
    assert (
        find_components(roots) == find_components(edges)
        and len({root for _, root in roots}) == 3
    )
    assert len(roots) == len(dict(roots))


def test_keeps_one_document_per_cluster(spark, as_if_huge):
    long_text = generate_text(1, 3000)
    texts = [
        generate_text(2),
        long_text + " fin",
        long_text.upper(),
        *[long_text] * 50,
        generate_text(3),
    ]
    deduped = drop_near_duplicates(documents(spark, texts))
    assert collect_sorted_ids(deduped) == [0, 1, 53]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    clusters = collect_sorted_tuples(find_near_duplicates(odd_docs).drop("fingerprint"))
    assert clusters[:6] == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 2),
        (5, 5, 2),
    ]
    assert clusters[6:] == [(doc, doc, 1) for doc in (6, 6, 7, 8, 9, None)]
    deduped = drop_near_duplicates(odd_docs)
    assert collect_sorted_ids(deduped) == [1, 4, 5, 6, 6, 7, 8, 9, None]
    assert_columns_preserved(deduped)
    assert drop_near_duplicates(no_docs).count() == 0
