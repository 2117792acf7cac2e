import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    index_by_id,
    documents,
    create_df,
    prose,
    read_sample_table,
)
from tillbook.llm.queries import simhash_groups
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
    build_ring_chains,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in columns),
        2,
    )


def reference_components(fingerprints, max_distance=3):
    members = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and b not in members[a]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in members.items()}


def flip_random_bits(value, rng, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_fingerprint_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        "x y z " * 30_000,
        prose(1, 40_000),
    ]:
        assert fingerprint((text or "").encode()) & ALL_BITS == reference_fingerprint(
            text
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_chains_cover_all_differences_within_hamming_distance(distance):
    chains = build_ring_chains(distance)
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & prefix).bit_count() <= max_bits
                for prefix, max_bits in chain.budgets
            )
            for chain in chains
            if not diff_mask & chain.equal
        )


def test_nested_ring_chains_leave_16_bits_unconstrained():
    for outer in build_ring_chains(3):
        assert outer.equal.bit_count() == 32
        assert {
            inner.equal.bit_count() for inner in build_ring_chains(3, outer.equal)
        } == {48}


@pytest.mark.parametrize("distance, limit", [(3, 2048), (3, 3), (5, 8)])
def test_groups_match_all_pairs_comparison(spark, as_on_a_cluster, distance, limit):
    rng = random.Random(limit)
    centre = rng.getrandbits(64)
    random_walk = [rng.getrandbits(64)]
    for _ in range(25):
        random_walk.append(
            flip_random_bits(random_walk[-1], rng, distance + (rng.random() < 0.2))
        )
    cluster = [flip_random_bits(centre, rng, rng.randrange(7)) for _ in range(250)]
    values = [
        *random_walk,
        *cluster,
        *(rng.getrandbits(64) for _ in range(50)),
        0,
        7,
        ALL_BITS,
    ]
    fingerprints = dict(
        zip(rng.sample(range(-100, 900), len(values)), values, strict=True)
    )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = create_df(spark, signed_rows, "doc_id long, fingerprint long")
    groups_df = group_fingerprints(fingerprints_df, distance, limit)
    actual = {
        doc_id: row.component_id for doc_id, row in index_by_id(groups_df).items()
    }
    assert actual == reference_components(fingerprints, distance)


def test_drop_near_duplicates_keeps_one_document_per_group_and_all_columns(spark):
    text = prose(2, 3000)
    texts = dict(
        enumerate([text, text, f"{text} postscript", prose(3, 200), *EDGE_CASE_TEXTS])
    )
    corpus_df = create_edge_case_documents(spark, texts)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(index_by_id(deduplicated_df)) == [0, 3, 4, 7, 8, 9]


def test_handles_empty_input(spark):
    groups_df = find_near_duplicate_groups(documents(spark, {}))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )


def test_simhash_groups_query_matches_brute_force(spark, small_source):
    rows = read_sample_table(small_source, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    components = reference_components(fingerprints)
    expected = {
        i: (i, f"{value:016x}", components[i]) for i, value in fingerprints.items()
    }
    assert index_by_id(simhash_groups(spark, small_source)) == expected
