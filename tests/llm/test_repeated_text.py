import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_edge_case_documents,
    index_by_id,
    documents,
    prose,
    generate_repetitive_texts,
    run_corpus_sql,
    read_sample_table,
)
from tillbook.llm.count_min import build_sketch
from tillbook.llm.pieces import find_minimizer_runs, hash_ngrams
from tillbook.llm.queries import repeated_bytes, repeated_windows
from tillbook.llm.substring_dedup import remove_repeated_windows
from tillbook.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tillbook.statements import load_statement


def find_zero_runs(keep_mask):
    spans, start = [], 0
    for keep, run in groupby(keep_mask):
        end = start + len(list(run))
        spans += [] if keep else [(start, end)]
        start = end
    return spans


def reference_byte_removal(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        keep_mask = bytearray([1]) * len(content)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(content[start : start + length])
        deduplicated = bytes(compress(content, keep_mask))
        results[doc_id] = (
            doc_id,
            len(content),
            find_zero_runs(keep_mask),
            deduplicated,
        )
    return results


def reference_window_removal(texts, length):
    def sliding_windows(words):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    tokenized = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    counts = Counter(w for words in tokenized.values() for w in sliding_windows(words))
    results = {}
    for doc_id, words in tokenized.items():
        keep_mask = bytearray([1]) * len(words)
        for start, window in enumerate(sliding_windows(words)):
            if counts[window] > 1:
                keep_mask[start : start + length] = bytes(length)
        deduplicated = b" ".join(compress(words, keep_mask)).decode()
        results[doc_id] = (doc_id, len(words), find_zero_runs(keep_mask), deduplicated)
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"abababab", b"\xff" * 9]), min_size=1),
    st.integers(8, 40),
)
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    content = b"".join(parts)
    suffixes, ranks = build_suffix_array(np.frombuffer(content, np.uint8), depth)
    prefixes = [content[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    assert [ranks[start] for start in suffixes] == list(map(prefixes.index, prefixes))


@pytest.mark.parametrize("length, bucket_pieces", [(100, 1024), (100, 2), (13, 4)])
def test_byte_removal_matches_brute_force(
    spark, as_on_a_cluster, length, bucket_pieces
):
    texts = generate_repetitive_texts(bucket_pieces)
    result_df = remove_repeated_bytes(
        create_edge_case_documents(spark, texts), length, bucket_pieces
    )
    assert index_by_id(result_df) == reference_byte_removal(texts, length)


@pytest.mark.parametrize(
    "length, keys_per_block, bucket_pieces", [(35, 5, 1024), (35, 10_000, 2), (2, 5, 4)]
)
def test_window_removal_matches_brute_force_at_any_sketch_load(
    spark, as_on_a_cluster, length, keys_per_block, bucket_pieces
):
    texts = generate_repetitive_texts(bucket_pieces)
    corpus_df = create_edge_case_documents(spark, texts)
    result_df = remove_repeated_windows(
        corpus_df, length, keys_per_block, bucket_pieces
    )
    assert index_by_id(result_df) == reference_window_removal(texts, length)


def test_finds_duplicates_at_end_of_long_texts(spark):
    long_text = prose(1, 70_000)
    rng = random.Random(0)
    edited = " ".join(
        word if rng.random() < 0.98 else "edit" for word in long_text.split()[55_000:]
    )
    texts = {5: long_text, 3: edited, 9: f"{prose(2, 10)} {long_text[-400:]}"}
    corpus_df = documents(spark, texts).coalesce(1)
    assert index_by_id(remove_repeated_bytes(corpus_df)) == reference_byte_removal(
        texts, 100
    )
    assert index_by_id(remove_repeated_windows(corpus_df)) == reference_window_removal(
        texts, 35
    )


@pytest.mark.parametrize("period", [1, 2, 7])
def test_minimizer_runs_of_periodic_text_have_bounded_length_and_overhead(period):
    units = np.arange(200_000, dtype=np.uint64) % period
    batches = find_minimizer_runs(
        np.array([1]),
        np.array([0, len(units)]),
        units,
        lambda u: hash_ngrams(u, 1, 32),
        32,
        100,
    )
    window_counts = np.concatenate([batch["windows"].to_numpy() for batch in batches])
    assert window_counts.sum() == len(units) - 99 and window_counts.max() < 400
    assert (window_counts + 99).sum() < 1.5 * len(units)


@pytest.mark.parametrize("bucket_pieces", [1024, 2])
def test_periodic_text_deduplication_matches_brute_force(spark, bucket_pieces):
    rng = random.Random(bucket_pieces)

    def generate_segment():
        phrase = prose(rng.getrandbits(32), rng.randint(1, 12))
        pattern = rng.choice(["=", "a ", "a b ", "é- ", f"{phrase} ", f"{phrase[:3]} "])
        return pattern * rng.choice(
            [1, 3, 17, 18, 35, 36, 37, 50, 100, 101, 102, 300, 700]
        )

    texts = {
        i: "".join(generate_segment() for _ in range(i % 3 + 1)) for i in range(90)
    }
    texts[90] = "z " * 70_000
    corpus_df = documents(spark, texts)
    byte_result_df = remove_repeated_bytes(corpus_df, bucket_pieces=bucket_pieces)
    assert index_by_id(byte_result_df) == reference_byte_removal(texts, 100)
    window_result_df = remove_repeated_windows(corpus_df, bucket_pieces=bucket_pieces)
    assert index_by_id(window_result_df) == reference_window_removal(texts, 35)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_empty_input(spark, remove):
    assert remove(documents(spark, {})).count() == 0


def test_sketch_finds_all_cross_partition_duplicates_with_few_false_positives(spark):
    ids_df = spark.range(0, 60_000, numPartitions=3).union(
        spark.range(0, 500, numPartitions=2)
    )
    df = ids_df.withColumn("key", F.xxhash64("id"))
    candidates_df = build_sketch(df, "key").estimated_repeated(df, "key")
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 500)", "count_if(id >= 500)"
    ).first()
    assert true_positives == 1000 and false_positives < 0.03 * 60_000


def test_repeated_bytes_query_matches_brute_force(spark, small_source):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(small_source, "documents")
    }
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_byte_removal(
            texts, 100
        ).values()
    }
    assert index_by_id(repeated_bytes(spark, small_source)) == expected


def test_repeated_windows_query_matches_reference_sql(spark, small_source):
    expected = run_corpus_sql(load_statement("repeated_windows"), small_source)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_windows(spark, small_source), expected)
