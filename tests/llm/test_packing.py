import random
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    prose,
    read_sample_table,
)
from tillbook.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    build_sequences,
    pack_documents,
    plan_sequences,
)
from tillbook.llm.queries import packed_sequences
from tillbook.llm.tokens import read_vocabulary

# Standard pre-tokenization regex for byte-level BPE.
REFERENCE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def check_packing_plan(rows, lengths, costs):
    """Assert that each token is assigned once and capacities are minimal; return the fill ratio."""
    actual = sorted((r.doc_id, r.token_start, r.n_tokens) for r in rows)
    max_capacity = max(costs)
    assert actual == [
        (doc_id, start, min(max_capacity, size - start))
        for doc_id, size in sorted(lengths.items())
        for start in range(0, size, max_capacity)
    ]
    total_capacity = 0
    sorted_rows = sorted(rows, key=attrgetter("sequence_id", "offset"))
    for (_, size), chunks in groupby(
        sorted_rows, attrgetter("sequence_id", "capacity")
    ):
        token_count = 0
        for chunk in chunks:
            assert chunk.offset == token_count
            token_count += chunk.n_tokens
        assert size == min(capacity for capacity in costs if capacity >= token_count)
        total_capacity += size
    return sum(lengths.values()) / total_capacity


def test_best_fit_opens_cheapest_bin_fills_tightest_and_downsizes():
    costs = {4: 6, 10: 10, 20: 30}
    bins, offsets, capacities = pack_best_fit([12, 9, 7, 7, 4, 3, 1], costs)
    assert bins == [0, 1, 0, 2, 3, 2, 0]
    assert offsets == [0, 0, 12, 0, 0, 7, 19]
    assert capacities == [20, 10, 10, 4]


def test_per_word_token_counts_match_full_tokenization(vocabulary):
    counter = vocabulary.counter()
    encode = vocabulary.encoding().encode_ordinary
    fragments = st.sampled_from(
        [*"   \n\t\u00a0\u3000aé😀1!'", "'s", "the", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_counts_match(texts):
        assert counter(pa.array(["skipped", *texts])[1:]).tolist() == [
            len(encode(t)) for t in texts
        ]

    assert_counts_match()


def test_whitespace_tokenization_matches_reference_pattern(vocabulary, monkeypatch):
    encode = vocabulary.encoding().encode_ordinary
    monkeypatch.setattr("tillbook.llm.tokens._PATTERN", REFERENCE_PATTERN)
    reference_encode = vocabulary.encoding().encode_ordinary
    for size in (1, 2, 255, 256, 257, 258, 511, 512, 513, 514):
        for text in (
            "a" + space * size + end for space in " \n" for end in ("", "b", " b")
        ):
            assert encode(text) == reference_encode(text)


def test_counts_tokens_in_long_character_runs(vocabulary):
    texts = [" " * 2_000_000, "x" + "\n" * 2_000_001 + "y", "a" * 2_000_000]
    assert vocabulary.counter()(pa.array(texts)).tolist() == [
        2_000_000,
        1_000_003,
        500_000,
    ]


def test_pool_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = {doc_id: int(rng.lognormvariate(6.3, 1.2)) + 1 for doc_id in range(3000)}
    lengths |= dict.fromkeys(range(3000, 4000), 700) | {-1: 8192, -2: 1_000_000}
    rows = [*lengths.items(), (1, lengths[1]), (None, 5), (-3, None), (-4, 0)]
    df = create_df(spark, rows, "doc_id long, n_tokens int")
    plan = plan_sequences(df, pool_chunks=1000).collect()
    assert check_packing_plan(plan, lengths, SEQUENCE_COSTS) > 0.97
    assert sorted(plan) == sorted(
        plan_sequences(df.repartition(7), pool_chunks=1000).collect()
    )


def test_packed_sequences_decode_to_original_documents(spark, vocabulary):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, prose(1, 20_000), *(prose(n, n) for n in range(40))]
        )
    )
    corpus = create_edge_case_documents(spark, texts)
    encoding = vocabulary.encoding()
    plan = pack_documents(corpus, vocabulary, costs={32: 40, 128: 128})
    sequences = {
        row.sequence_id: row
        for row in build_sequences(corpus, plan, vocabulary).collect()
    }
    tokens = {doc_id: [] for doc_id in texts}
    for chunk in plan.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id].tokens
        tokens[chunk.doc_id] += sequence[chunk.offset : chunk.offset + chunk.n_tokens]
    assert {doc_id: encoding.decode(ids) for doc_id, ids in tokens.items()} == {
        doc_id: f"{text or ''}<|endoftext|>" for doc_id, text in texts.items()
    }
    assert all(len(row.tokens) <= row.capacity for row in sequences.values())


def test_empty_table(spark, vocabulary):
    assert pack_documents(documents(spark, {}), vocabulary).count() == 0


def test_packed_sequences_query_assigns_every_token(spark, small_source, vocabulary):
    encode = vocabulary.encoding().encode_ordinary
    rows = read_sample_table(small_source, "documents")
    lengths = {row["doc_id"]: len(encode(row["text"])) + 1 for row in rows}
    plan = packed_sequences(spark, small_source).collect()
    assert check_packing_plan(plan, lengths, SEQUENCE_COSTS) > 0.97
