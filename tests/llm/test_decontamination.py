import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    index_by_id,
    documents,
    create_df,
    prose,
    run_corpus_sql,
)
from tests.shuffles import get_shuffled_columns
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tillbook.llm.queries import benchmark_contamination
from tillbook.statements import load_statement

QUESTION, ANSWER = prose(1, 25), prose(2, 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{prose(3, 4)} {QUESTION}"),
    (7, "Short, ITEM!"),
    (7, "Short, ITEM!"),
    (8, "Ünï"),
    (None, ANSWER),
    (11, None),
    (12, "?!"),
]
TEXTS = dict(
    enumerate(
        [
            f"-- {prose(4, 8)}: {QUESTION}. {prose(5, 8)}",
            QUESTION.replace(" ", " ...\n").replace("a", "A"),
            " ".join(QUESTION.split()[:9]),
            " ".join(QUESTION.split()[3:13]),
            "a short_item, and a short item again",
            "ünï",
            f"{ANSWER} {ANSWER}",
            f"{prose(6, 60_000)} {QUESTION}",
            "short item " * 20_000,
            *EDGE_CASE_TEXTS,
        ]
    )
)


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text):
    """Return the indices of contaminated words and the IDs of matching benchmark items."""
    ngram_index = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        words = split_words(item_text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    words = split_words(text)
    hits = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                hits.update(range(start, start + size))
                item_ids |= matched_ids
    return hits, sorted(map(str, item_ids - {None}))


def get_hits_and_item_ids(row):
    return {i for start, end in row.spans for i in range(start, end)}, row.item_ids


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_spans_and_item_ids_match_brute_force(spark, benchmark, as_on_a_cluster):
    actual = index_by_id(
        remove_benchmark_spans(create_edge_case_documents(spark, TEXTS), benchmark)
    )
    assert actual.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        row, (hits, item_ids), words = (
            actual[doc_id],
            brute_force_contamination(text),
            split_words(text),
        )
        assert (*get_hits_and_item_ids(row), row.n_words) == (
            hits,
            item_ids,
            len(words),
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in hits
        ]
        assert hits or row.text == (text or "")
    assert actual[0].text == f"-- {prose(4, 8)}: {prose(5, 8)}"
    assert actual[0].item_ids == ["10", "2"]


def test_finds_all_matches_when_benchmark_exceeds_broadcast_limit(spark, benchmark):
    actual = index_by_id(
        find_contamination(documents(spark, TEXTS), benchmark, broadcast_hashes=20)
    )
    expected = {
        doc_id: brute_force_contamination(text) for doc_id, text in TEXTS.items()
    }
    assert {doc_id: get_hits_and_item_ids(row) for doc_id, row in actual.items()} == {
        doc_id: (hits, item_ids)
        for doc_id, (hits, item_ids) in expected.items()
        if hits
    }


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination.F, "xxhash64", decontamination.F.size)
    texts = {1: prose(9, 40), 2: QUESTION}
    assert index_by_id(
        find_contamination(documents(spark, texts), benchmark)
    ).keys() == {2}


def test_handles_long_document_repeating_template_shared_by_many_items(
    spark, as_on_a_cluster
):
    template = "choose the right answer "
    items_df = create_df(
        spark, enumerate([template * 4] * 20_000), "item_id long, text string"
    )
    corpus = documents(spark, {1: template * 50_000, 2: prose(1, 30)})
    (actual,) = find_contamination(corpus, items_df).collect()
    assert actual == (1, [(0, 200_000)], sorted(map(str, range(20_000))))
    assert index_by_id(drop_contaminated(corpus, items_df)).keys() == {2}


def test_drop_contaminated_preserves_clean_documents_and_columns(spark, benchmark):
    corpus = create_edge_case_documents(spark, TEXTS)
    clean_df = drop_contaminated(corpus, benchmark)
    assert clean_df.columns == corpus.columns
    expected = {
        doc_id: text
        for doc_id, text in TEXTS.items()
        if not brute_force_contamination(text)[0]
    }
    assert {
        doc_id: row.text for doc_id, row in index_by_id(clean_df).items()
    } == expected


def test_empty_tables(spark, benchmark):
    assert remove_benchmark_spans(documents(spark, {}), benchmark).count() == 0
    assert (
        drop_contaminated(documents(spark, {1: QUESTION}), benchmark.limit(0)).count()
        == 1
    )


def test_contamination_query_does_not_shuffle_text(
    spark, small_source, as_on_a_cluster
):
    shuffled_columns = get_shuffled_columns(
        benchmark_contamination(spark, small_source)
    )
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns


def test_contamination_query_matches_reference_sql(spark, small_source):
    expected = run_corpus_sql(load_statement("benchmark_contamination"), small_source)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, small_source), expected)
