from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.duckdb_sql import load_job_sql
from blotter.llm import exact_dedup
from blotter.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from blotter.llm.queries import exact_copies
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_multiset, sample_dir

RANDOM = Random(1)
# A third of the texts are identical (a hot key); the rest share a prefix longer than any sort key.
TEXTS = [
    "hot" if i % 3 == 0 else f"{'same start ' * 9}{RANDOM.randrange(400)}"
    for i in range(1500)
]


def reference_exact_dedup(texts, choose_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    return to_multiset(
        (
            doc_id,
            choose_id(ids),
            len(ids),
            doc_id == choose_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference_implementation(large, keep, choose):
    docs = documents(large, TEXTS)
    assert to_multiset(mark_exact_duplicates(docs, keep=keep)) == (
        expected := reference_exact_dedup(TEXTS, choose)
    )
    assert to_multiset(drop_exact_duplicates(docs, keep=keep)) == to_multiset(
        (row[0], TEXTS[row[0]], "en", "web") for row in expected if row[3]
    )


def test_sample_corpus_matches_duckdb(spark):
    data_dir = sample_dir("sf0.1")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        exact_copies(spark, data_dir).toArrow(),
        connection.sql(load_job_sql(exact_copies)).to_arrow_table(),
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    runs_df = exact_dedup._sort_into_runs(
        documents(spark, TEXTS), "doc_id", "text", None, "smallest"
    )
    rows_per_range = Counter(
        row.range for row in runs_df.filter("content = 'hot'").collect()
    )
    assert len(rows_per_range) > 10 and max(rows_per_range.values()) < 100


def test_sort_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    colliding_key = F.concat(
        F.lit("0" * exact_dedup._CONTENT_DIGITS), F.hex(F.xxhash64("id"))
    )
    monkeypatch.setattr(exact_dedup, "_sort_key", lambda: colliding_key)
    assert to_multiset(
        mark_exact_duplicates(documents(spark, TEXTS))
    ) == reference_exact_dedup(TEXTS, min)


def test_deduplicates_on_normalized_text_and_preserves_original(spark):
    docs = documents(spark, [" Two  Words", "two words", "twowords", "two words "])
    assert sorted(
        row.text
        for row in drop_exact_duplicates(docs, normalize=fold_case_and_space).collect()
    ) == [" Two  Words", "twowords"]
    assert drop_exact_duplicates(docs).count() == 4


def test_edge_cases(odd_docs, no_docs):
    marked = to_multiset(mark_exact_duplicates(odd_docs).drop("text_sha256"))
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 7, 7, None)]
    assert marked == to_multiset(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (6, 6, 2, True),
            (6, 6, 2, False),
            *singletons,
        ]
    )
    assert to_multiset(drop_exact_duplicates(odd_docs)) == to_multiset(
        odd_docs.filter("doc_id IS DISTINCT FROM 2").distinct()
    )
    assert (
        mark_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
