from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from blotter.llm import jaccard_join as join
from blotter.llm.frames import read_corpus
from blotter.llm.jaccard_join import allocate_probes, drop_near_duplicates, jaccard_join
from blotter.llm.pigeonhole import PigeonholeScheme
from blotter.llm.queries import near_copies
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, frame, sample_dir


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, threshold=Fraction(4, 5)):
    shingle_sets, cluster_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return to_multiset(zip(range(len(texts)), map(len, shingle_sets), cluster_ids))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_borderline_texts(seed):
    """Generate text groups near the similarity threshold and across size bands, plus boilerplate-heavy and tiny texts."""
    rng = Random(seed)
    texts = [None, "", "A b", "a\tB\n", "a b c", "É", "é", "a b"]
    for n_words in [*range(4, 40, 2), 60, 90, 130, 210, 340, 900]:
        base = generate_text(rng, n_words)
        max_extra_words = (n_words - 4) // 4
        texts += [base, f"{base} {generate_text(rng, max_extra_words)}"] + [
            base
        ] * rng.randrange(2)
        texts += [
            base := generate_text(rng, n_words),
            f"{generate_text(rng, max_extra_words + 1)} {base}",
        ]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + n_words // 25))
            for _ in range(3)
        ]
    boilerplate = generate_text(rng, 80)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(60)
    ]
    base = generate_text(rng, 150)
    texts += [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_texts"),
    [
        (5, Fraction(4, 5), 512),
        (5, Fraction(4, 5), 8),
        (2, Fraction(1, 2), 16),
        (3, Fraction(1), 512),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, block_texts):
    monkeypatch.setattr(join, "BLOCK_TEXTS", block_texts)
    texts = generate_borderline_texts(block_texts)
    result = jaccard_join(documents(spark, texts), width, float(threshold))
    assert to_multiset(result.classes) == brute_force_clusters(texts, width, threshold)
    for edge in result.links.collect():
        left, right = (shingles(texts[doc_id], width) for doc_id in edge[:2])
        assert edge.jaccard == len(left & right) / len(left | right) >= float(threshold)


def test_sample_corpus_matches_brute_force(large):
    texts = [
        row.text
        for row in read_corpus(large, sample_dir("sf0.01")).sort("doc_id").collect()
    ]
    assert to_multiset(
        near_copies(large, sample_dir("sf0.01"))
    ) == brute_force_clusters(texts)


def test_prunes_singletons_before_indexing_despite_shared_passage(spark):
    rng = Random(5)
    passage = generate_text(rng, 50)
    texts_df = frame(
        spark,
        "node bigint, text string",
        [(node_id, f"{passage} {generate_text(rng, 300)}") for node_id in range(200)],
    )
    assert join._find_singletons(texts_df, PigeonholeScheme(5, 0.8)).count() > 190


def test_probe_allocation_drops_costliest_levels_but_never_level_1_before_level_2(
    spark,
):
    costs = {(0, 1): 900, (0, 2): 1, (1, 1): 2, (1, 2): 500, (2, 2): 3}
    rows = [
        (7, segment, 3, 10 * segment + level, level, cost)
        for (segment, level), cost in costs.items()
    ]
    candidates_df = frame(
        spark,
        "node bigint, segment int, spare int, key bigint, level int, cost bigint",
        rows,
    )
    assert to_multiset(
        allocate_probes(candidates_df.selectExpr("*", "level = 2 AS deleted"))
    ) == to_multiset([(7, 11, False), (7, 22, True)])


def test_already_connected_cluster_has_no_unresolved_tiles(spark):
    members_df = spark.range(5000).selectExpr(
        "0L AS home", "id AS node", "true AS probes", "0.01D AS load", "0L AS component"
    )
    assert join._build_unresolved_tiles(members_df).isEmpty()


def test_edge_cases(odd_docs, no_docs):
    near_duplicate_df = odd_docs.filter("doc_id = 4").withColumns(
        {"doc_id": odd_docs.doc_id * 2, "text": odd_docs.text.substr(999, 10**7)}
    )
    clusters_df = jaccard_join(odd_docs.union(near_duplicate_df)).classes
    assert to_multiset(clusters_df.drop("n_shingles")) == to_multiset(
        [*((doc_id, doc_id) for doc_id in range(1, 8)), (8, 4)]
    )
    assert [row.n_shingles for row in clusters_df.sort("doc_id").take(7)] == [
        0,
        0,
        0,
        149_996,
        1,
        1,
        1,
    ]
    deduped_df = drop_near_duplicates(odd_docs.union(near_duplicate_df))
    assert to_multiset(deduped_df) < to_multiset(odd_docs) and to_multiset(
        deduped_df.select("doc_id")
    ) == to_multiset(odd_docs.select("doc_id").distinct())
    assert drop_near_duplicates(no_docs).isEmpty()
