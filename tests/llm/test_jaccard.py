"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from shelfledger.llm.components import connected_components
from shelfledger.llm.jaccard import JaccardJoin, Similarity, drop_near_duplicates
from tests.compare import assert_rows
from tests.event_log import RUN_LABEL, read_run_metrics
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_rows_preserved,
    id_sort_key,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def shingles(text: str | None, n_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def brute_force_matches(rows: list[tuple], similarity: Similarity) -> tuple[list, list]:
    """Compute the expected output of `components` and `pairs` by comparing all pairs."""
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    shingle_sets = [shingles(text, similarity.n_words) for _, text in rows]
    first_indices = [
        shingle_sets.index(s) if s else n for n, s in enumerate(shingle_sets)
    ]
    roots, pairs = first_indices.copy(), []
    for a, b in combinations(sorted(set(first_indices)), 2):
        intersection = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
        if intersection and 100 * intersection >= similarity.percent * union:
            pairs.append((rows[a][0], rows[b][0], intersection / union))
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    assignments = zip(rows, shingle_sets, roots, first_indices)
    return [
        (row[0], len(s), rows[root][0], rows[n][0]) for row, s, root, n in assignments
    ], pairs


def make_near_duplicate_clusters(seed: int) -> list[tuple]:
    """Generate near-duplicates by randomly editing earlier texts. Many share a common passage."""
    rng = random.Random(seed)
    passage = random_text(99, 40).split()
    texts = [
        random_text(n, rng.randint(1, 70)).split() + passage * (n % 2)
        for n in range(14)
    ]
    for n in range(220):
        words = rng.choice(texts).copy()
        start = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[start : start + rng.randrange(4)] = random_text(
            100 + n, rng.randrange(5)
        ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(n_words=2, percent=55)]
)
def test_pairs_and_components_match_brute_force(frame, similarity):
    rows = make_near_duplicate_clusters(similarity.percent)
    components, pairs = brute_force_matches(rows, similarity)
    join = JaccardJoin(
        frame(DOCS_SCHEMA, rows).repartition(3), similarity, block_bytes=5_000
    )
    assert_rows(join.components(), components)
    assert_rows(join.pairs(), pairs)


def make_cluster_with_outliers(n_members: int, n_outliers: int) -> list[tuple]:
    """Generate two-word edits of one text, plus outliers just below the similarity threshold."""
    rng = random.Random(0)
    words = random_text(1, 204).split()

    def make_variant(n: int, positions: list[int]) -> tuple:
        return n, " ".join(
            f"w{n}x{k}" if k in positions else word for k, word in enumerate(words)
        )

    members = [
        make_variant(n, [rng.randrange(4, 97), rng.randrange(102, 200)])
        for n in range(n_members)
    ]
    return members + [
        make_variant(-n - 1, rng.sample(range(4, 200, 5), 4)) for n in range(n_outliers)
    ]


def test_shuffle_scales_linearly_for_cluster_with_outliers(spark, frame):
    session, shuffle_ratios = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for scale in (1, 3):
        rows = make_cluster_with_outliers(150 * scale, 6 * scale)
        label = f"strays at scale {scale}"
        join = JaccardJoin(
            session.createDataFrame(frame(DOCS_SCHEMA, rows).toArrow(), DOCS_SCHEMA)
        )
        session.sparkContext.setLocalProperty(RUN_LABEL, label)
        assert_rows(join.components(), brute_force_matches(rows, Similarity())[0])
        session.sparkContext.setLocalProperty(RUN_LABEL, None)
        shuffle_ratios.append(read_run_metrics(spark)[label].shuffled_rows / len(rows))
    assert shuffle_ratios[1] < 1.5 * shuffle_ratios[0]


def test_handles_threshold_boundary_short_texts_and_edge_cases(frame):
    words_a = random_text(1, 104).split()
    words_b = random_text(2, 104).split()
    texts = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        ["A", "b"],
        ["a\n", "B"],
        ["É"],
        ["é"],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (8, "x " * 9),
        (9, "x " * 5),
        (10, "x " * 4),
    ]
    expected, _ = brute_force_matches(rows + edge_case_rows(), Similarity())
    assert [row[2] for row in expected[:11]] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 8, 10]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, rows + edge_case_rows()))
    assert_rows(JaccardJoin(docs).components(), expected)


def test_drop_near_duplicates_keeps_first_full_row_per_component(frame):
    rows = edge_case_rows()
    expected = {row for row in rows[:-1] if row[0] not in (908, 909)}
    assert_rows_preserved(
        drop_near_duplicates(with_clashing_columns(frame(DOCS_SCHEMA, rows))), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_shingles(frame, rows):
    assert_rows(
        JaccardJoin(frame(DOCS_SCHEMA, rows)).components(), [(1, 0, 1, 1)] * len(rows)
    )


def test_connected_components_of_long_path_and_star_centered_on_max_node(frame):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((n, 120) for n in range(110, 121))]
    expected = [(n, 0) for n in range(1, 100)] + [(n, 110) for n in range(111, 121)]
    assert_rows(connected_components(frame("a int, b int", edges)), expected)
