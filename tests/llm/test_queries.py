"""Test the full-table queries end to end on the sample data."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfledger.definitions import sql_definition
from shelfledger.llm import queries
from shelfledger.llm.bpe import DEFAULT_TOKENIZER
from tests.compare import assert_matches_sql, assert_rows, collect_rows, sql_rows
from tests.event_log import RUN_LABEL, read_run_metrics
from tests.llm.corpus import DOCS_SCHEMA, random_text
from tests.llm.test_bpe import tokenizer_file
from tests.llm.test_chat import TURNS_SCHEMA
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.overlap import run_selected
from tests.tables import arrow_table

HOT_KEY_ROWS = 6_000
NATIVE_QUERIES = [
    "benchmark_leaks",
    "personal_data",
    "formatted_chats",
    "deduplicated_lines",
]


@pytest.fixture(scope="module")
def data(sample_data):
    return sample_data("sf0.01")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copy_components", "deduplicated_lines"]
)
def test_query_matches_sql_definition(spark, data, name):
    assert (
        assert_matches_sql(
            getattr(queries, name)(spark, data), sql_definition(name), data
        )
        > 0
    )


def test_token_digests_match_tokenizers_library(spark, data):
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    expected = []
    for doc_id, text in sql_rows("SELECT doc_id, text FROM documents", data):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
        )
    assert_rows(queries.token_digests(spark, data), expected)


def test_base_pii_spans_are_counted_listed_and_hashed(spark, data):
    pii_by_doc = {
        row[0]: row[1:] for row in collect_rows(queries.personal_data(spark, data))
    }
    for doc_id, text in sql_rows("SELECT doc_id, text FROM documents", data):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert pii_by_doc[doc_id][:5] == (
            *counts,
            sha256(",".join(serialized_spans).encode()),
        )
        assert set(serialized_spans) <= set(pii_by_doc[doc_id][5].split(","))


def test_flags_only_documents_containing_benchmark_text(spark, data):
    sql_template = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, {})"
    full_matches = set(sql_rows(sql_template.format("b.text"), data))
    partial_matches = [
        set(sql_rows(sql_template.format(f"{side}(b.text, 40)"), data))
        for side in ("left", "right")
    ]
    flagged = (
        queries.benchmark_leaks(spark, data).where("contaminated").select("doc_id")
    )
    assert full_matches and full_matches <= set(collect_rows(flagged)) <= set.union(
        *partial_matches
    )


def test_toxicity_meets_f1_threshold_on_holdout_set(spark, data):
    labels = dict(sql_rows("SELECT doc_id, toxic FROM labels", data))
    scores = collect_rows(queries.toxicity_scores(spark, data))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, held_out, *_ in scores
    )
    pairs = [
        (labels[n], predicted)
        for n, held_out, _, predicted in scores
        if held_out and n in labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8


@pytest.fixture(scope="module")
def footprints(request, spark, tmp_path_factory):
    """Return a lookup of run metrics by query, measured on skewed data with identical texts."""
    data_dir = tmp_path_factory.mktemp("flood")
    text = f"{random_text(1, 20)} x@y.z"
    tables = {
        "documents": arrow_table(DOCS_SCHEMA, [(n, text) for n in range(HOT_KEY_ROWS)]),
        "benchmark": arrow_table(ITEMS_SCHEMA, [(1, text)]),
        "conversations": arrow_table(
            TURNS_SCHEMA, [(n, 0, "user", text) for n in range(HOT_KEY_ROWS)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table, data_dir / f"{name}.parquet", row_group_size=HOT_KEY_ROWS // 10
        )
    session = spark.newSession()
    settings = {
        "files.maxPartitionBytes": "4k",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)

    def run_query(name: str) -> None:
        session.sparkContext.setLocalProperty(RUN_LABEL, name)
        getattr(queries, name)(session, str(data_dir)).write.format("noop").mode(
            "overwrite"
        ).save()
        session.sparkContext.setLocalProperty(RUN_LABEL, None)

    get_result = run_selected(request, run_query)
    metrics = read_run_metrics(spark)
    return lambda name: get_result(name) or metrics[name]


@pytest.mark.parametrize(
    "name", [*NATIVE_QUERIES, "exact_copies", "near_copy_components"]
)
def test_hot_key_is_not_shuffled_to_a_single_task(footprints, name):
    assert footprints(name).largest_task_rows < HOT_KEY_ROWS / 2


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cartesian_products(footprints, name):
    forbidden = ("Python", "Pandas", "Arrow", "Cartesian")
    assert not [
        op for op in footprints(name).operators if any(word in op for word in forbidden)
    ]
