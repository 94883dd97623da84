"""Tests that every stage handles skewed keys and that JVM-only operators run no Python on the executors."""

import re

import pytest

from tallyloom.llm import mixing, queries, sharding, simhash
from tallyloom.llm.decontamination import drop_contaminated
from tests.event_log import LARGE_DATA_SETTINGS, watch_tasks
from tests.support import settings


def mixed(docs):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.assemble_mixture(
        docs,
        mixing.sample_documents(
            sizes, queries.default_source_targets(sizes), shards=4, block_words=16
        ),
    )


SKEWED_GROUP_OPERATORS = {
    "near duplicates": simhash.drop_near_duplicates,
    "decontamination": lambda docs: drop_contaminated(
        docs, docs.where("doc_id = 1").toDF("item_id", "text", "source")
    ),
    "mixing": mixed,
    "sharding": lambda docs: sharding.assign_slots(
        sharding.assign_shards(docs, "text", "doc_id", shards=4), ["text"]
    ),
}


@pytest.mark.parametrize("operator", SKEWED_GROUP_OPERATORS)
def test_skewed_text_and_source_keys_are_not_shuffled_to_a_single_task(
    spark, monkeypatch, operator
):
    monkeypatch.setattr("tallyloom.llm.rows.BROADCAST_ROWS", 0)
    monkeypatch.setattr("tallyloom.operators.joins.HOT_ROWS", 5000)
    docs = spark.range(30_000, numPartitions=12).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, string(id), 'a much copied text') AS text",
        "string(id % 3 = 0) AS source",
    )
    with settings(spark, LARGE_DATA_SETTINGS), watch_tasks(spark) as metrics:
        SKEWED_GROUP_OPERATORS[operator](docs).write.format("noop").mode(
            "append"
        ).save()
    assert metrics.most_rows_read < 12_000


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.source_mix, queries.secrets]
)
def test_plans_avoid_python_udfs_cartesian_products_and_nested_loop_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
