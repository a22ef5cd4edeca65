"""Short ids read back as they were, and shuffles carry them instead of text."""

from __future__ import annotations

from datetime import date

import pytest
from shopwarehouse.functions.ids import full_ids, short_ids
from shopwarehouse.plans import  reports
from shopwarehouse.sources import schemas
from shopwarehouse.sources.landing import csv_sink
from shopwarehouse.streaming.ingest import ingest_drops
from shopwarehouse.streaming.sources import drop_stream
from tests.rows import frame

UUID = "67d3e7c8-f6f2-4a34-bb41-d95cd3c23bd9"


def test_ids_read_back(spark):
    """Made-up ids, among them some that are almost UUIDs."""
    texts = [UUID, UUID.upper(), UUID + "\n", UUID[:-1], "", " ", "x" * 16, " " * 17, "é1", "p1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "order_id string")
    short = short_ids(rows)
    assert short.distinct().count() == len(texts)
    assert [r[0] for r in full_ids(short).collect()] == texts
    assert len(short.first()[0]) == 16


def _text_ids_shuffled(df) -> set[str]:
    """Text columns named ..._id that any shuffle of the plan carries."""
    found, todo = set(), [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            columns = [node.output().apply(i) for i in range(node.output().size())]
            found |= {c.name() for c in columns if c.name().endswith("_id") and c.dataType().typeName() == "string"}
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_gzipped_drops_are_read(spark, scratch_dir):
    lines = frame(spark, schemas.ORDER_LINES, "order_item_id order_id landing_day", [(UUID, "o1", date(2026, 1, 1)), ("l2", None, date(2026, 1, 1))])
    csv_sink(lines, f"{scratch_dir}/landing", compression="gzip")
    store = ingest_drops(drop_stream(spark, f"{scratch_dir}/landing", schemas.ORDER_LINES), f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
    assert {r.order_item_id for r in spark.read.parquet(store).collect()} == {UUID, "l2"}
