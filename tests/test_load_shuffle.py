"""What a load of archive lines shuffles. The rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from repopulse.operators.events import content_key
from repopulse.plans import ingest
from repopulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from repopulse.session import materialize
from repopulse.sources.store import EventStore


def table_rows(spark, ids):
    """Event rows of one month with these ids and no other values."""
    values = {"event_id": F.col("id").cast("string"), "month": F.lit("2024-04")}
    types = {field.name: field.dataType for field in EVENT_SCHEMA.fields}
    return spark.createDataFrame([(n,) for n in ids], "id long").select(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in EVENT_COLUMNS])


@pytest.mark.parametrize("limit", [ingest.LOST_ROWS, 0])
def test_texts_are_shuffled_only_if_many_rows_lose(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(ingest, "LOST_ROWS", limit)
    events = spark.range(100).select(F.col("id").alias("row"), F.col("id").cast("string").alias("line"))
    found = ingest.numbered_rows(events, events.filter("row % 10 > 0"), f"{scratch}/lost")
    assert sorted(r.row for r in found.collect()) == [n for n in range(100) if n % 10]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan and "strategy=broadcast" in plan) == (limit > 0)


def test_stored_rows_are_not_shuffled_by_an_upsert(spark, scratch, monkeypatch):
    table, plans, write = EventStore(spark, f"{scratch}/events").create(table_rows(spark, range(10, 40))), [], EventStore._write_rows

    def spy(self, rows, run_id, stored=None):
        plans.append(stored._jdf.queryExecution().executedPlan().toString())
        write(self, rows, run_id, stored)

    monkeypatch.setattr(EventStore, "_write_rows", spy)
    table.upsert(table_rows(spark, range(35, 45)))
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert sorted((int(r.event_id), r.load_no) for r in table.read(load_no=True).collect()) == [(n, int(n >= 35)) for n in range(10, 45)]


def test_folding_keeps_the_newest_of_appended_rows(spark, scratch):
    table = EventStore(spark, f"{scratch}/events").create(table_rows(spark, range(10, 20)))
    for first in (15, 18, 18):
        table.append(table_rows(spark, range(first, first + 5)))
    table.fold()
    newest = {n: 0 for n in range(10, 15)} | {n: 1 for n in range(15, 18)} | {n: 3 for n in range(18, 23)}
    assert sorted((int(r.event_id), r.load_no) for r in table.read(load_no=True).collect()) == sorted(newest.items())


def test_working_tables_are_packed_tightly(spark, scratch):
    stored = materialize(spark.range(10), f"{scratch}/numbers")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())


def test_an_event_is_printed_once_for_its_content_key(spark):
    keyed = spark.range(1).select(content_key(F.parse_json(F.concat(F.lit('{"id":'), "id", F.lit("}")))))
    assert keyed._jdf.queryExecution().optimizedPlan().toString().count("to_json") == 1
