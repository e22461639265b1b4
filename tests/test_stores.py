"""Verify that table writes are atomic, idempotent per batch, and keep one row per key."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from moodwire import schemas
from moodwire.schemas import LONG, STRING, SchemaError, build_schema
from moodwire.settings import FIXED_CLOCK
from moodwire.stores import files
from moodwire.stores.batches import BatchId, BatchTable, Folder
from moodwire.stores.formats import CsvTable
from moodwire.stores.keyed import KeyedTable, StreamTable
from moodwire.stores.warehouse import PrimaryKeyError, Warehouse
from moodwire.workspace import run_concurrently
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df

ID_SCHEMA = build_schema(id=LONG)
ID_SEQ_SCHEMA = build_schema(id=STRING, seq=LONG)


def ids(df):
    return sorted(row.id for row in df.collect())


def make_id_seq_df(spark, *rows):
    return make_df(
        spark, [dict(zip(ID_SEQ_SCHEMA.names, row)) for row in rows], ID_SEQ_SCHEMA
    ).coalesce(1)


def test_append_is_idempotent_per_batch(spark, home):
    for _ in range(2):
        table = BatchTable(spark, home, ID_SCHEMA)
        table.append(spark.range(2), BatchId("stream", 0))
        table.append(spark.range(5, 6), BatchId("stream", 1))
    assert ids(table.read()) == [0, 1, 5]
    assert ids(table.read(before=BatchId("stream", 1))) == [0, 1]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, home):
    BatchTable(spark, home, ID_SCHEMA).append(spark.range(3), BatchId("stream", 0))
    next(Path(home).glob("*/_SUCCESS")).unlink()
    table = BatchTable(spark, home, ID_SCHEMA)
    assert not table.exists()
    table.append(spark.range(3), BatchId("stream", 0))
    assert ids(table.read()) == [0, 1, 2]


def test_replace_deletes_only_its_own_stale_directories(spark, home):
    spark.range(1).write.parquet(
        f"{home}/{Folder(0, True, BatchId('earlier-run')).name}"
    )
    Path(home, "notes.txt").touch()
    existing_paths = set(Path(home).iterdir())
    table = BatchTable(spark, home, ID_SCHEMA)
    for _ in range(5):
        table.replace(table.read().select((col("id") + 1).alias("id")))
    assert ids(table.read()) == [5]
    assert existing_paths <= set(Path(home).iterdir())
    assert len(list(Path(home).iterdir())) == len(existing_paths) + 2


def test_csv_round_trips_arbitrary_text(spark, home):
    rng = Random(0)
    fragments = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\t",
        "\N{BOM}",
        "\x00",
        "🙂",
        "007",
    ]

    def generate_text():
        text = "".join(rng.choices(fragments, k=rng.randrange(5)))
        return None if rng.random() < 0.1 else text

    schema = build_schema(first=STRING, second=STRING)
    rows = [
        {"first": generate_text(), "second": generate_text()} for _ in range(20_000)
    ]
    rows.append({"first": "first", "second": "second"})
    assert_same_rows(
        CsvTable(spark, home, schema).replace(make_df(spark, rows, schema)), rows
    )


def test_stream_upserts_respect_order_by_and_batch_loads_overwrite_existing_rows(
    spark, home
):
    table = KeyedTable(spark, home, ID_SEQ_SCHEMA, ["id"])
    table.upsert(
        make_id_seq_df(spark, ("a", 5), ("b", 5), (None, -9)),
        BatchId("stream", 0),
        ["seq"],
    )
    table.upsert(
        make_id_seq_df(spark, ("a", -1), (None, -2), ("", 0)),
        BatchId("stream", 1),
        ["seq"],
    )
    assert dict(table.read().collect()) == {"a": 5, "b": 5, None: -2, "": 0}
    table.upsert(make_id_seq_df(spark, ("a", 4), ("b", 4), ("c", 4)), order_by=["seq"])
    table.compact()
    table.upsert(make_id_seq_df(spark, ("a", 3), ("b", 3)), order_by=["seq"])
    table.upsert(
        make_id_seq_df(spark, ("a", 6), ("b", 1), ("c", 1), ("", -1)),
        BatchId("stream", 2),
        ["seq"],
    )
    assert dict(table.read().collect()) == {"a": 6, "b": 3, "c": 1, None: -2, "": 0}
    keys_df = make_id_seq_df(spark, (None, 0), ("a", 0), ("absent", 0), ("it's \\", 0))
    matched_df = table.lookup(keys_df, "id", before=BatchId("stream", 2))
    assert dict(matched_df.collect()) == {None: -2, "a": 3}


def test_compaction_preserves_rows(spark, home):
    table = StreamTable(spark, home, ID_SEQ_SCHEMA, ["id"])
    table.versions.batches_per_compaction = 3
    rng, expected = Random(0), {}
    for batch_no in range(12):
        batch_id = BatchId("stream", batch_no)
        expected_before = dict(expected)
        rows = [(key, rng.randrange(100)) for key in rng.sample("abcdef", 3)]
        expected |= {key: max(seq, expected.get(key, seq)) for key, seq in rows}
        for _ in range(2):
            table.upsert(make_id_seq_df(spark, *rows), batch_id, ["seq"])
        assert dict(table.read(before=batch_id).collect()) == expected_before
    assert len(table.versions.live_folders()) <= 4
    table.compact()
    assert len(table.versions.live_folders()) == 1
    table.upsert(make_id_seq_df(spark, ("a", -1)), BatchId("stream", 12), ["seq"])
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_concurrent_stream_upserts_do_not_lose_rows(spark, home):
    def upsert_batches(writer):
        table = KeyedTable(spark, home, ID_SEQ_SCHEMA, ["id"])
        for batch_no in range(8):
            table.upsert(
                make_id_seq_df(spark, (f"{writer}{batch_no}", 0)),
                BatchId(writer, batch_no),
            )

    run_concurrently(spark, *(partial(upsert_batches, writer) for writer in "abc"))
    expected = [f"{writer}{batch_no}" for writer in "abc" for batch_no in range(8)]
    assert ids(KeyedTable(spark, home, ID_SEQ_SCHEMA, ["id"]).read()) == expected


@pytest.fixture
def processed(spark, home):
    table = Warehouse(spark, home).processed
    table.ensure(
        make_df(spark, [{"id": "7", "topic": "stored"}], schemas.PROCESSED_SCHEMA)
    )
    return table


def comments(spark, *keys):
    return make_df(
        spark,
        [{"id": key, "seq": seq} for seq, key in enumerate(keys)],
        schemas.MASTER_LOG_SCHEMA,
    )


def test_insert_returns_inserted_row_count(spark, processed):
    assert processed.insert(comments(spark, "007", ""), FIXED_CLOCK) == 2
    assert processed.insert(comments(spark), FIXED_CLOCK) == 0
    assert ids(processed.read()) == ["", "007", "7"]


@pytest.mark.parametrize("keys", [("new", None), ("new", "a", "a"), ("new", "7")])
def test_insert_rejects_entire_batch_on_primary_key_violation(spark, processed, keys):
    with pytest.raises(PrimaryKeyError):
        processed.insert(comments(spark, *keys), FIXED_CLOCK)
    assert ids(processed.read()) == ["7"]


def test_insert_and_merge_reject_schema_mismatch(spark, processed):
    with pytest.raises(SchemaError, match="topic"):
        processed.insert(comments(spark, "a").drop("topic"), FIXED_CLOCK)
    with pytest.raises(SchemaError, match="score"):
        processed.merge(
            comments(spark, "a").withColumn("score", lit("3")), ["seq"], FIXED_CLOCK
        )


def test_rows_with_null_id_are_quarantined(spark, processed):
    source_df = comments(spark, None, "a", None)
    processed.merge(source_df, ["seq"], FIXED_CLOCK)
    processed.set_aside(source_df, FIXED_CLOCK)
    assert ids(processed.read()) == ["7", "a"]
    assert processed.refused.read().count() == 2


def test_insert_fails_while_lock_is_held(spark, processed):
    with files.lock(spark, f"{processed.versions.path}/_inserting"), pytest.raises(
        FileExistsError
    ):
        processed.insert(comments(spark, "new"), FIXED_CLOCK)
    assert processed.insert(comments(spark, "new"), FIXED_CLOCK) == 1
