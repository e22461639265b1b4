"""Test reports, replays and the database mirror against stores written by other jobs."""

from operator import itemgetter

import pytest

from moodwire import queries, schemas
from moodwire.specs import load_spec_sql
from moodwire.stores.warehouse import Warehouse
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import make_df, write_tables


@pytest.fixture(scope="module")
def stores(spark, odd, tmp_path_factory):
    """Return the path of a warehouse in which most IDs have multiple stored versions."""
    home = str(tmp_path_factory.mktemp("stores"))
    queries.stream_fanout(spark, odd.path, home)
    return home


@pytest.fixture(scope="module")
def exported(spark, odd, stores, tmp_path_factory):
    """Export the current snapshot of the `stores` warehouse as an input dataset."""
    warehouse = Warehouse(spark, stores)
    comments = collect_rows(warehouse.master.read())
    tables = {
        "master_log": [row | {"seq": seq} for seq, row in enumerate(comments)],
        "processed_comments": collect_rows(warehouse.processed.read()),
        "tokenizer_words": odd.rows("tokenizer_words"),
        "token_weights": odd.rows("token_weights"),
    }
    return write_tables(tmp_path_factory.mktemp("exported"), tables)


@pytest.mark.parametrize("name", ["relabel_drift", "replay_history"])
def test_relabels_warehouse_with_external_model(spark, odd, stores, exported, name):
    actual = getattr(queries, name)(spark, stores, model=odd.path)
    assert_same_rows(actual, exported.sql(load_spec_sql(name)))


@pytest.mark.parametrize(
    "name, about_history",
    [("adhoc_sql", "rewritten"), ("store_reconciliation", "master_seq")],
)
def test_stored_versions_are_treated_as_separate_writes(
    spark, stores, exported, name, about_history
):
    actual = getattr(queries, name)(spark, stores).drop(about_history)
    assert_same_rows(
        actual, exported.sql(load_spec_sql(name)).drop_columns(about_history)
    )


def test_history_reports_include_all_writes_after_compaction(
    spark, odd, home, tmp_path
):
    queries.collect_and_store(spark, odd.path, home)
    master = Warehouse(spark, home).master
    predict = brute.build_labeller(odd)
    observations = sorted(
        brute.extract_observations(odd),
        key=itemgetter("fetch_id", "item_no", "comment_no"),
    )
    texts = [row["comment_text"] for row in observations]
    writes = [
        row | {"user_comment": text, "sentiment": predict(text)}
        for row, text in zip(observations, texts)
    ]
    for topic in ("corrected by hand", "corrected again"):
        writes.append(writes[0] | {"topic": topic})
        master.upsert(make_df(spark, writes[-1:], schemas.MASTER_SCHEMA))
        master.compact()
    reference_data = write_tables(
        tmp_path, {"master_log": [row | {"seq": seq} for seq, row in enumerate(writes)]}
    )
    for name in ("trending_history", "master_quality", "comment_versions"):
        actual = getattr(queries, name)(spark, home).drop("from_seq", "to_seq")
        assert_same_rows(
            actual, reference_data.sql(load_spec_sql(name)).select(actual.columns)
        )
