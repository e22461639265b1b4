"""Corpus fixtures shared by the operator tests."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from moodwire.llm.corpus import read_documents
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


class Sample(NamedTuple):
    rows: list[dict]
    documents: DataFrame


@pytest.fixture(params=["given", "odd", "empty"])
def sample(request, spark, given):
    """Provide the sample, edge-case and empty corpora.

    The edge-case corpus has conflicting column names and runs with large-scale settings.
    """
    if request.param == "given":
        return Sample(given.rows("documents"), read_documents(spark, given.path))
    if request.param == "empty":
        return Sample([], make_corpus_df(spark, []))
    request.getfixturevalue("as_if_huge")
    return Sample(
        make_edge_case_documents(),
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_documents())),
    )
