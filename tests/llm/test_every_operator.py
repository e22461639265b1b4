"""Tests that every operator handles duplicate column names and lost shuffle files."""

from threading import Event, Thread

import pytest
from pyspark.sql.functions import col

from moodwire.llm.corpus import read_documents
from moodwire.llm.exact_dedup import mark_exact_duplicates
from moodwire.llm.language import identify_languages, train_language_model
from moodwire.llm.licenses import detect_licenses
from moodwire.llm.mixing import replicate, source_rates
from moodwire.llm.packing import list_pieces, pack_sequences, word_encoder
from moodwire.llm.quality import judge_quality, learn_quality_rules
from moodwire.llm.sharding import assign_shards, write_shards
from moodwire.llm.simhash import drop_near_duplicates
from moodwire.llm.suffix_dedup import remove_repeated_passages
from moodwire.llm.toxicity import score_toxicity, train_toxicity_model
from moodwire.workspace import resolve_job_dir
from tests.support.compare import assert_same_rows


def pieces(documents):
    """Return packed pieces without their sequence positions, which depend on input row order."""
    pieces_df = list_pieces(pack_sequences(documents, word_encoder()))
    return pieces_df.select("doc_id", "start", "length", "ids_crc32")


def verdicts(documents):
    labels_df = documents.sparkSession.range(500).selectExpr(
        "id AS doc_id", "id % 2 AS quality"
    )
    return judge_quality(documents, learn_quality_rules(documents, labels_df))


def languages(documents):
    return identify_languages(documents, train_language_model(examples=documents))


def scores(documents):
    positives_df = documents.filter(col("n_chars") % 10 == 0)
    return score_toxicity(
        documents, train_toxicity_model(positives_df, documents, prior=0.1)
    )


def shards(documents):
    return write_shards(
        assign_shards(documents, range(4)),
        resolve_job_dir(documents.sparkSession, None),
    )


def copies(documents):
    return replicate(documents, source_rates(documents))


COLUMN_PRESERVING_OPERATORS = [
    mark_exact_duplicates,
    detect_licenses,
    drop_near_duplicates,
    verdicts,
    shards,
    copies,
]
OPERATORS = [
    *COLUMN_PRESERVING_OPERATORS,
    pieces,
    remove_repeated_passages,
    languages,
    scores,
]


@pytest.fixture(scope="module")
def documents(spark, given):
    return read_documents(spark, given.path)


@pytest.fixture(scope="module", params=OPERATORS)
def operator(request):
    return request.param


@pytest.fixture(scope="module")
def undisturbed(operator, documents):
    return operator(documents).toArrow()


def test_duplicate_column_names_resolve_to_first_column(
    operator, documents, undisturbed
):
    duplicate_exprs = [
        "'x' AS TEXT",
        "-1 AS doc_id",
        "1 AS extra",
        "2 AS extra",
        "3 AS extra_2",
    ]
    result_df = operator(documents.selectExpr("*", *duplicate_exprs))
    renamed_columns = {
        "TEXT_2": "x",
        "doc_id_2": -1,
        "extra": 1,
        "extra_3": 2,
        "extra_2": 3,
    }
    passthrough_columns = (
        renamed_columns if operator in COLUMN_PRESERVING_OPERATORS else {}
    )
    assert_same_rows(
        result_df, (row | passthrough_columns for row in undisturbed.to_pylist())
    )


@pytest.mark.slow
def test_lost_shuffle_files_do_not_change_results(
    spark, operator, documents, undisturbed
):
    """Simulate executor loss by unregistering all shuffle output.

    The output is dropped up to three times while the operator runs, which stays within the stage
    retry limit, and once more before the result is read again.
    """
    spark_env = spark._jsc.sc().env()
    finished = Event()

    def drop_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def inject_shuffle_failures():
        for delay in (0.3, 0.6, 1.2):
            if not finished.wait(delay):
                drop_shuffle_output()

    injector_thread = Thread(target=inject_shuffle_failures)
    injector_thread.start()
    try:
        result_df = operator(documents)
        assert_same_rows(result_df, undisturbed)
    finally:
        finished.set()
        injector_thread.join()
    drop_shuffle_output()
    assert_same_rows(result_df, undisturbed)
