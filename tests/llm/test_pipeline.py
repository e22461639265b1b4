"""End-to-end tests for the pipeline stages on synthetic, edge-case and empty corpora."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moodwire.cli import run_command
from moodwire.llm.__main__ import build_parser
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def run_and_collect_stage_ids(documents, labels, data_dir: Path):
    """Run the pipeline and return the doc id counts for every stage except the last.

    Also asserts that the last stage packs all of its input documents.
    """
    documents.write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), data_dir / "labels.parquet"
    )
    pieces = collect_rows(
        corpus_pipeline.run(
            documents.sparkSession, str(data_dir), str(data_dir / "home")
        )
    )
    stage_tables = [
        pq.read_table(data_dir / "home" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == documents.columns for table in stage_tables)
    stage_ids = [Counter(table["doc_id"].to_pylist()) for table in stage_tables]
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == stage_ids[-1]
    )
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in pieces)
    return stage_ids


def test_removes_low_quality_and_duplicates_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_texts = [
        generate_text(rng, 3000 if doc_id < 20 else 100) for doc_id in range(100)
    ]
    low_quality_texts = [
        generate_text(rng, 100).replace(" ", "### ") for _ in range(30)
    ]
    exact_duplicates = [text.replace(" ", "\n") for text in clean_texts[:10]]
    near_duplicates = [f"{text} end" for text in clean_texts[10:20]]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(0, 130, 2)
    ]
    documents = make_corpus_df(
        spark,
        make_documents(
            [
                *clean_texts,
                *low_quality_texts,
                *exact_duplicates,
                *near_duplicates,
                "too short",
            ]
        ),
    )
    after_quality, after_exact_dedup, after_near_dedup, after_mixing = (
        run_and_collect_stage_ids(documents, labels, tmp_path)
    )
    assert after_quality == Counter([*range(100), *range(130, 150)])
    assert after_exact_dedup == Counter([*range(100), *range(140, 150)])
    assert after_near_dedup == Counter(range(100))
    assert (
        after_mixing.keys() <= after_near_dedup.keys()
        and max(after_mixing.values()) > 1
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(
    spark, as_if_huge, tmp_path, rows
):
    after_quality, after_exact_dedup, after_near_dedup, _ = run_and_collect_stage_ids(
        with_conflicting_columns(make_corpus_df(spark, rows)), [], tmp_path
    )
    assert after_near_dedup <= after_exact_dedup <= after_quality
    assert (after_quality[-5], after_exact_dedup[-5], after_near_dedup[-5]) == (
        (2, 1, 1) if rows else (0, 0, 0)
    )


def test_resume_starts_at_failed_stage(spark, given, home, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    first_stage = make_stage("first", "doc_id < 10")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id / 0 > 1")]
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, given.path, home)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("mended", "doc_id > 6")]
    )
    with pytest.raises(FileExistsError, match="first"):
        corpus_pipeline.run(spark, given.path, home)
    Path(home, "mended").mkdir()
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, given.path, home, resume=True)
        assert sorted(row.doc_id for row in resumed_df.collect()) == [7, 8, 9]
    assert started_stages == ["first", "second", "mended"]

    Path(home, "mended", "_SUCCESS").unlink()
    with pytest.raises(FileExistsError, match="mended"):
        corpus_pipeline.run(spark, given.path, home, resume=True)


def test_operator_runs_from_cli(spark, given, tmp_path):
    path_args = [
        "--data",
        given.path,
        "--home",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    run_command(
        spark,
        build_parser().parse_args(["sharded_documents", "--shards", "2", *path_args]),
    )
    assert set(pq.read_table(tmp_path / "out")["shard"].to_pylist()) == {0, 1}
