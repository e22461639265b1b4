"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA HOME [--resume]

Each stage reads the previous stage's output and writes its own as Parquet. All but the last
preserve the input schema, including extra columns, and empty input always yields empty output.
See each stage's underlying operator for how it handles nulls, long texts and duplicate rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from moodwire.llm.corpus import read_documents, read_labels
from moodwire.llm.exact_dedup import drop_exact_duplicates
from moodwire.llm.mixing import mix_sources, source_rates
from moodwire.llm.packing import list_pieces, pack_sequences, word_encoder
from moodwire.llm.quality import drop_low_quality, learn_quality_rules
from moodwire.llm.simhash import drop_near_duplicates
from moodwire.session import build_session
from moodwire.stores import files
from moodwire.workspace import resolve_job_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including null and empty texts."""
    return drop_low_quality(docs, learn_quality_rules(docs, read_labels(spark, sf_dir)))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample a shuffled epoch, weighting sources by sqrt(size). Upsampled rows keep their id."""
    return mix_sources(docs, source_rates(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences, returning one row per piece with its ids.

    ``row_no`` distinguishes copies of the same document.
    """
    return list_pieces(pack_sequences(docs, word_encoder()))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, home: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new or empty directory named after it under ``home``, which defaults to
    a directory under ``spark.checkpoint.dir``. With ``resume``, the pipeline starts at the first
    stage that an earlier run over the same data did not complete. Nothing is overwritten: existing
    files from an incomplete or later stage raise ``FileExistsError``.
    """
    home, docs = resolve_job_dir(spark, home), read_documents(spark, sf_dir)
    pending = [(f"{home}/{name}", stage) for name, stage in STAGES]
    while resume and pending and files.exists(spark, f"{pending[0][0]}/_SUCCESS"):
        docs = spark.read.parquet(pending.pop(0)[0])
    if non_empty_dirs := [path for path, _ in pending if files.children(spark, path)]:
        raise FileExistsError(
            f"use a new home, resume, or remove {' and '.join(non_empty_dirs)}"
        )
    for path, stage in pending:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path, mode="append")
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder with the documents and labels tables")
    parser.add_argument("home", help="the folder in which each stage is stored")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    chosen = parser.parse_args()
    run(build_session(), chosen.data, chosen.home, chosen.resume)
