"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa

from moodwire.specs import load_spec_sql
from tests.support.compare import collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# The operators' internal and output column names, plus two that are awkward to reference.
CONFLICTING_COLUMNS = (
    "row sender position content salt rank words lines gate key draw rate slot shard KEPT score"
    " n_words detections fingerprint text_hash edges start count lot copy_no _salt a.b"
).split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba de ki lo mu ne ra si tu ve"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(texts) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and long texts, and duplicate ids and rows."""
    rng = Random(0)
    base_text, other_text, passage = (
        generate_text(rng, num_words) for num_words in (120, 90, 60)
    )
    texts = [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words",
        "123 456 !!!",
        "\x00 nul \x1f unit   no-break   line \x85",
        "ÉCOLE İstanbul Straße ΟΔΟΣ J̌ é ́ 中文 🙂 <|endoftext|> it's",
        base_text,
        base_text.replace(" ", " \n\t"),
        base_text.upper(),
        f" {base_text}",
        f"{base_text} tail",
        f"{generate_text(rng, 40)} {passage} é{generate_text(rng, 40)}",
        f"{generate_text(rng, 30)} {passage} è{generate_text(rng, 30)}",
        "again and again\n" * 300,
        generate_text(rng, 70_000),
    ]
    rows = [
        row
        | {
            "lang": ["en", "de", None][row["doc_id"] % 3],
            "source": ["a", None][row["doc_id"] % 2],
        }
        for row in make_documents(texts)
    ]
    duplicate_row = {
        "doc_id": -5,
        "text": other_text,
        "lang": "en",
        "source": "",
        "n_chars": len(other_text),
    }
    extra_rows = [
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": base_text},
        {"doc_id": None, "text": generate_text(rng, 50)},
        {"doc_id": None, "text": None},
        {"doc_id": 4, "text": generate_text(rng, 50)},
        {"doc_id": 2**63 - 1, "text": other_text},
    ]
    return pa.Table.from_pylist(rows + extra_rows, DOCUMENT_SCHEMA).to_pylist()


def make_corpus_df(spark, rows: list[dict], partitions: int = 3):
    """Create a repartitioned documents DataFrame from ``rows``; missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(documents):
    return documents.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def run_sql_spec(name: str, rows: list[dict]) -> list[dict]:
    """Run the named SQL spec on the documents in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
        return collect_rows(pa.table(connection.sql(load_spec_sql(name))))


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def uses_python(plan: str) -> bool:
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
