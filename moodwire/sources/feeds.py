"""Parse article entries from saved RSS documents."""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, nullif, struct, transform
from pyspark.sql.types import ArrayType

from moodwire.functions.text import clean_title, strip
from moodwire.operators.documents import parse_documents
from moodwire.operators.sizing import repartition_if_small
from moodwire.schemas import STRING, build_schema
from moodwire.sources.tables import read_table

_ITEMS_TYPE = ArrayType(build_schema(link=STRING, title=STRING))


def _child_text(item: Element, tag: str) -> str | None:
    child = item.find(tag)
    return None if child is None else "".join(child.itertext())


def _parse_xml(document: str) -> Element:
    """Parse XML into an element tree, keeping the namespace only on prefixed names.

    This lets ``link`` match under any default namespace without also matching ``atom:link``.
    """

    def strip_default_namespace(name: str) -> str:
        parts = name.split("\n")
        return parts[1] if len(parts) == 2 else name

    builder = TreeBuilder()
    parser = expat.ParserCreate(namespace_separator="\n")
    parser.namespace_prefixes = parser.buffer_text = True
    parser.StartElementHandler = lambda name, _: builder.start(
        strip_default_namespace(name), {}
    )
    parser.EndElementHandler = lambda name: builder.end(strip_default_namespace(name))
    parser.CharacterDataHandler = builder.data
    parser.Parse(document, True)
    return builder.close()


def _parse_items(document: str) -> list[tuple[str | None, str | None]]:
    """Return the (link, title) of each RSS item, or an empty list if the XML is malformed.

    Parsed in Python because, on a truncated document, Spark's ``xpath`` fails the job and
    ``from_xml`` returns a partial result.
    """
    try:
        root = _parse_xml(document)
    except expat.ExpatError:
        return []
    return [
        (_child_text(item, "link"), _child_text(item, "title"))
        for item in root.iter("item")
    ]


def _build_entry(item: Column, place: Column) -> Column:
    return struct(
        (place + 1).alias("item_no"),
        nullif(strip(item["link"]), lit("")).alias("article_url"),
        clean_title(item["title"]).alias("article_title"),
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Replace each poll's XML with an ``entries`` array, which is empty if the XML is malformed."""
    documents_df = repartition_if_small(polls, "poll_id").select(
        "poll_id", "polled_at", "feed_xml"
    )
    parsed_df = parse_documents(
        documents_df, "feed_xml", _parse_items, "items", _ITEMS_TYPE
    )
    return parsed_df.select(
        "poll_id", "polled_at", transform("items", _build_entry).alias("entries")
    )


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per entry."""
    entries_df = parsed_df.select("poll_id", "polled_at", inline("entries"))
    return entries_df.select(
        "poll_id", "item_no", "polled_at", "article_url", "article_title"
    )


def parse_feed_entries(polls: DataFrame) -> DataFrame:
    """Parse polls into one row per feed item. Supports batch and streaming DataFrames."""
    return explode_entries(parse_polls(polls))


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles in every saved feed poll, with cleaned links and titles."""
    return parse_feed_entries(read_table(spark, data_dir, "feed_polls"))
