"""Read incremental deliveries of artist and label documents as line-delimited JSON or XML."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.sources.json_documents import make_document_parser
from linernotes.sources.lines import Parser, Paths, read_lines_in_order
from linernotes.sources.xml_documents import parse_xml

# Maps each feed name to its document kind.
FEEDS = {
    f"{kind}_{file_format}": kind
    for kind in DOCUMENT_SCHEMAS
    for file_format in ("json", "xml")
}

# Raw lines keyed by feed. ``line_id`` orders the lines of each document kind across both formats.
Delivery = Mapping[str, DataFrame]


def feed_parser(feed: str) -> Parser:
    """Return the line parser for a feed."""
    kind = FEEDS[feed]
    if feed.endswith("_xml"):
        return partial(parse_xml, row_tag=kind, schema=DOCUMENT_SCHEMAS[kind])
    return make_document_parser(kind)


def read_delivery(spark: SparkSession, paths_by_kind: Mapping[str, Paths]) -> Delivery:
    """Read ``artist`` and ``label`` files with one document per line, in path order.

    Files named ``*.xml``, optionally compressed, are treated as XML and all others as JSON.
    """
    is_xml = F.col("file_name").rlike(r"(?i)\.xml(\.(gz|bz2|zst))?$")
    delivery = {}
    for kind, paths in paths_by_kind.items():
        lines = read_lines_in_order(spark, paths)
        delivery |= {
            f"{kind}_json": lines.filter(~is_xml),
            f"{kind}_xml": lines.filter(is_xml),
        }
    return delivery
