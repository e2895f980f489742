"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with the same shingle set collapse into one *node*, so exact duplicates add no work.
2. Nodes that match on a MinHash band share an LSH bucket. Buckets with identical members are
   deduplicated.
3. Within a bucket, odd sketches filter out pairs that are clearly below the threshold. Full shingle
   sets are computed only for nodes that still have a candidate, and are used to verify every edge.
4. Buckets that are too large for one task are first compared in random blocks, which merges their
   duplicates into a core component. Non-core nodes are then compared with all members in tiles.

Bucket sizes are not capped and candidate pairs are never materialized: a tile emits at most one
edge per member.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.llm.documents import document_key, sanitized_text, with_struct_fields
from linernotes.llm.links import EDGE_SCHEMA, find_connected_components
from linernotes.llm.minhash_tiles import LinkRule
from linernotes.llm.odd_sketches import (
    SIGNATURE_SCHEMA,
    Banding,
    shingle_lists,
    signatures,
)
from linernotes.llm.staging import settle, materialize_with_metrics, working_tables
from linernotes.llm.tasks import make_text_udf
from linernotes.llm.tiles import tile_non_core_pairs
from linernotes.operators.joins import lookup_join
from linernotes.session import shuffle_partitions

# Shingle budget per block, at 8 bytes per shingle. Each node counts for at least 1/2048 of it.
BLOCK_SHINGLES = 2**20
_MIN_NODE_WEIGHT = 512

_NODE_COLUMNS = ("node", "n_shingles", "sketch", "first_key")


def _node_weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_NODE_WEIGHT))


def _build_nodes(doc_signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest document key."""
    signature_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    return (
        doc_signatures.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("document_key").alias("first_key"), *signature_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each distinct multi-node bucket, with the bucket's total ``weight``."""
    banded = nodes.select(
        "node", _node_weight().alias("weight"), F.explode("bands").alias("bucket")
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "weight", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = lookup_join(
        banded.drop("weight"), buckets.select("bucket", "weight"), ["bucket"]
    )
    return members.join(nodes.select(*_NODE_COLUMNS), "node")


def _build_initial_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build the first-pass tiles: one per small bucket, and random blocks for large buckets.

    A node is assigned to at most two blocks across all of its large buckets. That is enough to
    connect a cluster of duplicates, regardless of how many bands they collide in.
    """
    is_large = F.col("weight") > block_shingles
    n_blocks = F.ceil(2 * F.col("weight") / block_shingles)

    def sample_block(seed: int) -> Column:
        priority, block_hash = (
            F.xxhash64("bucket", "node", F.lit(seed), F.lit(salt)) for salt in range(2)
        )
        return F.min_by(F.xxhash64("bucket", F.pmod(block_hash, n_blocks)), priority)

    large_bucket_tiles = (
        members.filter(is_large)
        .groupBy(*_NODE_COLUMNS)
        .agg(F.array_distinct(F.array(sample_block(0), sample_block(1))).alias("tiles"))
        .select(*_NODE_COLUMNS, F.explode("tiles").alias("tile"))
    )
    small_bucket_tiles = members.filter(~is_large).select(
        *_NODE_COLUMNS, F.col("bucket").alias("tile")
    )
    return small_bucket_tiles.union(large_bucket_tiles).withColumn(
        "component", F.col("node")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles for all pairs in a bucket with a node outside its core (largest component).

    Buckets with the same core are tiled together to avoid shuffling a cluster once per band.
    """
    labeled = settle(_with_component(members, components))
    cores = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component"))["component"].alias("core"))
    )
    members_by_core = settle(
        lookup_join(labeled, cores, ["bucket"])
        .select("core", "component", *_NODE_COLUMNS)
        .distinct()
        .withColumn("in_core", F.col("component") == F.col("core"))
    )
    tiles = tile_non_core_pairs(members_by_core, "core", _node_weight(), block_shingles)
    return tiles.withColumn("tile", F.xxhash64("core", "tile"))


def _map_tiles(
    members: DataFrame, compare_fn: Callable, schema: StructType | str
) -> DataFrame:
    # An explicit partition count stops Spark from coalescing partitions whose input is small.
    partitioned = members.repartition(shuffle_partitions(members.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(compare_fn, schema)


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, rule: LinkRule, width: int
) -> DataFrame:
    members = tiles.select("tile", "component", *_NODE_COLUMNS)
    candidates = settle(_map_tiles(members, rule.shortlist, members.schema))
    shingles_udf = make_text_udf(partial(shingle_lists, width=width), "binary")
    shingle_sets = (
        texts.withColumnRenamed("document_key", "first_key")
        .join(
            settle(candidates.select("first_key").distinct()), "first_key", "left_semi"
        )
        .dropDuplicates(["first_key"])
        .select("first_key", shingles_udf("text").alias("shingles"))
    )
    return _map_tiles(
        candidates.join(shingle_sets, "first_key").drop("first_key"),
        rule.confirm,
        EDGE_SCHEMA,
    )


def _find_components(
    nodes: DataFrame,
    verify_edges: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Return ``(node, component)`` for nodes connected by the edges from ``verify_edges``."""
    is_large = F.col("weight") > block_shingles
    members, metrics = materialize_with_metrics(
        _get_bucket_members(nodes), n_large=F.count_if(is_large)
    )
    components = find_connected_components(
        verify_edges(_build_initial_tiles(members, block_shingles))
    )
    if not metrics["n_large"]:
        return components
    tiles = _build_remaining_tiles(members.filter(is_large), components, block_shingles)
    return find_connected_components(verify_edges(tiles).union(components))


def _get_canonical_documents(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` to ``first_key``, the smallest document key in its component."""
    labeled = settle(
        _with_component(nodes.select("digest", "node", "first_key"), components)
    )
    canonical_keys = labeled.groupBy("component").agg(
        F.min("first_key").alias("first_key")
    )
    return lookup_join(
        labeled.select("digest", "component"), canonical_keys, ["component"]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``(doc_id, n_shingles, component_id, kept, document_key, first_key)`` per input row.

    A document's shingles are its distinct ``width``-word n-grams after ASCII lowercasing; a shorter
    text is a single shingle. Documents are linked if their exact Jaccard similarity is greater than
    or equal to ``threshold``. There are no false positives, and the false negative rate at the
    threshold is about one in a million. ``component_id`` is the smallest id in the connected
    component, ``first_key`` is that document's key, and ``kept`` is true if the row has that id.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Duplicate rows get the same result, and rows that share an id are compared by their own texts.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    banding = Banding.for_threshold(threshold)
    rule = LinkRule(
        Fraction(threshold).limit_denominator(10**6), banding.max_differing_bits
    )
    signature_udf = make_text_udf(
        partial(signatures, width=width, banding=banding), SIGNATURE_SCHEMA
    )
    texts = docs.select(
        document_key().alias("document_key"), sanitized_text().alias("text")
    )
    verify_edges = partial(_verify_candidate_edges, texts=texts, rule=rule, width=width)
    with working_tables(docs.sparkSession) as stage:
        doc_signatures = stage(
            with_struct_fields(texts, signature_udf("text")).drop("text")
        )
        nodes = stage(_build_nodes(doc_signatures))
        canonical_keys = _get_canonical_documents(
            nodes, _find_components(nodes, verify_edges, block_shingles)
        )
        first_key = F.coalesce("first_key", "document_key").alias("first_key")
        joined = lookup_join(doc_signatures, canonical_keys, ["digest"], "left")
        grouped = settle(joined.select("n_shingles", "document_key", first_key))
    doc_id = F.col("document_key.doc_id")
    component_id = F.col("first_key.doc_id")
    return grouped.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "document_key",
        "first_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smallest text hash, then by the
    remaining columns.
    """
    groups = find_near_duplicate_groups(docs, **options)
    canonical_keys = groups.filter(F.col("document_key") == F.col("first_key")).select(
        "document_key"
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        docs.select(document_key().alias("document_key"), F.struct("*").alias("row"))
        .groupBy("document_key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .join(canonical_keys, "document_key", "left_semi")
        .select("row.*")
    )
