"""Entity resolution: cluster records of the same artist or label using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.cells import null_if_empty
from linernotes.operators.components import connected_components, add_cluster_stats
from linernotes.operators.sets import union_with_source
from linernotes.storage.scratch import materialize


def cluster_aliases(artists: DataFrame) -> DataFrame:
    """Return ``(artist_id, cluster_id, cluster_size)`` for every artist id and alias id."""
    edges = artists.filter(F.isnotnull("id.val")).select(
        F.col("id.val").alias("src"), F.explode_outer("aliases.name.zid").alias("dst")
    )
    artist_nodes = artists.select(F.col("id.val").alias("node")).dropna()
    members = (
        connected_components(edges)
        .unionByName(artist_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.coalesce(F.min("component"), F.col("node")).alias("component"))
    )
    return add_cluster_stats(members, "node", ["component"]).select(
        F.col("node").alias("artist_id"),
        F.col("first_member").alias("cluster_id"),
        "cluster_size",
    )


def cluster_labels(flat_label: DataFrame, labels: DataFrame) -> DataFrame:
    """Cluster labels from both catalogues that share a name or URL, directly or transitively.

    Nested labels with the same match key (a name or URL) are linked to the lowest id among them, so
    a key shared by n labels produces n edges instead of n squared. Flat labels match only on name
    and cannot merge components, so they are excluded from the graph and joined by name afterwards.
    """
    labels = labels.filter(F.isnotnull("id.val")).withColumn(
        "label_id", F.col("id.val")
    )
    nested_keys = union_with_source(
        {
            "name": labels.select(F.col("name.val").alias("mark"), "label_id"),
            "url": labels.select(F.explode("urls.url.val"), "label_id"),
        },
        "kind",
    ).filter(F.col("mark") != "")
    flat_keys = flat_label.select(
        F.lit("name").alias("kind"),
        null_if_empty(F.col("label_name")).alias("mark"),
        "label_id",
    )
    min_ids_per_key = materialize(
        union_with_source({"nested": nested_keys, "flat": flat_keys.dropna()}, "source")
        .groupBy("kind", "mark")
        .agg(
            F.min(F.when(F.col("source") == "nested", F.col("label_id"))).alias("node"),
            F.min(F.when(F.col("source") == "flat", F.col("label_id"))).alias(
                "first_flat"
            ),
        )
    )
    edges = nested_keys.join(min_ids_per_key, ["kind", "mark"])
    components = connected_components(
        edges.select("label_id", "node").toDF("src", "dst")
    )

    flat_members = flat_keys.join(min_ids_per_key, ["kind", "mark"], "left").select(
        "label_id",
        F.isnotnull("node").alias("in_graph"),
        F.coalesce("node", "first_flat", "label_id").alias("node"),
    )
    nested_members = labels.select("label_id", F.lit(True), F.col("id.val")).distinct()
    members = (
        union_with_source({"flat": flat_members, "nested": nested_members}, "source")
        .join(
            components.withColumn("in_graph", F.lit(True)), ["in_graph", "node"], "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .select("source", "label_id", "in_graph", "component")
    )
    member_key = F.struct("source", "label_id")
    clustered = add_cluster_stats(members, member_key, ["in_graph", "component"])
    return clustered.select(
        "source",
        "label_id",
        F.col("first_member.source").alias("cluster_source"),
        F.col("first_member.label_id").alias("cluster_id"),
        "cluster_size",
    )
