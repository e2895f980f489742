"""Repair, validate and traverse the label ownership hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.forests import count_descendants, find_roots
from linernotes.operators.joins import fanout_join, lookup_join
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.ordering import add_row_numbers
from linernotes.operators.sets import classify_overlap
from linernotes.operators.versions import latest_per_key
from linernotes.storage.scratch import materialize


def find_missing_parents(label: DataFrame) -> DataFrame:
    """Return ``(old_id, par_name, n_children)`` for each named parent missing from the table.

    Dangling ids are not unique, so a parent is identified by both id and name; the id may be null.
    """
    named_parents = (
        label.filter(F.isnotnull("par_name"))
        .groupBy(F.col("par_id").alias("old_id"), "par_name")
        .agg(F.count("*").alias("n_children"))
    )
    existing_ids = label.select(F.col("label_id").alias("old_id")).distinct()
    return lookup_join(named_parents, existing_ids, ["old_id"], "left_anti")


def generate_parent_ids(label: DataFrame) -> DataFrame:
    """Assign each missing parent a sequential ``new_id``, starting after the maximum label id."""
    max_id = label.agg(F.coalesce(F.max("label_id"), F.lit(0))).scalar()
    numbered = add_row_numbers(
        find_missing_parents(label), ["old_id", "par_name"], "number"
    )
    return numbered.select(
        (max_id + F.col("number")).alias("new_id"), "old_id", "par_name", "n_children"
    )


def backfill_parents(
    label: DataFrame, generated_ids: DataFrame, relink: bool = True
) -> DataFrame:
    """Add a stub label per generated id and, with ``relink``, update its children's ``par_id``."""
    stubs = generated_ids.select(
        F.col("new_id").alias("label_id"),
        F.col("par_name").alias("label_name"),
        F.lit(True).alias("is_stub"),
    )
    if relink:
        id_mapping = generated_ids.select(
            "new_id", "old_id", F.col("par_name").alias("old_name")
        )
        join_condition = F.col("par_id").eqNullSafe(F.col("old_id")) & (
            F.col("par_name") == F.col("old_name")
        )
        relinked = (
            label.filter(F.isnotnull("par_name"))
            .join(id_mapping, join_condition, "left")
            .withColumn("par_id", F.coalesce("new_id", "par_id"))
            .select(*label.columns)
        )
        # Most labels have no parent name; they bypass the join to avoid skew on the null key.
        label = label.filter(F.isnull("par_name")).union(relinked)
    return label.withColumn("is_stub", F.lit(False)).unionByName(
        stubs, allowMissingColumns=True
    )


def clear_dangling_parents(label: DataFrame) -> DataFrame:
    """Null out the parent id and name where the parent is missing, and set ``was_cleared``."""
    known_ids = label.select(
        F.col("label_id").alias("par_id"), F.lit(True).alias("is_known")
    )
    children = lookup_join(
        label.filter(F.isnotnull("par_id")), known_ids.distinct(), ["par_id"], "left"
    )
    flagged = children.unionByName(
        label.filter(F.isnull("par_id")), allowMissingColumns=True
    )
    has_parent_ref = F.isnotnull("par_id") | F.isnotnull("par_name")
    return flagged.withColumns(
        {
            "was_cleared": has_parent_ref & F.isnull("is_known"),
            "par_id": F.when(F.col("is_known"), F.col("par_id")),
            "par_name": F.when(F.col("is_known"), F.col("par_name")),
        }
    ).select(*label.columns, "was_cleared")


def get_repaired_label_names(label: DataFrame) -> DataFrame:
    """Return the repaired table's ``label_name`` column without the cost of generating ids."""
    return label.select("label_name").union(
        find_missing_parents(label).select("par_name")
    )


def get_direct_children(label: DataFrame) -> DataFrame:
    """Return the distinct pairs of parent label and direct child label."""
    parents = flatten_fields(label, parent_id="label_id", parent_name="label_name")
    children = flatten_fields(
        label.filter(F.isnotnull("par_id")),
        parent_id="par_id",
        child_id="label_id",
        child_name="label_name",
    )
    return fanout_join(parents.distinct(), children.distinct(), ["parent_id"])


def find_link_conflicts(label: DataFrame, sublabel: DataFrame) -> DataFrame:
    """Find parent-child links declared by only one side, and flag whether the other side exists."""
    parent_links = flatten_fields(
        sublabel, parent_id="origin_label_id", child_id="sub_id"
    ).dropna()
    child_links = label.select("par_id", "label_id").dropna()
    stated_by_parent = F.col("stated_by") == "parent"
    one_sided = (
        classify_overlap(
            parent_links, child_links, ("parent", "child", "both"), "stated_by"
        )
        .filter(F.col("stated_by") != "both")
        .withColumn(
            "label_id",
            F.when(stated_by_parent, F.col("child_id")).otherwise(F.col("parent_id")),
        )
    )
    known_ids = label.select("label_id", F.lit(True).alias("is_known")).distinct()
    return lookup_join(one_sided, known_ids, ["label_id"], "left").select(
        "parent_id",
        "child_id",
        "stated_by",
        F.isnotnull("is_known").alias("other_exists"),
    )


def _build_parent_edges(labels: DataFrame) -> DataFrame:
    """Return ``(node, parent, name)`` from each id's latest document; unknown parents are null."""
    edges = flatten_fields(
        labels,
        node="id.val",
        doc_no="doc_no",
        claimed="parentlabel.zid",
        name="name.val",
    ).filter(F.isnotnull("node"))
    latest = latest_per_key(edges, ["node"], ["doc_no"])
    known_ids = edges.select(
        F.col("node").alias("probe"), F.lit(True).alias("is_known")
    ).distinct()
    # Labels without a parent use their own id as the join key to avoid skew on the null key.
    keyed_edges = latest.withColumn("probe", F.coalesce("claimed", "node"))
    return materialize(
        lookup_join(keyed_edges, known_ids, ["probe"], "left").select(
            "node", F.when(F.col("is_known"), F.col("claimed")).alias("parent"), "name"
        )
    )


def find_root_owners(labels: DataFrame) -> DataFrame:
    """Return each label's root owner and depth, or set ``reaches_cycle`` if its ancestry loops."""
    edges = _build_parent_edges(labels)
    roots = edges.filter(F.isnull("parent")).select(F.col("node").alias("root"), "name")
    return flatten_fields(
        find_roots(edges).join(roots, "root", "left"),
        label_id="node",
        root_id="root",
        root_name="name",
        depth="depth",
        reaches_cycle=F.isnull("root"),
    )


def summarize_label_descendants(labels: DataFrame) -> DataFrame:
    """Return each label's number of direct and indirect sublabels, and its subtree height."""
    return count_descendants(_build_parent_edges(labels)).withColumnRenamed(
        "node", "label_id"
    )
