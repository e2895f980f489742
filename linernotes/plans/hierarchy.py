"""Plans that analyze and repair the ownership hierarchy of nested labels."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.catalog import hierarchy
from linernotes.jobs import label_repair
from linernotes.plans.inputs import open_inputs
from linernotes.storage.warehouse import Warehouse


def find_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced parents that have no document, and count the labels referencing each."""
    return hierarchy.find_missing_parents(open_inputs(spark, data_dir).modeled("label"))


def generate_missing_parent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic, sequential ids for missing parents, starting above all ids in use.

    The parent ids on the child rows cannot be reused: some are null, and some map to two different
    names.
    """
    return hierarchy.generate_parent_ids(open_inputs(spark, data_dir).modeled("label"))


def append_parent_stubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stub label for each missing parent, leaving child references unchanged."""
    label = open_inputs(spark, data_dir).modeled("label")
    return hierarchy.backfill_parents(
        label, hierarchy.generate_parent_ids(label), relink=False
    )


def repair_label_parents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill missing parents and relink their children, then write and audit the label table.

    Children can reference a parent whose document was lost. Each such parent becomes a stub with a
    new id, flagged ``is_stub``, and ``label_parent_ids`` records its original id and name.
    """
    inputs = open_inputs(spark, data_dir)
    modeled = Warehouse(spark, out).nested_modeled
    repaired = label_repair.repair_labels(modeled, inputs.modeled("label"))
    label_repair.audit_repair(modeled, repaired, inputs.modeled("label_url"))
    return repaired


def clear_dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear label references to parents that have no document.

    An alternative to backfilling that makes ``par_id`` a valid foreign key without adding stubs.
    """
    return hierarchy.clear_dangling_parents(
        open_inputs(spark, data_dir).modeled("label")
    )


def label_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's direct sublabels, using only child-to-parent references."""
    return hierarchy.get_direct_children(open_inputs(spark, data_dir).modeled("label"))


def sublabel_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between parents' sublabel lists and children's parent references.

    The built catalogue keeps only the children's references, so these are the links that dropping
    the lists would lose or contradict.
    """
    inputs = open_inputs(spark, data_dir)
    return hierarchy.find_link_conflicts(
        inputs.modeled("label"), inputs.modeled("sublabel")
    )


def label_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's root owner and depth, flagging ownership cycles.

    Useful for rolling metrics up to the owning company. The latest document for each id determines
    its parent, and there is no depth limit.
    """
    return hierarchy.find_root_owners(open_inputs(spark, data_dir).trusted("label"))


def label_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's direct and indirect sublabels.

    Also returns the number of levels below each label. Labels in an ownership cycle count as
    descendants of each other, but never of themselves.
    """
    return hierarchy.summarize_label_descendants(
        open_inputs(spark, data_dir).trusted("label")
    )
