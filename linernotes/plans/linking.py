"""Record linkage plans for datasets that share no join key."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.catalog import identities, linking
from linernotes.plans.inputs import open_inputs


def link_event_setlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event to the artists and works mentioned in its setlist.

    Events have no foreign key to either, but their setlists embed UUIDs. An unmatched UUID is kept
    as a row with a null ``target_id``.
    """
    inputs = open_inputs(spark, data_dir)
    return linking.extract_setlist_mentions(
        inputs.typed("event"), inputs.raw("artist"), inputs.raw("work")
    )


def link_works_to_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recordings that match each work by title, and their performers.

    Works and recordings share no join key, so titles are compared ignoring case and trailing notes
    such as ``(live)``. The counts show how ambiguous each match is.
    """
    inputs = open_inputs(spark, data_dir)
    return linking.count_recordings_per_work(
        inputs.typed("work"), inputs.typed("recording")
    )


def link_urls_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flat URL to a flat artist or label by the name in its slug.

    Finds owners for URLs that the nested catalogue does not list. Ambiguous matches get a
    candidate count but no owner.
    """
    inputs = open_inputs(spark, data_dir)
    return linking.match_url_owners_by_slug(
        inputs.typed("url"), inputs.typed("artist"), inputs.typed("label")
    )


def alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nested artist ids that are aliases of the same artist.

    Clusters are the connected components of the undirected alias graph. Each is identified by its
    smallest artist id.
    """
    return identities.cluster_aliases(open_inputs(spark, data_dir).trusted("artist"))


def label_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels from both catalogues into candidate entities by name and URL.

    Labels that share either are linked transitively. Clusters are merge candidates; a very large
    one suggests a generic name or URL.
    """
    inputs = open_inputs(spark, data_dir)
    return identities.cluster_labels(inputs.typed("label"), inputs.trusted("label"))
