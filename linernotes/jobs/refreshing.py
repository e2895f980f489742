"""Apply an incremental delivery to the nested catalogue and refresh the comparison views."""

from pyspark.sql import DataFrame

from linernotes.jobs.nested_catalog import apply_delivery
from linernotes.jobs.publishing import publish_comparisons
from linernotes.operators.sets import changed_rows, tag_rows, union_by_name
from linernotes.sources.deliveries import Delivery, read_delivery
from linernotes.sources.lines import Paths
from linernotes.storage.scratch import materialize
from linernotes.storage.warehouse import Warehouse

_COLUMN_ALIASES = {
    **dict.fromkeys(["artist_name", "label_name", "url"], "value"),
    **dict.fromkeys(["domain", "url_type"], "category"),
}
_CHANGE_COLUMNS = ["view_name", "change", "value", "category", "flat_id", "nested_id"]


def _read_published_views(warehouse: Warehouse) -> DataFrame:
    """Publish the three comparison views and union their rows under a common schema."""
    return union_by_name(
        tag_rows(df.withColumnsRenamed(_COLUMN_ALIASES), view_name=name)
        for name, df in publish_comparisons(warehouse).items()
    )


def refresh_catalog(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Apply a delivery to a warehouse with both catalogues, and diff the comparison views.

    Writes and returns ``comparison_changes``: each view row that was ``added`` or ``removed``. A
    name that changes category produces one of each. Only URL rows have ids.
    """
    before_df = materialize(_read_published_views(warehouse))
    apply_delivery(warehouse, delivery)
    changes_df = changed_rows(before_df, _read_published_views(warehouse)).select(
        _CHANGE_COLUMNS
    )
    return warehouse.reporting.replace("comparison_changes", changes_df)


def refresh_from_files(
    warehouse: Warehouse, artist_files: Paths = (), label_files: Paths = ()
) -> DataFrame:
    """Run :func:`refresh_catalog` on JSON and XML files; later paths and lines take precedence."""
    files = {"artist": artist_files, "label": label_files}
    delivery_files = {kind: paths for kind, paths in files.items() if paths}
    return refresh_catalog(warehouse, read_delivery(warehouse.spark, delivery_files))
