"""Publish persistent warehouse views. They reference tables by name, so they reflect reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog import views
from linernotes.operators.sets import union_with_source
from linernotes.session import shuffle_partitions
from linernotes.storage.warehouse import Layer, Warehouse


def publish(
    warehouse: Warehouse, view: views.View, **inputs: tuple[Layer, str]
) -> DataFrame:
    """Create or replace a view in the reporting layer; each input is a ``(layer, table)`` pair."""
    table_names = {
        alias: layer.register(table) for alias, (layer, table) in inputs.items()
    }
    return warehouse.reporting.publish_view(view.name, view.text(**table_names))


def publish_dashboards(warehouse: Warehouse) -> DataFrame:
    """Publish the three dashboards on the typed flat tables; return ``(view_name, caption, n)``."""
    dashboards = [
        (views.artist_genders(), ["artist", "gender"], "type", "counts"),
        (views.top_start_cities(), ["artist", "area"], "start_city", "num_artists"),
        (
            views.top_recording_artists(),
            ["artist", "recording"],
            "artist_name",
            "num_recs",
        ),
    ]
    published_views = {}
    for view, tables, dimension, metric in dashboards:
        inputs = {table: (warehouse.flat_modeled, table) for table in tables}
        published_views[view.name] = publish(warehouse, view, **inputs).select(
            dimension, metric
        )
    return union_with_source(published_views, "view_name").toDF(
        "view_name", "caption", "n"
    )


def _count_categories(
    df: DataFrame, column: str, categories: tuple[str, ...]
) -> DataFrame:
    counts = [F.count_if(F.col(column) == name).alias(name) for name in categories]
    return df.agg(*counts, F.count("*").alias("Total")).unpivot(
        [], None, "category", "n_rows"
    )


def publish_comparisons(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the three catalogue comparison views and return their DataFrames by view name."""
    flat = warehouse.flat_modeled
    nested = warehouse.nested_modeled
    comparisons = {
        views.classified_artists(): {
            "flat": (flat, "artist"),
            "nested": (nested, "artist"),
        },
        views.classified_labels(): {
            "flat": (flat, "label"),
            "nested": (nested, "label_final"),
        },
        views.shared_urls(shuffle_partitions(warehouse.spark)): {
            "url": (flat, "url"),
            "artist_url": (nested, "artist_url"),
            "label_url": (nested, "label_url"),
        },
    }
    return {
        view.name: publish(warehouse, view, **inputs)
        for view, inputs in comparisons.items()
    }


def publish_overlap(warehouse: Warehouse) -> DataFrame:
    """Run :func:`publish_comparisons` and return each view's row counts by category."""
    categories = {
        "v_classified_artists": ("domain", views.get_overlap_categories("Artists")),
        "v_classified_labels": ("domain", views.get_overlap_categories("Labels")),
        "v_shared_urls": ("url_type", views.URL_TYPES),
    }
    published_views = publish_comparisons(warehouse)
    counts = {
        name: _count_categories(df, *categories[name])
        for name, df in published_views.items()
    }
    return union_with_source(counts, "view_name")
