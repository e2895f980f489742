"""Report plans for the flat catalog. Default arguments match the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.catalog import reports, summaries, views
from linernotes.jobs.publishing import publish_dashboards
from linernotes.plans.inputs import open_inputs
from linernotes.storage.warehouse import Warehouse


def _load_typed_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    return {name: inputs.typed(name) for name in names}


def artist_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists per gender, sorted by ascending count (view ``v_artist_genders``).

    Includes a row for artists with no gender.
    """
    return views.artist_genders().over(
        **_load_typed_tables(spark, data_dir, "artist", "gender")
    )


def top_start_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` cities where the most artists began (view ``v_ten_artist_cities``).

    Results are grouped by city name, so cities with the same name share a row.
    """
    return views.top_start_cities(k).over(
        **_load_typed_tables(spark, data_dir, "artist", "area")
    )


def top_recording_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists by recording count (view ``v_most_recording_artists``).

    Excludes the "unknown artist" and "no artist" placeholders, which would otherwise rank highest.
    """
    return views.top_recording_artists(k).over(
        **_load_typed_tables(spark, data_dir, "artist", "recording")
    )


def publish_dashboard_views(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the typed tables for the three dashboards, publish the views and return their rows.

    The views reference tables by name, so they reflect current data after each reload.
    """
    warehouse = Warehouse(spark, out)
    tables = _load_typed_tables(
        spark, data_dir, "recording", "artist", "area", "gender"
    )
    warehouse.flat_modeled.replace_all(tables)
    return publish_dashboards(warehouse)


def long_place_names(
    spark: SparkSession, data_dir: str, longer_than: int = 15
) -> DataFrame:
    """Return places whose name length exceeds ``longer_than``, by area."""
    tables = _load_typed_tables(spark, data_dir, "place", "area")
    return reports.long_place_names(**tables, longer_than=longer_than)


def events_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event name with its event types."""
    return reports.join_event_types(
        **_load_typed_tables(spark, data_dir, "event", "event_type")
    )


def release_languages(
    spark: SparkSession, data_dir: str, more_than: int = 10_000
) -> DataFrame:
    """Count releases per language and flag languages above the ``more_than`` threshold."""
    tables = _load_typed_tables(spark, data_dir, "release", "language")
    return reports.release_languages(**tables, more_than=more_than)


def longest_lived_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed label with the longest active period, including ties."""
    return reports.find_longest_lived_labels(
        **_load_typed_tables(spark, data_dir, "label")
    )


def artists_by_area_gender(
    spark: SparkSession, data_dir: str, area_name: str = "Canada", gender_id: int = 2
) -> DataFrame:
    """Return artists of the given gender from all areas named ``area_name``."""
    tables = _load_typed_tables(spark, data_dir, "artist", "area", "gender")
    return reports.artists_by_area_gender(
        **tables, area_name=area_name, gender_id=gender_id
    )


def long_recordings(
    spark: SparkSession, data_dir: str, area_id: int = 38, factor: float = 2
) -> DataFrame:
    """Return recordings by an area's artists that exceed the global mean length by ``factor``."""
    tables = _load_typed_tables(spark, data_dir, "recording", "artist")
    return reports.long_recordings(**tables, area_id=area_id, factor=factor)


def top_album_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists by album count, excluding placeholder artists."""
    return reports.top_album_artists(
        **_load_typed_tables(spark, data_dir, "release_group", "artist"), k=k
    )


def labels_with_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join labels that have a comment to the studios and venues in their area.

    Area is the only available join key. The join is many-to-many, so a large country yields many
    rows; a label with no matching place yields one.
    """
    return reports.join_labels_to_places(
        **_load_typed_tables(spark, data_dir, "label", "place")
    )


def orphan_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return releases that reference a missing release group."""
    return reports.orphan_releases(
        **_load_typed_tables(spark, data_dir, "release", "release_group")
    )


def orphan_release_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphan release with all release groups by the same artist.

    Intended for manual relinking; ``recover_release_groups`` picks the most likely candidate.
    """
    tables = _load_typed_tables(spark, data_dir, "release", "release_group", "artist")
    return reports.find_orphan_release_candidates(**tables)


def artists_by_lifespan(
    spark: SparkSession, data_dir: str, area_id: int = 13, k: int = 12
) -> DataFrame:
    """Return an area's top ``k`` artists by the span from begin year to end year."""
    tables = _load_typed_tables(spark, data_dir, "artist", "area")
    return reports.artists_by_lifespan(**tables, area_id=area_id, k=k)


def recent_artist_recordings(
    spark: SparkSession, data_dir: str, after: int = 2000, k: int = 12
) -> DataFrame:
    """Return the first ``k`` recordings, by id, of artists who began after the given year."""
    tables = _load_typed_tables(spark, data_dir, "artist", "recording")
    return reports.recent_artist_recordings(**tables, after=after, k=k)


def places_in_area(
    spark: SparkSession, data_dir: str, area_id: int = 222, k: int = 12
) -> DataFrame:
    """Return the first ``k`` places in an area, sorted by address descending."""
    return reports.places_in_area(
        **_load_typed_tables(spark, data_dir, "place", "area"), area_id=area_id, k=k
    )


def artist_output_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recordings, releases and albums per artist.

    Helps explain differences between the rankings by recording count and by album count.
    """
    tables = _load_typed_tables(
        spark, data_dir, "artist", "recording", "release", "release_group"
    )
    return summaries.summarize_artist_output(**tables)


def area_music_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize artists, recordings, labels and places per area."""
    tables = _load_typed_tables(
        spark, data_dir, "area", "artist", "recording", "label", "place"
    )
    return summaries.build_area_profiles(**tables)


def active_entities_by_year(
    spark: SparkSession, data_dir: str, last_year: int = 2020
) -> DataFrame:
    """Count active artists, labels and places per year through ``last_year``, the dump year.

    Entities with no end year are treated as still active.
    """
    tables = _load_typed_tables(spark, data_dir, "artist", "label", "place")
    return summaries.count_activity_by_year(tables, last_year)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate recording length quantiles per area, a baseline robust to outliers."""
    return summaries.length_quantiles(
        **_load_typed_tables(spark, data_dir, "recording", "artist")
    )
