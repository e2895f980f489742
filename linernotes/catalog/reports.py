"""Reports on the typed flat catalogue. Large tables are aggregated before joining to name lookups."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.temporal import year_span
from linernotes.operators.joins import fanout_join
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.ordering import top_k
from linernotes.schemas.flat import (
    ALBUM_GROUP_TYPE,
    NO_ARTIST,
    UNKNOWN_ARTIST,
    VARIOUS_ARTISTS,
)
from linernotes.storage.scratch import materialize

# Number of low ids (one per bucket) that a top-k by id probes before falling back to all ids.
IDS_TRIED_FIRST = 2_000


def long_place_names(place: DataFrame, area: DataFrame, longer_than: int) -> DataFrame:
    """Return distinct place names longer than ``longer_than`` characters, ordered by area."""
    names = place.filter(F.length("place_name") > longer_than).select(
        "place_name", "area_id"
    )
    names_with_area = names.distinct().join(area, "area_id")
    return flatten_fields(
        names_with_area, places="place_name", areas="area_name", area_id="area_id"
    ).orderBy("area_id", "places")


def join_event_types(event: DataFrame, event_type: DataFrame) -> DataFrame:
    """Return the distinct pairs of event name and event type."""
    type_lookup = flatten_fields(event_type, event_type="code", type="name")
    return event.join(type_lookup, "event_type").select("event_name", "type").distinct()


def release_languages(
    release: DataFrame, language: DataFrame, more_than: int
) -> DataFrame:
    """Rank language names by release count; ``widely_used`` flags counts above ``more_than``."""
    counts_by_code = release.groupBy(F.col("language").alias("code")).count()
    return (
        counts_by_code.join(language, "code")
        .groupBy(F.col("name").alias("release_language"))
        .agg(F.sum("count").alias("num_rels"))
        .withColumn("widely_used", F.col("num_rels") > more_than)
        .orderBy(F.desc("num_rels"), "release_language")
    )


def find_longest_lived_labels(label: DataFrame) -> DataFrame:
    """Return the labels with the longest lifespan in years, including ties."""
    duration = year_span(F.col("begin_year"), F.col("end_year")).alias("duration")
    spans = label.select("label_id", "label_name", "begin_year", "end_year", duration)
    return spans.filter(F.col("duration") == spans.agg(F.max("duration")).scalar())


def artists_by_area_gender(
    artist: DataFrame,
    area: DataFrame,
    gender: DataFrame,
    area_name: str,
    gender_id: int,
) -> DataFrame:
    """Return artists of the given gender from any area named ``area_name``, ordered by id."""
    areas = area.filter(F.col("area_name") == area_name)
    genders = flatten_fields(gender, gender_id="code", gender_type="name")
    return (
        artist.filter(F.col("gender") == gender_id)
        .join(areas, "area_id", "left_semi")
        .join(genders, F.col("gender") == F.col("gender_id"))
        .select("artist_id", "artist_name", "gender_id", "gender_type")
        .orderBy("artist_id")
    )


def _floor_of_scaled_mean(column: str, factor: float) -> Column:
    """Compute ``floor(factor * mean)`` exactly; flooring does not affect ``integer > threshold``.
    Decimals are used because a floating-point sum would depend on task completion order.
    """
    total = F.sum(F.col(column).cast("decimal(21,0)")) * Decimal(str(factor))
    n = F.count(column)
    return F.try_divide(total - F.pmod(total, F.nullif(n, F.lit(0))), n)


def long_recordings(
    recording: DataFrame, artist: DataFrame, area_id: int, factor: float
) -> DataFrame:
    """Return an area's recordings longer than ``factor`` times the global mean, by artist name."""
    threshold = recording.agg(_floor_of_scaled_mean("length", factor)).scalar()
    return (
        recording.filter(F.col("length") > threshold)
        .join(artist.filter(F.col("area_id") == area_id), "artist_id")
        .select("artist_name", "length")
        .orderBy("artist_name", "length")
    )


def top_album_artists(release_group: DataFrame, artist: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` artists by album count, excluding the three placeholder artists."""
    album_counts = (
        release_group.filter(F.col("rel_gr_type") == ALBUM_GROUP_TYPE)
        .filter(~F.col("artist_id").isin(VARIOUS_ARTISTS, UNKNOWN_ARTIST, NO_ARTIST))
        .groupBy("artist_id")
        .agg(F.count("*").alias("num_albums"))
    )
    artists_with_counts = artist.select("artist_id", "artist_name").join(
        album_counts, "artist_id"
    )
    return top_k(artists_with_counts, [F.desc("num_albums"), "artist_id"], k)


def join_labels_to_places(label: DataFrame, place: DataFrame) -> DataFrame:
    """Left join labels that have a comment to the places in the same area."""
    labels = flatten_fields(
        label,
        l_area="label_area_id",
        label_name="label_name",
        l_comment="comment",
        id="label_id",
    ).filter(F.isnotnull("l_comment"))
    places = flatten_fields(
        place,
        l_area="area_id",
        p_area="area_id",
        place_name="place_name",
        place_id="place_id",
    )
    return fanout_join(labels, places, ["l_area"], "left").select(
        "p_area", "place_name", "l_area", "label_name", "l_comment"
    )


def _find_orphan_releases(release: DataFrame, release_group: DataFrame) -> DataFrame:
    keyed_releases = release.withColumnRenamed("rel_group", "rel_gr_id")
    orphans = keyed_releases.join(release_group, "rel_gr_id", "left_anti")
    return orphans.select("rel_id", "rel_gr_id", "rel_name", "artist_id")


def orphan_releases(release: DataFrame, release_group: DataFrame) -> DataFrame:
    """Return the releases whose release group does not exist."""
    return _find_orphan_releases(release, release_group).drop("artist_id")


def find_orphan_release_candidates(
    release: DataFrame, release_group: DataFrame, artist: DataFrame
) -> DataFrame:
    """Pair each orphan release with every release group by the same artist."""
    orphans_with_artist = _find_orphan_releases(release, release_group).join(
        artist.select("artist_id", "artist_name"), "artist_id"
    )
    # A materialized row id distinguishes exact duplicates so they spread across the join's tiles.
    orphans = materialize(
        orphans_with_artist.withColumn("copy_no", F.monotonically_increasing_id())
    )
    groups = flatten_fields(
        release_group,
        artist_id="artist_id",
        gr_id="rel_gr_id",
        rel_group_name="rel_gr_name",
    )
    return fanout_join(orphans, groups, ["artist_id"]).select(
        "rel_id",
        "rel_gr_id",
        "rel_name",
        "gr_id",
        "rel_group_name",
        "artist_id",
        "artist_name",
    )


def artists_by_lifespan(
    artist: DataFrame, area: DataFrame, area_id: int, k: int
) -> DataFrame:
    """Return an area's top ``k`` artists by lifespan in years, with nulls last."""
    target_area = area.filter(F.col("area_id") == area_id).select(
        "area_id", "area_name"
    )
    area_artists = flatten_fields(
        artist.join(target_area, "area_id"),
        id="artist_id",
        name="artist_name",
        begin_date="begin_year",
        end_date="end_year",
        place="area_name",
    )
    return top_k(
        area_artists,
        [year_span(F.col("begin_date"), F.col("end_date")).desc(), "id"],
        k,
    )


def _top_k_id_upper_bound(recording: DataFrame, artist: DataFrame, k: int) -> Column:
    """Return an upper bound on the ``k`` lowest recording ids of the given artists.

    Probes the minimum id in each of a fixed number of buckets. If at least ``k`` of those belong to
    the artists, the k-th smallest is the bound. Otherwise the maximum long is used, pruning nothing.
    """
    bucket_min_ids = recording.groupBy(F.pmod("rec_id", IDS_TRIED_FIRST)).agg(
        F.min("rec_id").alias("rec_id"),
        F.min_by("artist_id", "rec_id").alias("artist_id"),
    )
    kth_id = F.get(F.sort_array(F.collect_list("rec_id")), k - 1)
    matched = artist.join(F.broadcast(bucket_min_ids), "artist_id")
    return matched.agg(F.coalesce(kth_id, F.lit(2**63 - 1))).scalar()


def recent_artist_recordings(
    artist: DataFrame, recording: DataFrame, after: int, k: int
) -> DataFrame:
    """Return the first ``k`` recordings by id among artists who began after the given year.

    Ids that cannot be in the top ``k`` are pruned before the join to avoid shuffling the largest table.
    """
    recent_artists = artist.filter(F.col("begin_year") > after)
    candidates = recording.filter(
        F.col("rec_id") <= _top_k_id_upper_bound(recording, recent_artists, k)
    )
    artist_recordings = flatten_fields(
        candidates.join(recent_artists, "artist_id"),
        art_id="artist_id",
        name="artist_name",
        begin_date="begin_year",
        recording="rec_name",
        id="rec_id",
    )
    return top_k(artist_recordings, ["id", "art_id", "recording"], k)


def places_in_area(
    place: DataFrame, area: DataFrame, area_id: int, k: int
) -> DataFrame:
    """Return the first ``k`` places with this exact area id, by address descending, nulls last."""
    area_places = flatten_fields(
        place.join(area.filter(F.col("area_id") == area_id), "area_id"),
        a_id="area_id",
        area="area_name",
        p_id="place_id",
        place="place_name",
        address="address",
    )
    return top_k(area_places, [F.desc("address"), "p_id"], k)
