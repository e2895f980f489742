"""Aggregates by artist, area and year across multiple flat tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.temporal import MIN_FOUR_DIGIT_YEAR
from linernotes.operators.sets import union_with_source
from linernotes.schemas.flat import ALBUM_GROUP_TYPE

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4_000


def _count_by(
    df: DataFrame, column: str, key_alias: str, count_alias: str
) -> DataFrame:
    return df.groupBy(F.col(column).alias(key_alias)).agg(
        F.count("*").alias(count_alias)
    )


def summarize_artist_output(
    artist: DataFrame,
    recording: DataFrame,
    release: DataFrame,
    release_group: DataFrame,
) -> DataFrame:
    """Summarize recordings, releases and release groups for every artist.

    Each table is pre-aggregated to one row per artist, and the joins reuse that partitioning.
    """
    recording_stats = recording.groupBy("artist_id").agg(
        F.count("*").alias("num_recs"), F.avg("length").alias("mean_length")
    )
    group_counts = release_group.groupBy("artist_id").agg(
        F.count("*").alias("num_groups"),
        F.count_if(F.col("rel_gr_type") == ALBUM_GROUP_TYPE).alias("num_albums"),
    )
    return (
        artist.select("artist_id", "artist_name")
        .join(recording_stats, "artist_id", "left")
        .join(
            _count_by(release, "artist_id", "artist_id", "num_releases"),
            "artist_id",
            "left",
        )
        .join(group_counts, "artist_id", "left")
        .fillna(0, ["num_recs", "num_releases", "num_groups", "num_albums"])
    )


def build_area_profiles(
    area: DataFrame,
    artist: DataFrame,
    recording: DataFrame,
    label: DataFrame,
    place: DataFrame,
) -> DataFrame:
    """Count the artists, artist recordings, labels and places in every area."""
    artist_stats = (
        artist.join(
            _count_by(recording, "artist_id", "artist_id", "n"), "artist_id", "left"
        )
        .groupBy("area_id")
        .agg(F.count("*").alias("n_artists"), F.sum("n").alias("n_recordings"))
    )
    count_columns = ["n_artists", "n_started", "n_recordings", "n_labels", "n_places"]
    return (
        area.join(artist_stats, "area_id", "left")
        .join(
            _count_by(artist, "begin_area_id", "area_id", "n_started"),
            "area_id",
            "left",
        )
        .join(
            _count_by(label, "label_area_id", "area_id", "n_labels"), "area_id", "left"
        )
        .join(_count_by(place, "area_id", "area_id", "n_places"), "area_id", "left")
        .select("area_id", "area_name", "area_type", *count_columns)
        .fillna(0, count_columns)
    )


def count_activity_by_year(
    entities: Mapping[str, DataFrame], last_year: int
) -> DataFrame:
    """Count the active and newly started rows per entity and year.

    Each row emits +1 in its first year and -1 after its last; the running sum of these deltas is
    the active count. Each window partition has at most one row per year, regardless of table size.
    """
    begin = F.col("begin_year")
    end = F.col("end_year")
    spans = union_with_source(
        {name: df.select(begin, end) for name, df in entities.items()}, "entity"
    )
    deltas = F.array(
        F.struct(begin.alias("year"), F.lit(1).alias("change")),
        F.struct(
            (F.least(end, F.lit(last_year)) + 1).alias("year"),
            F.lit(-1).alias("change"),
        ),
    )
    entity_window = Window.partitionBy("entity").orderBy("year")
    periods = (
        spans.filter(
            begin.between(MIN_FOUR_DIGIT_YEAR, last_year)
            & (end.isNull() | (end >= begin))
        )
        .select("entity", F.inline(deltas))
        .groupBy("entity", "year")
        .agg(
            F.sum(F.sum("change")).over(entity_window).alias("n_active"),
            F.count_if(F.col("change") > 0).alias("n_new"),
            F.lead("year").over(entity_window).alias("next_change"),
        )
    )
    is_period_start = F.col("active_year") == F.col("year")
    return (
        periods.filter(F.col("n_active") > 0)
        .withColumn(
            "active_year", F.explode(F.sequence("year", F.col("next_change") - 1))
        )
        .withColumn("n_started", F.when(is_period_start, F.col("n_new")).otherwise(0))
        .select("entity", "active_year", "n_active", "n_started")
    )


def length_quantiles(recording: DataFrame, artist: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of recording length by artist area."""
    lengths = recording.select("artist_id", "length").dropna()
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lengths.join(artist.select("artist_id", "area_id").dropna(), "artist_id")
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_recordings"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )
