"""Record linkage for the flat tables that have no foreign keys: events, works and URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions import urls
from linernotes.functions.text import title_key
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import union_with_source
from linernotes.storage.scratch import materialize

# Matches a set list entry for an artist (@) or a work (*). The delimiter is a literal backslash-n.
_MENTION_PATTERN = r"(?:\A|\\n)([@*] \[[0-9a-f-]{36})\|"


def extract_setlist_mentions(
    event: DataFrame, artist: DataFrame, work: DataFrame
) -> DataFrame:
    """Extract the artists and works in each event's set list; ``target_id`` is null if unmatched.

    ``artist`` and ``work`` must be staged tables, since the typed ones have no ``gid``.
    """
    mention = F.col("mention")
    mentions = (
        event.withColumn(
            "mention",
            F.explode(F.regexp_extract_all("setlist", F.lit(_MENTION_PATTERN))),
        )
        .select(
            "event_id",
            F.when(mention.startswith("@"), "artist")
            .otherwise("work")
            .alias("target_type"),
            F.substring_index(mention, "[", -1).alias("gid"),
        )
        .distinct()
    )
    targets = union_with_source(
        {
            "artist": artist.select("gid", F.col("artist_id").alias("target_id")),
            "work": work.select("gid", "work_id").distinct(),
        },
        "target_type",
    )
    return mentions.join(targets, ["gid", "target_type"], "left").select(
        "event_id", "target_type", "gid", "target_id"
    )


def count_recordings_per_work(work: DataFrame, recording: DataFrame) -> DataFrame:
    """Count the recordings and artists matching each work's title, ignoring annotations and case.

    Recordings are filtered to known work titles and aggregated per title before the join to works,
    which avoids a many-to-many join on common titles.
    """

    def key_by_title(df: DataFrame, title_column: str, *columns: str) -> DataFrame:
        # Spark would evaluate a nullable key twice, because it adds a null filter before the join.
        return df.select(
            *columns,
            F.coalesce(title_key(F.col(title_column)), F.lit("")).alias("title_key"),
        )

    works = key_by_title(work, "work_name", "work_id").filter(F.col("title_key") != "")
    works = materialize(works.distinct())
    recordings = key_by_title(recording, "rec_name", "rec_id", "artist_id")
    title_stats = (
        lookup_join(recordings, works.select("title_key").distinct(), ["title_key"])
        .groupBy("title_key")
        .agg(
            F.count_distinct("rec_id").alias("n_recordings"),
            F.count_distinct("artist_id").alias("n_artists"),
            F.min("rec_id").alias("first_rec_id"),
        )
    )
    return lookup_join(works, title_stats, ["title_key"]).select(
        "work_id", "title_key", "n_recordings", "n_artists", "first_rec_id"
    )


def _extract_url_slugs(url: DataFrame) -> DataFrame:
    """Extract a ``slug`` from each URL part that may be a name; a lower ``rank`` takes priority."""
    link, page = F.col("link"), F.col("page")
    parts = [
        ("path", page),
        ("path", F.nullif(urls.strip_serial_number(page), page)),
        ("host", urls.site_name(link)),
    ]
    return (
        url.withColumn("page", F.try_element_at(urls.path_segments(link), F.lit(-1)))
        .withColumn("section", F.regexp_extract(F.lower(link), "/(artist|label)s?/", 1))
        .select(
            "*",
            F.posexplode(F.array(*(text for _, text in parts))).alias("rank", "text"),
        )
        # Treat purely numeric parts as site-specific ids, even if an artist has that name.
        .filter(F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "evidence", F.lit([evidence for evidence, _ in parts])[F.col("rank")]
        )
        .withColumn("slug", urls.slug(F.col("text")))
    )


def match_url_owners_by_slug(
    url: DataFrame, artist: DataFrame, label: DataFrame
) -> DataFrame:
    """Match each distinct URL to artist and label names by its last path segment or host.

    ``evidence`` says which part matched and ``n_candidates`` how many entities have that name; an
    ``/artist/`` or ``/label/`` in the path excludes the other entity type. The owner is set only if
    there is exactly one candidate. Names are aggregated first to avoid fan-out on common names.
    """
    owner_columns = ["owner_type", "owner_id", "owner_name"]
    entities = {
        "artist": artist.select("artist_id", "artist_name"),
        "label": label.select("label_id", "label_name"),
    }
    candidates = (
        union_with_source(entities, "owner_type")
        .toDF(*owner_columns)
        .withColumn("slug", urls.slug(F.col("owner_name")))
        .withColumn("section", F.explode(F.array("owner_type", F.lit(""))))
        .groupBy("slug", "section")
        .agg(
            F.count("*").alias("n_candidates"),
            *(
                F.when(F.count("*") == 1, F.max(column)).alias(column)
                for column in owner_columns
            ),
        )
    )
    matches = lookup_join(_extract_url_slugs(url), candidates, ["slug", "section"])
    match_columns = ["evidence", "n_candidates", *owner_columns]
    return (
        matches.select(
            "url_id", "link", F.struct("rank", *match_columns).alias("match")
        )
        .unionByName(url.select("url_id", "link"), allowMissingColumns=True)
        .groupBy("url_id", "link")
        .agg(*(F.min("match")[column].alias(column) for column in match_columns))
        .fillna(0, ["n_candidates"])
    )
