"""Short queries for exploring a delivery, also useful as starting points for new reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.cells import (
    is_unreadable_integer,
    safe_integer,
    strict_integer,
)
from linernotes.functions.keys import surrogate_key
from linernotes.functions.temporal import year_span
from linernotes.operators.joins import any_key_join, cast_key_join, fanout_join, not_in
from linernotes.operators.nesting import flatten_fields, unnest, unnest_product
from linernotes.operators.ordering import add_row_numbers, top_k
from linernotes.operators.sets import tag_rows, union_all
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import PERSON_ARTIST_TYPE


def preview_artists(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows from the typed artist table."""
    return open_inputs(spark, data_dir).typed("artist").limit(n_rows)


def artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public name and real name from each artist document."""
    artists = open_inputs(spark, data_dir).documents("artist")
    return flatten_fields(
        artists, id="id.val", name="name.val", real_name="realname.val"
    )


def trusted_label_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, if any, of each label document that passes the quality filter."""
    labels = open_inputs(spark, data_dir).trusted("label")
    return flatten_fields(labels, doc_no="doc_no", data_quality="data_quality.val")


def keyed_label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key per label document, even for null or duplicate ids."""
    labels = open_inputs(spark, data_dir).documents("label")
    return flatten_fields(
        labels, uuid=surrogate_key("label", "doc_no"), label_id="id.val"
    )


def listed_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all aliases of trusted artists, regardless of band membership."""
    aliases = unnest(
        open_inputs(spark, data_dir).trusted("artist"), "aliases.name", "alias"
    )
    return flatten_fields(
        aliases, artist_id="id.val", alias_id="alias.zid", alias="alias.val"
    )


def band_member_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each band name with every URL of each of its members."""
    artists = open_inputs(spark, data_dir).trusted("artist")
    pairs = unnest_product(artists, band="groups.name", url="urls.url")
    return flatten_fields(
        pairs, band_name="band.val", member_id="id.val", url="url.val"
    )


def disbanded_acts(
    spark: SparkSession, data_dir: str, formed_after: int = 1990
) -> DataFrame:
    """Return non-person artists formed after the given year with an ended flag or end year."""
    is_ensemble = F.col("artist_type") != PERSON_ARTIST_TYPE
    has_ended = F.col("ended") | F.col("end_year").isNotNull()
    artist = open_inputs(spark, data_dir).typed("artist")
    disbanded = artist.filter(
        is_ensemble & (F.col("begin_year") > formed_after) & has_ended
    )
    return disbanded.select("artist_id", "artist_name", "begin_year", "end_year")


def flat_labels_as_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a source tag and a null parent id to flat labels to align them with nested labels."""
    labels = (
        open_inputs(spark, data_dir).typed("label").select("label_id", "label_name")
    )
    return tag_rows(labels, source="flat", par_id=F.lit(None).cast("long"))


def all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ids and names of all flat artists, labels and places."""
    inputs = open_inputs(spark, data_dir)
    return union_all(
        flatten_fields(
            inputs.typed(kind), entity=F.lit(kind), id=f"{kind}_id", name=f"{kind}_name"
        )
        for kind in ("artist", "label", "place")
    )


def releases_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join releases to their release groups and return both titles."""
    inputs = open_inputs(spark, data_dir)
    join_condition = F.col("rel_group") == F.col("rel_gr_id")
    joined = inputs.typed("release").join(inputs.typed("release_group"), join_condition)
    return joined.select("rel_id", "rel_name", "rel_gr_id", "rel_gr_name")


def artists_with_home_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all artists with their home area name, or null if it is unknown."""
    inputs = open_inputs(spark, data_dir)
    joined = inputs.typed("artist").join(inputs.typed("area"), "area_id", "left")
    return joined.select("artist_id", "artist_name", "area_name")


def areas_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join area types to their areas, keeping one row for each type that has none."""
    inputs = open_inputs(spark, data_dir)
    join_condition = F.col("area_type") == F.col("code")
    joined = inputs.typed("area").join(
        inputs.typed("area_type"), join_condition, "right"
    )
    return flatten_fields(
        joined, type_name="name", area_id="area_id", area_name="area_name"
    )


def staged_places_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw places whose area id matches an area before any cleaning."""
    inputs = open_inputs(spark, data_dir)
    places = flatten_fields(
        inputs.raw("place"), place_id="place_id", area_text="area_id"
    )
    areas = inputs.raw("area").select("area_id", "area_name")
    return cast_key_join(places, areas, "area_text", "area_id")


def artists_without_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with no credited recordings."""
    inputs = open_inputs(spark, data_dir)
    credited_ids = inputs.typed("recording").select("artist_id").distinct()
    unmatched_artists = inputs.typed("artist").join(
        credited_ids, "artist_id", "left_anti"
    )
    return unmatched_artists.select("artist_id", "artist_name")


def artists_with_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with at least one credited release."""
    inputs = open_inputs(spark, data_dir)
    credited_ids = inputs.typed("release").select("artist_id").distinct()
    matched_artists = inputs.typed("artist").join(
        credited_ids, "artist_id", "left_semi"
    )
    return matched_artists.select("artist_id", "artist_name")


def labels_not_in_sublabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested labels not listed as a sublabel, using SQL ``NOT IN`` null semantics."""
    inputs = open_inputs(spark, data_dir)
    sub_ids = flatten_fields(inputs.modeled("sublabel"), label_id="sub_id").dropna()
    return not_in(
        inputs.modeled("label").select("label_id", "label_name"), sub_ids, "label_id"
    )


def labels_named_after_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flat labels to artists whose name or sort name equals the label name."""
    inputs = open_inputs(spark, data_dir)
    labels = inputs.typed("label").select("label_id", "label_name")
    artists = inputs.typed("artist").select("artist_id", "artist_name", "sort_name")
    matches = any_key_join(labels, artists, "label_name", ["artist_name", "sort_name"])
    return matches.select("label_id", "label_name", "artist_id")


def labels_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct nested labels with the parent name from both the child and parent rows."""
    label = open_inputs(spark, data_dir).modeled("label")
    children = label.select("label_id", "par_id", "par_name").distinct()
    parents = flatten_fields(label, par_id="label_id", own_name="label_name").distinct()
    return fanout_join(children, parents, ["par_id"], "left")


def release_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return releases by known artists, with each artist's home area and begin area."""
    inputs = open_inputs(spark, data_dir)
    area = inputs.typed("area")
    home_areas = flatten_fields(area, area_id="area_id", home_area="area_name")
    begin_areas = flatten_fields(area, begin_area_id="area_id", start_area="area_name")
    with_home_area = inputs.typed("artist").join(home_areas, "area_id", "left")
    artists = with_home_area.join(begin_areas, "begin_area_id", "left")
    joined = inputs.typed("release").join(artists, "artist_id")
    return joined.select("rel_id", "rel_name", "artist_name", "home_area", "start_area")


def places_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per area, omitting areas with no places."""
    inputs = open_inputs(spark, data_dir)
    counts = (
        inputs.typed("place").groupBy("area_id").agg(F.count("*").alias("n_places"))
    )
    return inputs.typed("area").select("area_id", "area_name").join(counts, "area_id")


def longest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest recording, including ties."""
    recording = (
        open_inputs(spark, data_dir).typed("recording").drop("artist_id", "comment")
    )
    return recording.filter(F.col("length") == recording.agg(F.max("length")).scalar())


def count_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all recording rows and those with a non-null length."""
    recording = open_inputs(spark, data_dir).typed("recording")
    return recording.agg(
        F.count("*").alias("n_rows"), F.count("length").alias("n_timed")
    )


def count_recorded_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct artist ids in the recording table."""
    recording = open_inputs(spark, data_dir).typed("recording")
    return recording.agg(F.count_distinct("artist_id").alias("n_artists"))


def mean_recording_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean recording length in milliseconds, ignoring nulls."""
    return (
        open_inputs(spark, data_dir)
        .typed("recording")
        .agg(F.avg("length").alias("mean_length"))
    )


def greatest_label_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum trusted nested label id, above which new ids can safely be assigned."""
    return (
        open_inputs(spark, data_dir)
        .modeled("label")
        .agg(F.max("label_id").alias("max_id"))
    )


def distinct_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed releases with exact duplicates removed."""
    return open_inputs(spark, data_dir).typed("release").distinct()


def languages_and_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct language and script combinations of release titles."""
    return (
        open_inputs(spark, data_dir)
        .typed("release")
        .select("language", "script")
        .distinct()
    )


def releases_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases by status and quality."""
    release = open_inputs(spark, data_dir).typed("release")
    return release.groupBy("status", "quality").agg(F.count("*").alias("n_releases"))


def repeated_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes that appear in more than one release row."""
    release = open_inputs(spark, data_dir).typed("release")
    counts = release.groupBy("barcode").agg(F.count("barcode").alias("n_releases"))
    return counts.filter(F.col("n_releases") > 1)


def commonest_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by recording count."""
    recordings = (
        open_inputs(spark, data_dir).typed("recording").filter(F.isnotnull("rec_name"))
    )
    counts = recordings.groupBy("rec_name").agg(F.count("*").alias("n_recordings"))
    return top_k(counts, [F.desc("n_recordings")], k)


def artists_by_debut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all artists sorted by begin year descending, nulls last."""
    artist = open_inputs(spark, data_dir).typed("artist")
    debuts = artist.select("artist_id", "artist_name", "begin_year")
    return debuts.orderBy(F.desc("begin_year"), "artist_id")


def number_labels_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers to flat labels, ordered by name."""
    label = open_inputs(spark, data_dir).typed("label").select("label_id", "label_name")
    return add_row_numbers(label, ["label_name", "label_id"], "entry_no")


def artist_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span between each artist's begin year and end year."""
    span = year_span(F.col("begin_year"), F.col("end_year"))
    return (
        open_inputs(spark, data_dir)
        .typed("artist")
        .select("artist_id", span.alias("n_years"))
    )


def artist_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists by name length in characters."""
    length = F.length("artist_name").cast("long").alias("n_characters")
    artist = open_inputs(spark, data_dir).typed("artist")
    return artist.groupBy(length).agg(F.count("*").alias("n_artists"))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's code as both raw text and a parsed integer."""
    label = open_inputs(spark, data_dir).raw("label")
    code = safe_integer(F.col("label_code"))
    return flatten_fields(label, label_id="label_id", code_text="label_code", code=code)


def strict_recording_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recording lengths that pass strict parsing; null means missing, not unparseable."""
    length = F.col("length")
    valid = (
        open_inputs(spark, data_dir)
        .raw("recording")
        .filter(~is_unreadable_integer(length))
    )
    return valid.select("rec_id", strict_integer(length, "length").alias("length"))
