"""Flatten nested documents into relational tables.

The artist tables are modeled on band membership: their rows repeat for each band an artist belongs
to, so artists without a band are excluded from all of them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import has_elements
from linernotes.functions.keys import surrogate_key
from linernotes.operators.nesting import (
    drop_rows_with_value,
    flatten_fields,
    unnest,
    unnest_product,
)
from linernotes.schemas.nested import INCORRECT_QUALITY


def trusted(documents: DataFrame) -> DataFrame:
    """Filter out documents that editors rated as incorrect; unrated documents are kept."""
    return drop_rows_with_value(documents, "data_quality.val", INCORRECT_QUALITY)


def get_band_members(artists: DataFrame) -> DataFrame:
    """Filter to the artist documents that list at least one band."""
    return artists.filter(has_elements("groups.name.zid"))


def label_table(labels: DataFrame) -> DataFrame:
    """Return one row per label document, with its parent id and name as given in the source."""
    return flatten_fields(
        labels,
        label_id="id.val",
        label_contact="contactinfo.val",
        par_name="parentlabel.val",
        par_id="parentlabel.zid",
        label_name="name.val",
        label_profile="profile.val",
    )


def sublabel_table(labels: DataFrame) -> DataFrame:
    """Return one row per sublabel listed by a label."""
    sublabels = unnest(labels, "sublabels.label", "sublabel")
    return flatten_fields(sublabels, origin_label_id="id.val", sub_id="sublabel.zid")


def label_url_table(labels: DataFrame) -> DataFrame:
    """Return one row per label URL, with a surrogate key."""
    return flatten_fields(
        unnest(labels, "urls.url", "url"),
        uuid=surrogate_key("label_url", "doc_no", "url_no"),
        label_id="id.val",
        url="url.val",
    )


def artist_table(artists: DataFrame) -> DataFrame:
    """Return one row per band membership, with a surrogate key and the member's real name."""
    return flatten_fields(
        unnest(artists, "groups.name", "band"),
        uuid=surrogate_key("artist", "doc_no", "band_no"),
        id="id.val",
        band_id="band.zid",
        name="realname.val",
        profile="profile.val",
    )


def extract_band_mentions(artists: DataFrame) -> DataFrame:
    """Return each band's name and id, once for every member who lists it."""
    return flatten_fields(
        unnest(artists, "groups.name", "band"), name="band.val", id="band.zid"
    )


def band_table(artists: DataFrame) -> DataFrame:
    """Return the distinct pairs of band name and id."""
    return extract_band_mentions(artists).distinct()


def get_canonical_bands(artists: DataFrame) -> DataFrame:
    """Return one row per band id with its most frequent name; ties take the first in sort order."""
    name_counts = (
        extract_band_mentions(artists)
        .filter(F.isnotnull("id"))
        .groupBy("id", "name")
        .count()
    )
    sort_key = F.when(F.isnotnull("name"), F.struct(-F.col("count"), "name"))
    return name_counts.groupBy("id").agg(
        F.min(sort_key)["name"].alias("name"),
        F.count("name").alias("n_spellings"),
        F.sum("count").alias("n_mentions"),
    )


def artist_url_table(artists: DataFrame) -> DataFrame:
    """Return one row per artist, band and URL, with a surrogate key."""
    return flatten_fields(
        unnest_product(artists, band="groups.name", url="urls.url"),
        uuid=surrogate_key("artist_url", "doc_no", "band_no", "url_no"),
        group_id="band.zid",
        artist_id="id.val",
        url="url.val",
    )


def alias_table(artists: DataFrame) -> DataFrame:
    """Return one row per artist, band and alias, with a surrogate key and the public name."""
    return flatten_fields(
        unnest_product(artists, band="groups.name", alias="aliases.name"),
        uuid=surrogate_key("aliases", "doc_no", "band_no", "alias_no"),
        artist_id="id.val",
        band_id="band.zid",
        name="name.val",
        alias_id="alias.zid",
        alias="alias.val",
    )


def variation_table(artists: DataFrame) -> DataFrame:
    """Return one row per artist, band and name variation, with a surrogate key."""
    return flatten_fields(
        unnest_product(artists, band="groups.name", variation="namevariations.name"),
        uuid=surrogate_key("variations", "doc_no", "band_no", "variation_no"),
        artist_id="id.val",
        band_id="band.zid",
        variation="variation.val",
    )


class ModeledTable(NamedTuple):
    """A table definition: source document kind, build function and intended primary key."""

    kind: str
    build: Callable[[DataFrame], DataFrame]
    key: str


MODELED_TABLES = {
    "artist": ModeledTable("artist", artist_table, "uuid"),
    "band": ModeledTable("artist", band_table, "id"),
    "artist_url": ModeledTable("artist", artist_url_table, "uuid"),
    "aliases": ModeledTable("artist", alias_table, "uuid"),
    "variations": ModeledTable("artist", variation_table, "uuid"),
    "label": ModeledTable("label", label_table, "label_id"),
    "sublabel": ModeledTable("label", sublabel_table, "sub_id"),
    "label_url": ModeledTable("label", label_url_table, "uuid"),
}
