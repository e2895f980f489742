"""View definitions for dashboard reports.

A persistent view needs SQL text, so these are written in Spark SQL with a placeholder per input.
The same definition runs on DataFrames and is published over warehouse tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from linernotes.operators.joins import MAX_TILED_KEYS, TILE_ROWS
from linernotes.schemas.flat import CITY_AREA_TYPE, NO_ARTIST, UNKNOWN_ARTIST


@dataclass(frozen=True)
class View:
    """A named SQL template with a ``{placeholder}`` for each input."""

    name: str
    sql: str

    def over(self, **inputs: DataFrame) -> DataFrame:
        """Apply the query to the DataFrames, register the result as a temp view and return it."""
        spark = next(iter(inputs.values())).sparkSession
        df = spark.sql(self.sql, **inputs)
        df.createOrReplaceTempView(self.name)
        return df

    def text(self, **table_names: str) -> str:
        """Render the SQL with the given table names."""
        return self.sql.format(**table_names)


def artist_genders() -> View:
    """Count artists per known gender code, always including a row for null gender."""
    return View(
        "v_artist_genders",
        """
        WITH per_code AS (
            SELECT gender, sum(n) AS counts
            FROM (SELECT gender, 1 AS n FROM {artist} UNION ALL SELECT NULL, 0)
            GROUP BY gender)
        SELECT counts, if(gender IS NULL, 'nulls', name) AS type
        FROM per_code LEFT JOIN {gender} ON code = gender
        WHERE gender IS NULL OR code IS NOT NULL
        ORDER BY counts, type
        """,
    )


def top_start_cities(k: int = 10) -> View:
    """Select the ``k`` cities where the most artists began, grouping cities by name."""
    return View(
        "v_ten_artist_cities",
        f"""
        SELECT area_name AS start_city, sum(n_artists) AS num_artists
        FROM (SELECT begin_area_id, count(*) AS n_artists FROM {{artist}} GROUP BY begin_area_id)
        JOIN {{area}} ON area_id = begin_area_id
        WHERE area_type = {CITY_AREA_TYPE}
        GROUP BY area_name
        ORDER BY num_artists DESC, start_city
        LIMIT {k:d}
        """,
    )


def top_recording_artists(k: int = 10) -> View:
    """Select the top ``k`` artists by recording count, excluding unknown/no-artist placeholders."""
    return View(
        "v_most_recording_artists",
        f"""
        SELECT artist_id, artist_name, num_recs
        FROM (SELECT artist_id, count(*) AS num_recs FROM {{recording}} GROUP BY artist_id)
        JOIN {{artist}} USING (artist_id)
        WHERE artist_id NOT IN ({UNKNOWN_ARTIST}, {NO_ARTIST})
        ORDER BY num_recs DESC, artist_id
        LIMIT {k:d}
        """,
    )


def get_overlap_categories(entity: str) -> tuple[str, str, str]:
    """Return the category labels for flat-only, nested-only and shared names."""
    return f"Flat {entity} Only", f"Nested {entity} Only", f"Shared {entity}"


def _build_name_overlap_view(
    name: str, entity: str, flat_column: str, nested_column: str
) -> View:
    """Classify names in one aggregation. Nulls are grouped by source, so they are never shared."""
    flat_only, nested_only, shared = get_overlap_categories(entity)
    return View(
        name,
        f"""
        SELECT {flat_column},
               CASE WHEN bool_and(is_flat) THEN '{flat_only}'
                    WHEN bool_or(is_flat) THEN '{shared}'
                    ELSE '{nested_only}' END AS domain
        FROM (SELECT {flat_column}, true AS is_flat FROM {{flat}}
              UNION ALL
              SELECT {nested_column}, false FROM {{nested}})
        GROUP BY {flat_column}, {flat_column} IS NULL AND is_flat
        """,
    )


def classified_artists() -> View:
    """Classify artist names by source catalogue; the nested side uses band members' real names."""
    return _build_name_overlap_view(
        "v_classified_artists", "Artists", "artist_name", "name"
    )


def classified_labels() -> View:
    """Classify label names by source catalogue."""
    return _build_name_overlap_view(
        "v_classified_labels", "Labels", "label_name", "label_name"
    )


URL_TYPES = ("Artist", "Label")

_URL_CTES = """
    flat AS (SELECT DISTINCT link AS url, url_id AS flat_id FROM {url} WHERE link IS NOT NULL),
    nested AS (
        SELECT url, artist_id AS nested_id, 'Artist' AS url_type FROM {artist_url}
        WHERE url IS NOT NULL
        UNION
        SELECT url, label_id, 'Label' FROM {label_url} WHERE url IS NOT NULL),
    sizes AS (
        SELECT url, count_if(is_flat) AS n_flat, count_if(NOT is_flat) AS n_nested
        FROM (SELECT url, true AS is_flat FROM flat UNION ALL SELECT url, false FROM nested)
        GROUP BY url)
"""


def shared_urls(num_partitions: int) -> View:
    """Join flat URLs to the nested artists and labels that list them, deduplicating first.

    This is :func:`~linernotes.operators.joins.fanout_join` in SQL: skewed URLs are salted on both
    sides into a grid of tiles, which are spread over ``num_partitions`` partitions.
    """
    return View(
        "v_shared_urls",
        f"""
        WITH {_URL_CTES},
        grids AS (
            SELECT xxhash64(url) AS digest,
                   least(ceil(n_flat / {TILE_ROWS}), {num_partitions:d}) AS n_rows,
                   least(ceil(n_nested / {TILE_ROWS}), {num_partitions:d}) AS n_columns
            FROM sizes
            WHERE least(n_flat, n_nested) > 0 AND greatest(n_flat, n_nested) > {TILE_ROWS}
            ORDER BY double(n_flat) * n_nested DESC, digest
            LIMIT {MAX_TILED_KEYS}),
        flat_tiles AS (
            SELECT /*+ BROADCAST(grids) */ flat.*,
                   pmod(xxhash64(flat_id), coalesce(n_rows, 1)) AS tile_row,
                   explode(sequence(0L, coalesce(n_columns, 1) - 1)) AS tile_column
            FROM flat LEFT JOIN grids ON digest = xxhash64(url)),
        nested_tiles AS (
            SELECT /*+ BROADCAST(grids) */ nested.*,
                   explode(sequence(0L, coalesce(n_rows, 1) - 1)) AS tile_row,
                   pmod(xxhash64(nested_id), coalesce(n_columns, 1)) AS tile_column
            FROM nested LEFT JOIN grids ON digest = xxhash64(url))
        SELECT url, flat_id, nested_id, url_type
        FROM (SELECT /*+ REPARTITION({num_partitions:d}, url, tile_row, tile_column) */ * FROM flat_tiles)
        JOIN (SELECT /*+ REPARTITION({num_partitions:d}, url, tile_row, tile_column) */ * FROM nested_tiles)
        USING (url, tile_row, tile_column)
        """,
    )


def shared_url_count() -> View:
    """Compute the row count of :func:`shared_urls` from per-URL counts, without the join."""
    count_sql = "SELECT coalesce(sum(n_flat * n_nested), 0) AS n_links FROM sizes"
    return View("v_shared_url_count", f"WITH {_URL_CTES} {count_sql}")
