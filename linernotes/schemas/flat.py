"""Flat catalog schemas: ten entity tables, ten lookup tables and their foreign keys."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Ids and codes that have a fixed meaning in the catalog.
VARIOUS_ARTISTS = 1
UNKNOWN_ARTIST = 97546
NO_ARTIST = 105725
CITY_AREA_TYPE = 3
ALBUM_GROUP_TYPE = 1
PERSON_ARTIST_TYPE = 1
BAND_ARTIST_TYPE = 2


class ColumnSpec(NamedTuple):
    """A column's staged and modeled types. ``modeled`` is None if the model omits the column."""

    staged: DataType
    modeled: DataType | None


ID = ColumnSpec(LongType(), LongType())
TEXT = ColumnSpec(StringType(), StringType())
INTEGER = ColumnSpec(StringType(), LongType())
FLAG = ColumnSpec(StringType(), BooleanType())
UNMODELED_TEXT = ColumnSpec(StringType(), None)
UNMODELED_NUMBER = ColumnSpec(LongType(), None)
UNMODELED_TIME = ColumnSpec(TimestampNTZType(), None)


@dataclass(frozen=True)
class FlatTable:
    """A table's column definitions in dump order. The first column is the primary key."""

    columns: dict[str, ColumnSpec]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def dump_schema(self) -> StructType:
        """Schema of a parsed dump line: an integer id followed by raw string columns."""
        _, *non_key_columns = self.columns
        string_fields = (StructField(name, StringType()) for name in non_key_columns)
        return StructType([StructField(self.key, LongType()), *string_fields])

    @property
    def staged_schema(self) -> StructType:
        """Schema of the staged table. Columns that never hold a null marker are already typed."""
        return StructType(
            [StructField(name, spec.staged) for name, spec in self.columns.items()]
        )

    @property
    def modeled_schema(self) -> StructType:
        """Schema of the cleaned table, excluding the source's editorial metadata columns."""
        return StructType(
            [
                StructField(name, spec.modeled)
                for name, spec in self.columns.items()
                if spec.modeled
            ]
        )


def _table(**columns: ColumnSpec) -> FlatTable:
    return FlatTable(columns)


def _lookup_table(*modeled_columns: str) -> FlatTable:
    """Define a lookup table with the shared schema, modeling only the given optional columns."""

    def get_optional_spec(name: str) -> ColumnSpec:
        return TEXT if name in modeled_columns else UNMODELED_TEXT

    return _table(
        code=ID,
        name=TEXT,
        short_name=get_optional_spec("short_name"),
        script_code=get_optional_spec("script_code"),
        sort_order=UNMODELED_NUMBER,
        comment=get_optional_spec("comment"),
        gid=UNMODELED_TEXT,
    )


DATE_PARTS = [
    f"{prefix}_{part}"
    for prefix in ("begin", "end")
    for part in ("year", "month", "day")
]

_DATE_COLUMNS = dict.fromkeys(DATE_PARTS, INTEGER)
_EDIT_COLUMNS = {"edits_pend": UNMODELED_NUMBER, "last_up": UNMODELED_TIME}
_EDIT_COLUMNS_AS_TEXT = dict.fromkeys(_EDIT_COLUMNS, UNMODELED_TEXT)

ENTITIES = {
    "area": _table(
        area_id=ID,
        gid=UNMODELED_TEXT,
        area_name=TEXT,
        area_type=INTEGER,
        **_EDIT_COLUMNS,
        **_DATE_COLUMNS,
        ended=FLAG,
    ),
    "artist": _table(
        artist_id=ID,
        gid=UNMODELED_TEXT,
        artist_name=TEXT,
        sort_name=TEXT,
        **_DATE_COLUMNS,
        artist_type=INTEGER,
        area_id=INTEGER,
        gender=INTEGER,
        comment=TEXT,
        **_EDIT_COLUMNS,
        ended=FLAG,
        begin_area_id=INTEGER,
        end_area_id=INTEGER,
    ),
    "event": _table(
        event_id=ID,
        gid=UNMODELED_TEXT,
        event_name=TEXT,
        **_DATE_COLUMNS,
        start_time=TEXT,
        event_type=INTEGER,
        cancelled=FLAG,
        setlist=TEXT,
        comment=TEXT,
        **_EDIT_COLUMNS_AS_TEXT,
    ),
    "label": _table(
        label_id=ID,
        gid=UNMODELED_TEXT,
        label_name=TEXT,
        **_DATE_COLUMNS,
        label_code=INTEGER,
        label_type=INTEGER,
        label_area_id=INTEGER,
        comment=TEXT,
        **_EDIT_COLUMNS,
        ended=FLAG,
    ),
    "place": _table(
        place_id=ID,
        gid=UNMODELED_TEXT,
        place_name=TEXT,
        place_type=INTEGER,
        address=TEXT,
        area_id=INTEGER,
        coordinates=TEXT,
        comment=TEXT,
        **_EDIT_COLUMNS,
        **_DATE_COLUMNS,
        ended=FLAG,
    ),
    "recording": _table(
        rec_id=ID,
        gid=UNMODELED_TEXT,
        rec_name=TEXT,
        artist_id=ID,
        length=INTEGER,
        comment=TEXT,
        **_EDIT_COLUMNS,
    ),
    "release": _table(
        rel_id=ID,
        gid=UNMODELED_TEXT,
        rel_name=TEXT,
        artist_id=ID,
        rel_group=ID,
        status=INTEGER,
        packaging=INTEGER,
        language=INTEGER,
        script=INTEGER,
        barcode=TEXT,
        comment=TEXT,
        quality=INTEGER,
        **_EDIT_COLUMNS,
    ),
    "release_group": _table(
        rel_gr_id=ID,
        gid=UNMODELED_TEXT,
        rel_gr_name=TEXT,
        artist_id=ID,
        rel_gr_type=INTEGER,
        comment=TEXT,
        **_EDIT_COLUMNS,
    ),
    "url": _table(url_id=ID, gid=UNMODELED_TEXT, link=TEXT, **_EDIT_COLUMNS),
    "work": _table(
        work_id=ID,
        gid=UNMODELED_TEXT,
        work_name=TEXT,
        work_type=INTEGER,
        comment=TEXT,
        **_EDIT_COLUMNS_AS_TEXT,
    ),
}

DATED_ENTITIES = [
    name for name, table in ENTITIES.items() if "begin_year" in table.columns
]

LOOKUP_TABLES = {
    "area_type": _lookup_table("comment"),
    "artist_type": _lookup_table(),
    "event_type": _lookup_table("comment"),
    "gender": _lookup_table("comment"),
    "label_type": _lookup_table(),
    "language": _lookup_table("short_name"),
    "place_type": _lookup_table("comment"),
    "release_group_type": _lookup_table(),
    "release_status": _lookup_table("comment"),
    "script": _lookup_table("short_name", "script_code"),
}

FLAT_TABLES = ENTITIES | LOOKUP_TABLES

# The language lookup as a standalone entity, and the mapping from lookup to entity column names.
LANGUAGE = _table(language_id=ID, language_name=TEXT, lang_name_short=TEXT)
LANGUAGE_COLUMN_NAMES = {
    "code": "language_id",
    "name": "language_name",
    "short_name": "lang_name_short",
}


class Relationship(NamedTuple):
    """A foreign key from ``column`` in ``child`` to the id or code of ``parent``."""

    child: str
    column: str
    parent: str


RELATIONSHIPS = (
    Relationship("area", "area_type", "area_type"),
    Relationship("artist", "area_id", "area"),
    Relationship("artist", "artist_type", "artist_type"),
    Relationship("artist", "begin_area_id", "area"),
    Relationship("artist", "gender", "gender"),
    Relationship("event", "event_type", "event_type"),
    Relationship("label", "label_area_id", "area"),
    Relationship("label", "label_type", "label_type"),
    Relationship("place", "area_id", "area"),
    Relationship("place", "place_type", "place_type"),
    Relationship("recording", "artist_id", "artist"),
    Relationship("release", "artist_id", "artist"),
    Relationship("release", "language", "language"),
    Relationship("release", "rel_group", "release_group"),
    Relationship("release", "status", "release_status"),
    Relationship("release_group", "artist_id", "artist"),
    Relationship("release_group", "rel_gr_type", "release_group_type"),
)
