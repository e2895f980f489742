"""Synthetic staged tables for tests, including deliberately corrupted values.

Ids and strings are sampled from small pools so that duplicates, ties, name collisions, cycles
and dangling references all occur within a few dozen rows.
"""

import json
import random
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from linernotes.schemas import flat, nested
from linernotes.sources.staged import ARCHIVED_DUMPS, TABLE_SCHEMAS

IDS = [
    -4,
    0,
    1,
    2,
    3,
    5,
    7,
    10,
    13,
    15,
    38,
    55,
    77,
    222,
    97546,
    105725,
    2**32 + 4,
    2**40,
]
GIDS = [f"{n:08x}-0000-4000-8000-00000000000a" for n in range(8)]
NAMES = [
    *(
        None,
        "",
        " ",
        "\\N",
        "a\\Nb",
        "t",
        "f",
        "nan",
        "nulls",
        "Canada",
        "canada",
        "Canada",
    ),
    *(
        '"Quoted',
        "Blue Hour",
        "blue  hour",
        "Blue Hour (live)",
        " Blue Hour (a) (b) ",
        "(live)",
    ),
    *(
        "Blue Hour (a (b))",
        "Blue Hour Recordings",
        "Blue Hour Recording",
        "Sixteen letters!",
    ),
    *("Café Noir", "Café Noir", "Синий час", "青い時間", "🎸" * 15, "A & B <C>", "￮"),
]
URLS = [
    None,
    "",
    "\\N",
    *(f"https://{site}.example/" for site in ("a", "A", "b", "blue-hour")),
]
INVALID_INTEGERS = [
    None,
    "",
    " ",
    "\\N",
    "\\N",
    "1.5",
    "1e3",
    "n/a",
    "+",
    "٣",
    "9223372036854775808",
]
BOUNDARY_INTEGERS = ["9223372036854775807", "-9223372036854775808"]
TEXT_POOLS = {
    "gid": GIDS,
    "link": URLS,
    "comment": [None, "", " ", "\\N", "remark"],
    "barcode": [None, "", "\\N", "007", "7"],
    "coordinates": [
        *(
            None,
            "\\N",
            "(1.5,-2)",
            "( 90 , -180 )",
            "(90.1,0)",
            "(0,181)",
            "(1.,2)",
            "(1;2)",
        ),
        *(" (1,2)", "(1,2)\n", "(+1,2)"),
    ],
    "start_time": [
        None,
        "\\N",
        "20:30",
        "23:59:59",
        "00:00:01",
        "24:00:00",
        "9:30",
        " 20:30",
    ],
    "setlist": [
        *(None, "\\N", "encore", f"@ [{GIDS[1].upper()}|A]", f"with @ [{GIDS[1]}|A]"),
        f"@ [{GIDS[0]}|A]\\n* [{GIDS[1]}|B]\\n* [{GIDS[1]}|B]\\nencore",
        f"\\\\n* [{'f' * 36}|\\n@ [{GIDS[2]}|",
    ],
}
INTEGER_POOLS = {
    "year": [
        "0",
        "19",
        "20",
        "21",
        "99",
        "100",
        "1000",
        "1582",
        "1999",
        "2000",
        "2004",
        "2021",
    ],
    "month": ["0", "1", "2", "02", "10", "12", "13"],
    "day": ["0", "1", "10", "28", "29", "30", "31", "32"],
    "id": ["13", "38", "222", "013", " 38 ", "1", "2", "999"],
    "length": ["0", "-5", "1000", "1000", "2000", "5000000000"],
}
CODES = ["0", "1", "1", "2", "2", "3", "3", " +3 ", "002", "-1", "99"]
FLAGS = [None, "", "\\N", "t", "f", "True", "False", "T", "true", " t"]
TIMESTAMPS = [None, datetime(2012, 1, 1), datetime(2019, 3, 31, 2, 30, 0, 5)]
DATA_QUALITY_VALUES = [
    None,
    "Checked",
    "Checked",
    nested.INCORRECT_QUALITY,
    nested.INCORRECT_QUALITY.lower(),
]


def _generate_cell(rng: random.Random, column: str, spec: flat.ColumnSpec):
    if spec == flat.INTEGER:
        common_values = INTEGER_POOLS.get(column.rpartition("_")[2], CODES)
        return rng.choice(
            rng.choices(
                [common_values, INVALID_INTEGERS, BOUNDARY_INTEGERS], [20, 5, 1]
            )[0]
        )
    pools = {
        flat.ID: IDS,
        flat.FLAG: FLAGS,
        flat.UNMODELED_TIME: TIMESTAMPS,
        flat.UNMODELED_NUMBER: [0],
    }
    return rng.choice(pools.get(spec) or TEXT_POOLS.get(column, NAMES))


def _generate_flat_rows(
    rng: random.Random, table: flat.FlatTable, ids: list[int]
) -> list[dict]:
    columns = table.columns.items()
    return [
        {name: _generate_cell(rng, name, spec) for name, spec in columns}
        | {table.key: row_id}
        for row_id in ids
    ]


def _generate_nested_value(rng: random.Random, data_type: DataType, texts: list):
    if rng.random() < 0.08:
        return None
    match data_type:
        case StructType():
            return {
                field.name: _generate_nested_value(rng, field.dataType, texts)
                for field in data_type
            }
        case ArrayType():
            n_elements = rng.randrange(3)
            return [
                _generate_nested_value(rng, data_type.elementType, texts)
                for _ in range(n_elements)
            ]
        case LongType():
            return rng.choice(IDS) + rng.choice([0, 0, 1000])
    return rng.choice(texts)


def _generate_documents(rng: random.Random, kind: str, n_documents: int) -> list[dict]:
    pools = {
        "urls": URLS,
        "data_quality": DATA_QUALITY_VALUES,
        "profile": [*NAMES, "two\r\nlines\ttabbed"],
    }
    schema = nested.DOCUMENT_SCHEMAS[kind]
    documents = [
        {
            f.name: _generate_nested_value(rng, f.dataType, pools.get(f.name, NAMES))
            for f in schema
        }
        for _ in range(n_documents)
    ]
    return documents + documents[:3]


def _generate_dump_lines(rng: random.Random, feed: str) -> list[str]:
    rows = _generate_flat_rows(rng, flat.ENTITIES[feed], rng.choices(IDS, k=40))
    valid_lines = [
        "\t".join("" if cell is None else str(cell) for cell in row.values())
        for row in rows
    ]
    malformed_lines = [
        "",
        valid_lines[0] + "\t",
        valid_lines[1].rpartition("\t")[0],
        "#" + valid_lines[2],
        "9" * 19 + valid_lines[3],
    ]
    return [*valid_lines, valid_lines[0], " " + valid_lines[1], *malformed_lines]


def format_dump_line(table: str, row: dict) -> str:
    return (
        "\t".join(str(row.get(name, "\\N")) for name in flat.FLAT_TABLES[table].columns)
        + "\n"
    )


def as_json(document: dict) -> str:
    def restore_source_names(value):
        if isinstance(value, dict):
            return {
                nested.source_field_name(key): restore_source_names(item)
                for key, item in value.items()
            }
        return (
            [restore_source_names(item) for item in value]
            if isinstance(value, list)
            else value
        )

    return json.dumps(restore_source_names(document))


def as_xml(tag: str, value) -> str:
    if isinstance(value, list):
        return "".join(as_xml(tag, item or {}) for item in value)
    if value is None:
        return ""
    attribute = "" if value.get("zid") is None else f' id="{value["zid"]}"'
    children = (
        as_xml(nested.source_field_name(key), item)
        for key, item in value.items()
        if key not in ("val", "zid")
    )
    newline_entities = {"\r": "&#13;", "\n": "&#10;"}
    text = (
        "" if value.get("val") is None else escape(str(value["val"]), newline_entities)
    )
    return f"<{tag}{attribute}>{text}{''.join(children)}</{tag}>"


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    feeds = {feed: _generate_dump_lines(rng, feed) for feed in ARCHIVED_DUMPS}
    for kind in nested.DOCUMENT_SCHEMAS:
        json_lines = [
            as_json(document) for document in _generate_documents(rng, kind, 25)
        ]
        feeds[f"{kind}_json"] = [
            *json_lines,
            *(
                "{}",
                '{"id": {"Val": "15"}, "images": [1]}',
                "",
                "null",
                "[]",
                json_lines[0][:-1],
            ),
            *(json_lines[1] + " x", '{"id": {"Val": "n/a"}}', '{"name": {"Val": 5}}'),
            '{"urls": {"url": {"Val": "https://a.example/"}}}',
        ]
        xml_lines = [
            as_xml(kind, document) for document in _generate_documents(rng, kind, 15)
        ]
        feeds[f"{kind}_xml"] = [
            *xml_lines,
            *(
                "",
                f"<{kind}/>",
                xml_lines[0][:-3],
                xml_lines[1] * 2,
                "<other><id>1</id></other>",
            ),
            *(f"<{kind}><name>A & B</name></{kind}>", f"<{kind}><id>one</id></{kind}>"),
        ]
    lines = [(feed, line) for feed in feeds for line in feeds[feed]]
    rng.shuffle(lines)
    file_names = ["first", "second file", "_third/é=%"]
    return [
        {
            "line_id": 3 * n,
            "feed": feed,
            "file_name": rng.choice(file_names),
            "raw_line": line,
        }
        for n, (feed, line) in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every staged table, keyed by table name."""
    rng = random.Random(seed)
    tables = {"source_lines": _generate_archive_rows(rng)}
    for name in ("area", "artist", "label", "place", "release_group"):
        ids = rng.sample(IDS, len(IDS) - 2) + list(range(300, 320))
        tables[f"flat_{name}"] = _generate_flat_rows(rng, flat.ENTITIES[name], ids)
    for name in ("recording", "release", "url"):
        rows = _generate_flat_rows(rng, flat.ENTITIES[name], rng.choices(IDS, k=80))
        tables[f"flat_{name}"] = rows + rows[:10]
    tables["flat_lookup"] = [
        row | {"list_name": list_name, "name": rng.choice(["One", "Two", "\\N", ""])}
        for list_name in (*flat.LOOKUP_TABLES, "packaging")
        for row in _generate_flat_rows(rng, flat.LOOKUP_TABLES["script"], [1, 2, 3, 4])
    ]
    for kind in nested.DOCUMENT_SCHEMAS:
        documents = _generate_documents(rng, kind, 45)
        doc_numbers = rng.sample(range(1000), len(documents))
        tables[f"nested_{kind}"] = [
            doc | {"doc_no": n} for n, doc in zip(doc_numbers, documents)
        ]
    return tables


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all staged tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
