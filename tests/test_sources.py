"""Tests for the source file readers. All lines are synthetic; some are deliberately malformed."""

import gzip
import re
from xml.etree import ElementTree

import pytest
from pyspark.sql.types import ArrayType, LongType

from linernotes.errors import MalformedLineLimitError
from linernotes.plans import loading
from linernotes.schemas.flat import ENTITIES
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.session import temporary_settings
from linernotes.sources import budget
from linernotes.sources.dumps import parse_dump, read_dump, read_dump_inferred
from linernotes.sources.json_documents import parse_json, read_nested_json
from linernotes.sources.lines import (
    read_lines,
    read_lines_in_order,
    get_valid_records,
    unpack_files,
)
from linernotes.sources.staged import StagedData
from linernotes.sources.xml_documents import (
    parse_xml,
    read_nested_xml,
    read_xml_records,
)
from tests.helpers import to_multiset, get_executed_plan, create_lines_df, run_sql
from tests.made_up_data import as_json

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "512"}
URL_LINE = "1\tgid\thttps://a.example/\t0\t"


def test_dump_fields_are_read_without_quoting_or_escaping(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(
        '007\t"open\t\\N\t\tСиний\r\n2\ttoo short\n'.encode()
    )
    (tmp_path / "b.tsv.gz").write_bytes(
        gzip.compress(b"3\t\\\t t \t\t\nx\t\t\t\t\n4\t\t\t\t\t")
    )
    assert to_multiset(read_dump(spark, str(tmp_path), ENTITIES["url"])) == to_multiset(
        [(7, '"open', "\\N", None, "Синий"), (3, "\\", " t ", None, None)]
    )


def test_column_with_null_marker_is_inferred_as_string(spark, tmp_path):
    (tmp_path / "dump").write_text("1\t5\t\n2\t\\N\t\n3\t6\n4\t7\n")
    inferred = read_dump_inferred(spark, str(tmp_path))
    assert inferred.columns == ["int64_field_0", "string_field_1", "string_field_2"]
    assert to_multiset(inferred) == to_multiset([(1, "5", None), (2, "\\N", None)])


def test_inferred_event_dump_keeps_only_lines_with_expected_field_count(
    spark, awkward_dir
):
    _, lines = run_sql(
        awkward_dir, "SELECT raw_line FROM source_lines WHERE feed = 'event'"
    )
    expected = [[field or None for field in line.split("\t")] for (line,) in lines]
    inferred = loading.read_event_dump_inferred(spark, awkward_dir)
    assert to_multiset(inferred) == to_multiset(
        row for row in expected if len(row) == 16
    )


def test_line_ids_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(1, 701)]
    for name, part in {"a": lines[:3], "b": lines[3:650], "c": lines[650:]}.items():
        (tmp_path / name).write_text("\n".join(part))
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        numbered = read_lines_in_order(spark, str(tmp_path))
    assert to_multiset(numbered.select("line_id", "raw_line")) == to_multiset(
        enumerate(lines, 1)
    )


def test_unpack_files_round_trips_file_contents(spark, awkward_dir, tmp_path):
    def collect_file_contents(lines):
        rows = lines.collect()
        names = {row.file_name for row in rows}
        return to_multiset(
            sorted(row.raw_line for row in rows if row.file_name == name)
            for name in names
        )

    archived = StagedData(spark, awkward_dir).lines("work").repartition(3)
    folder = unpack_files(archived, str(tmp_path / "work"))
    assert collect_file_contents(
        read_lines(spark, folder, in_parts=True)
    ) == collect_file_contents(archived)


@pytest.mark.parametrize(
    ("stem", "in_parts", "n_loaded"),
    [("url", False, 15), ("part", False, 15), ("url", True, 0)],
)
def test_files_share_bad_record_budget_only_when_read_as_parts(
    spark, tmp_path, stem, in_parts, n_loaded
):
    for n, n_bad in enumerate([60, 60, 0]):
        (tmp_path / f"{stem}-{n}.tsv").write_text(f"{URL_LINE}\n" * 5 + "bad\n" * n_bad)
    parsed = parse_dump(read_lines(spark, str(tmp_path), in_parts), ENTITIES["url"])
    result = budget.enforce_bad_record_budget({"url": parsed}, max_bad=100)
    assert result.accepted["url"].count() == n_loaded


@pytest.mark.parametrize("max_named_files", [0, 10])
def test_bad_record_budget_rejects_only_files_above_limit(
    spark, monkeypatch, max_named_files
):
    monkeypatch.setattr(budget, "MAX_NAMED_FILES", max_named_files)
    at_limit = create_lines_df(spark, [URL_LINE, URL_LINE, "bad", "bad"], "at limit")
    over_limit = create_lines_df(spark, [URL_LINE, "bad", "bad", ""], "over")
    feeds = {
        "one": parse_dump(at_limit.union(over_limit), ENTITIES["url"]),
        "other": parse_dump(
            create_lines_df(spark, [URL_LINE], "over"), ENTITIES["url"]
        ),
    }
    result = budget.enforce_bad_record_budget(feeds, max_bad=2)
    assert to_multiset(result.files) == to_multiset(
        [
            ("one", "at limit", 4, 2, True),
            ("one", "over", 4, 3, False),
            ("other", "over", 1, 0, True),
        ]
    )
    assert to_multiset(result.accepted["one"].select("file_name")) == to_multiset(
        [("at limit",)] * 2
    )
    assert result.accepted["other"].count() == 1
    assert result.malformed.count() == 5
    with pytest.raises(MalformedLineLimitError, match="over has 3 malformed lines"):
        budget.enforce_bad_record_budget(feeds, max_bad=2, fail=True)


def test_parse_json_validates_syntax_and_schema_types(spark):
    valid = [
        " {} ",
        '{"id": {"Val": "7"}, "unknown": {"Val": [1]}, "Name": 3}',
        '{"id": null, "name": {"Val": null}, "groups": {"name": [null, {}, {"Zid": "-8"}]}}',
    ]
    malformed = [
        *(
            "",
            "null",
            "7",
            "[{}]",
            "{}{}",
            "{},{}",
            "{}]}",
            "{} x",
            '{"id":',
            "{'a': 1}",
        ),
        *(
            '{"a": NaN}',
            '{"id":{"Val":1}},null]} junk',
            '{},{"_seal":"0"}]}',
            '{}],"items":[{},{}',
        ),
        *(
            f'{{"id": {{"Val": {id_}}}}}'
            for id_ in ('"n/a"', '""', "1.0", "1e3", "true", "9" * 19)
        ),
        *(
            f'{{"name": {name}}}'
            for name in ('"A"', '""', "[]", '{"Val": 5}', '{"Val": {}}')
        ),
        *(
            f'{{"groups": {{"name": {bands}}}}}'
            for bands in ("{}", "[1]", '[{}, {"Zid": "x"}]')
        ),
    ]
    parsed = parse_json(
        create_lines_df(spark, valid + malformed), DOCUMENT_SCHEMAS["artist"]
    )
    assert {row.raw_line for row in parsed.collect() if row.well_formed} == set(valid)


@pytest.mark.parametrize("kind", DOCUMENT_SCHEMAS)
def test_documents_round_trip_through_json_files(spark, awkward_dir, tmp_path, kind):
    documents = StagedData(spark, awkward_dir).documents(kind).drop("doc_no").collect()
    (tmp_path / "all.json").write_text(
        "\n".join(as_json(row.asDict(True)) for row in documents)
    )
    loaded = read_nested_json(spark, str(tmp_path), DOCUMENT_SCHEMAS[kind])
    assert loaded.collect() == documents
    assert get_executed_plan(loaded).count("from_json(") == 1
    assert read_nested_json(spark, str(tmp_path)).count() == len(documents)


def expected_xml_summary(kind, line):
    """Return the expected summary of an XML line, using ElementTree as the reference parser."""
    malformed_summary = (False, *[None] * 8)
    try:
        root = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return malformed_summary
    ids = [root.findtext("id"), *(element.get("id") for element in root.iter())]
    if root.tag != kind or not all(
        re.fullmatch(r"-?\d+", text) for text in ids if text
    ):
        return malformed_summary
    parent_id = next((parent.get("id") for parent in root.findall("parentLabel")), None)
    texts = (root.findtext(tag) or None for tag in ("name", "profile", "data_quality"))
    sizes = (len(root.findall(f"{tag}/*")) for tag in ("groups", "aliases", "urls"))
    return (
        True,
        int(ids[0]) if ids[0] else None,
        *texts,
        parent_id and int(parent_id),
        *sizes,
    )


def test_xml_conversion_matches_reference_parser(spark, any_dir):
    sql = "SELECT line_id, feed, raw_line FROM source_lines WHERE feed LIKE '%xml'"
    _, lines = run_sql(any_dir, sql)
    expected = [
        (n, feed, *expected_xml_summary(feed.removesuffix("_xml"), line))
        for n, feed, line in lines
    ]
    assert to_multiset(loading.convert_nested_xml(spark, any_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("kind", DOCUMENT_SCHEMAS)
def test_xml_to_json_conversion_preserves_all_fields(
    spark, awkward_dir, tmp_path, kind
):
    loading.convert_nested_xml(spark, awkward_dir, str(tmp_path))
    parsed = parse_xml(
        StagedData(spark, awkward_dir).lines(f"{kind}_xml"),
        kind,
        DOCUMENT_SCHEMAS[kind],
    )
    loaded = read_nested_json(spark, str(tmp_path / kind), DOCUMENT_SCHEMAS[kind])
    assert sorted(map(str, loaded.collect())) == sorted(
        map(str, get_valid_records(parsed).collect())
    )
    quarantined = spark.read.json(str(tmp_path / f"{kind}_malformed")).select(
        "line_id", "raw_line"
    )
    assert to_multiset(quarantined) == to_multiset(
        parsed.filter("NOT well_formed").select("line_id", "raw_line")
    )


def test_read_label_xml_matches_valid_source_lines(spark, sample_dir):
    _, lines = run_sql(
        sample_dir, "SELECT raw_line FROM source_lines WHERE feed = 'label_xml'"
    )
    summaries = [expected_xml_summary("label", line) for (line,) in lines]
    labels = loading.read_label_xml(spark, sample_dir)
    assert to_multiset(
        labels.select("label_id", "label_name", "label_profile")
    ) == to_multiset(summary[1:4] for summary in summaries if summary[0])


def test_read_nested_xml_reads_across_splits_and_drops_only_malformed_records(
    spark, tmp_path
):
    def make_record(n):
        profile = "A & B" if n == 5 else "two\nlines"
        sublabels = f'<sublabels>\n<label id="{n + 1}">Next</label></sublabels>'
        return f"<label><id>{n}</id><profile>{profile}</profile>{sublabels}</label>"

    export = "\n".join(make_record(n) for n in range(40))
    (tmp_path / "labels.xml").write_text(
        f'<?xml version="1.0"?>\n<labels>{export}\n</labels>\n'
    )
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        labels = read_nested_xml(
            spark, str(tmp_path), "label", DOCUMENT_SCHEMAS["label"]
        )
        actual = to_multiset(
            labels.selectExpr("id.val", "profile.val", "sublabels.label[0].zid")
        )
    assert actual == to_multiset((n, "two\nlines", n + 1) for n in range(40) if n != 5)


def expected_xml_document(element, schema):
    """Recursively convert an XML element to a dict with every field in the schema."""
    fields = dict.fromkeys(schema.names)
    for child in reversed(element):
        if (name := child.tag.lower()) in fields:
            data_type = schema[name].dataType
            if isinstance(data_type, ArrayType):
                fields[name] = [
                    expected_xml_document(child, data_type.elementType),
                    *(fields[name] or []),
                ]
            else:
                fields[name] = expected_xml_document(child, data_type)
    for name, text in {
        "val": "".join(element.itertext()),
        "zid": element.get("id"),
    }.items():
        if name in fields and text:
            fields[name] = int(text) if schema[name].dataType == LongType() else text
    return fields


@pytest.mark.parametrize("kind", DOCUMENT_SCHEMAS)
def test_parse_xml_matches_reference_parser_on_every_field(spark, sample_dir, kind):
    lines = StagedData(spark, sample_dir).lines(f"{kind}_xml")
    parsed = (
        parse_xml(lines, kind, DOCUMENT_SCHEMAS[kind]).filter("well_formed").collect()
    )
    assert parsed
    for row in parsed:
        expected = expected_xml_document(
            ElementTree.fromstring(row.raw_line), DOCUMENT_SCHEMAS[kind]
        )
        assert row.record.asDict(True) == expected


def test_parse_xml_preserves_text_and_rejects_multiple_roots_dtds_and_invalid_ids(
    spark,
):
    bands = '<name id="1"> </name><name id="3">a<!-- c -->b</name><name><![CDATA[<&]]></name>'
    lines = [
        f"<artist><profile>a <b>x</b> c</profile><groups>{bands}</groups></artist>",
        "<artist><id>1</id></artist></envelope><artist></artist>",
        '<!DOCTYPE artist [<!ENTITY e "x">]><artist><name>&e;</name></artist>',
        *(
            f"<artist><id>{text}</id></artist>"
            for text in ("1_0", "\u0663", " ", 2**63)
        ),
    ]
    valid_df = get_valid_records(
        parse_xml(create_lines_df(spark, lines), "artist", DOCUMENT_SCHEMAS["artist"])
    )
    assert valid_df.select("profile.val", "groups.name").collect() == [
        ("a x c", [(" ", 1), ("ab", 3), ("<&", None)])
    ]


def make_label_xml(label_id, attributes=""):
    sublabels = (
        f'<label id="{label_id}">Next</label><label id="0"/><label></label>'
        * (label_id % 4) ** 3
    )
    return f"<label{attributes}><id>{label_id}</id><sublabels>{sublabels}</sublabels></label>"


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_read_xml_records_returns_all_records_for_any_file_layout(
    spark, tmp_path, split_bytes
):
    valid = [
        *(make_label_xml(n) for n in range(8)),
        make_label_xml(8, ' status="ok"'),
        "<label/>",
    ]
    malformed = [
        "<lab",
        "stray text",
        '<label><id>9</id><sublabels><label id="1">',
        "</label>",
    ]
    mixed = [part for pair in zip(valid, malformed) for part in pair]
    indented = "".join(f"\r\n  {record}" for record in valid)
    files = {
        "indented": (
            f'<?xml version="1.0"?>\n<labels n="1">{indented}<!-- x -->\n</labels>',
            valid,
        ),
        "one_line": ("\ufeff" + "".join(valid), valid),
        "damaged": ("\n".join(mixed), mixed),
        "blank": ("", []),
    }
    for name, (text, _) in files.items():
        (tmp_path / name).write_text(text)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        raw_records = read_xml_records(spark, str(tmp_path), "label")
    parsed = parse_xml(raw_records, "label", DOCUMENT_SCHEMAS["label"])
    actual = parsed.selectExpr(
        "substring_index(file_name, '/', -1)", "raw_line", "well_formed"
    )
    assert to_multiset(actual) == to_multiset(
        (name, part, part in valid)
        for name, (_, parts) in files.items()
        for part in parts
    )
