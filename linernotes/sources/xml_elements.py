"""Executor-side helpers that split XML text into records and parse them."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow as pa

# Maps each document field to the tag of its child element and that child's layout.
# A list denotes repeated children; ``int`` or ``str`` denotes the element's text or id.
Layout = dict[str, tuple[str, "Layout | list[Layout] | type"]]

SEGMENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "split": pa.int64(),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
        "raw_line": pa.string(),
    }
)
_ROWS_PER_BATCH = 1_000


def _parse_integer(text: str | None) -> int | None:
    if not text:
        return None
    match = re.fullmatch(r"\s*([+-]?)0*([0-9]{1,19})\s*", text, re.ASCII)
    if not match or not -(2**63) <= (value := int(match[1] + match[2])) < 2**63:
        raise ValueError(f"{text!r} is not an id.")
    return value


def _element_to_dict(element: ElementTree.Element, layout: Layout) -> dict:
    def parse_field(name: str, tag: str, field_layout: Layout | list[Layout] | type):
        if isinstance(field_layout, list):
            return [
                _element_to_dict(child, field_layout[0])
                for child in element.findall(tag)
            ] or None
        if isinstance(field_layout, dict):
            return (
                None
                if (child := element.find(tag)) is None
                else _element_to_dict(child, field_layout)
            )
        text = element.get("id") if name == "zid" else "".join(element.itertext())
        return _parse_integer(text) if field_layout is int else text or None

    return {name: parse_field(name, *field_spec) for name, field_spec in layout.items()}


def parse_record(text: str | None, row_tag: str, layout: Layout) -> dict | None:
    """Parse a single well-formed ``row_tag`` element into a dict; otherwise return ``None``."""
    # Reject DOCTYPE declarations: they can define entities, which records never need.
    if not text or re.match(
        r"(?s)(?>[\s\ufeff]|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE", text
    ):
        return None
    try:
        root = ElementTree.fromstring(text)
        return _element_to_dict(root, layout) if root.tag == row_tag else None
    except (ElementTree.ParseError, ValueError):
        return None


def split_records(text: str, row_tag: str) -> list[str]:
    """Split text into complete ``row_tag`` elements and any remaining fragments.

    Fragments containing only whitespace, declarations, comments or wrapper tags are dropped.
    """
    markup_pattern = (
        rf"(?s)<!--.*?-->|<!\[CDATA\[.*?]]>|<(/?){row_tag}(?:\s[^<>]*?)?(/?)>"
    )
    offsets, depth = [0], 0
    for tag in re.finditer(markup_pattern, text):
        if tag[1] == "" and depth == 0:
            offsets.append(tag.start())
        if tag[1] == "" or (tag[1] == "/" and depth > 0):
            depth += -1 if tag[1] else 0 if tag[2] else 1
            if depth == 0:
                offsets.append(tag.end())
    skip_pattern = rf"(?s)(?>[\s\ufeff]|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^<>]*>|</?{row_tag}s\b[^<>]*>)*+"
    parts = (text[start:stop] for start, stop in zip(offsets, [*offsets[1:], None]))
    return [
        part.strip(" \t\r\n") for part in parts if not re.fullmatch(skip_pattern, part)
    ]


def _iter_segments(
    fragments: Iterable[tuple[str, int, str]], row_tag: str
) -> Iterator[tuple]:
    # Only records have child elements; a reference with the same tag contains at most text.
    is_record_start = re.compile(r"(?:\s[^<>]*)?(?<!/)>\s*<(?![/!])").match
    for (file_name, split), rows in groupby(fragments, itemgetter(0, 1)):
        texts = map(itemgetter(2), rows)
        has_start, buffer = split == 0, [next(texts)] if split == 0 else []
        for text in texts:
            if is_record_start(text):
                records = (
                    split_records("".join(buffer), row_tag)
                    if has_start
                    else ["".join(buffer)]
                )
                yield from (
                    (file_name, split, has_start, True, record) for record in records
                )
                has_start, buffer = True, []
            buffer.append(f"<{row_tag}{text}")
        yield file_name, split, has_start, False, "".join(buffer)


def gather_records(
    batches: Iterable[pa.RecordBatch], row_tag: str
) -> Iterator[pa.RecordBatch]:
    """Reassemble records from the ``<row_tag``-delimited text fragments of each file split.

    A row with both ``opens`` and ``closes`` set is a complete record or a malformed fragment. The
    other rows are the first and last segments of a split, which continue in the adjacent splits.
    """
    fragments = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    segments = _iter_segments(fragments, row_tag)
    while rows := list(islice(segments, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), SEGMENT_SCHEMA)
