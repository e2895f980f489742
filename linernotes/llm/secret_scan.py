"""Find credentials, and tell copied examples from those that look live, with built-in functions.

Patterns only propose candidates. What decides is how a value is spread over the whole corpus: one
that turns up under many owners comes from a manual or a template, while a random-looking one that
stays with one or two owners is probably theirs. The text is scanned once, and only hashes and
lengths of candidates are stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.documents import (
    document_key,
    get_unused_column_name,
    sanitized_text,
)
from linernotes.llm.staging import settle
from linernotes.operators.joins import lookup_join


@dataclass(frozen=True)
class Detector:
    """A kind of candidate. Its value is ``group`` of the pattern and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # The published prefixes of tokens of code hosts, chat, payment and cloud services.
    Detector("vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"),
    Detector("bearer", r"Bearer +([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]*+:([^\s/@]{8,}+)(?=@)", group=1),
    Detector(
        "private_key",
        r" PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)(?=-----END)",
        group=1,
    ),
)

# Words and fillers that mark a value as a stand-in.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|0{8}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6


def _looks_random(value: Column, kind: str) -> Column:
    varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    plausible = varied & ~value.rlike(_PLACEHOLDER_PATTERN)
    # With nothing around it to say otherwise, a run of decimal digits is just a number.
    return plausible & value.rlike("[a-f]") if kind == "hex" else plausible


def _extract_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Each match, with how far it ends after the one before. Summing those stays linear."""
    pattern = F.lit(detector.pattern)
    values = F.regexp_extract_all(text, pattern, detector.group)
    stretches = F.zip_with(
        F.split(text, pattern), F.regexp_extract_all(text, pattern, 0), _match_lengths
    )

    def describe(value: Column, stretch: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            *(
                stretch[name].alias(name)
                for name in ("step", "byte_step", "match_length")
            ),
            F.length(value).alias("length"),
            F.octet_length(value).alias("byte_length"),
            F.when(F.length(value) >= detector.min_length, F.sha2(value, 256)).alias(
                "value_hash"
            ),
            _looks_random(value, detector.kind).alias("looks_random"),
        )

    return F.when(text.rlike(detector.pattern), F.zip_with(values, stretches, describe))


def _match_lengths(gap: Column, match: Column) -> Column:
    return F.struct(
        (F.length(gap) + F.length(match)).alias("step"),
        (F.octet_length(gap) + F.octet_length(match)).alias("byte_step"),
        F.length(match).alias("match_length"),
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """One row per match that is long enough. Shorter ones only move the later ones along."""
    so_far = Window.partitionBy("row", "rank").orderBy("pos")
    return (
        scanned.select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .withColumn("end", F.sum("step").over(so_far))
        .withColumn("byte_end", F.sum("byte_step").over(so_far))
        .filter(F.isnotnull("value_hash"))
    )


def _count_repos_and_owners(scanned: DataFrame) -> DataFrame:
    """Distinct repositories and owners per value, reduced in steps so that no value is hot."""
    return (
        scanned.select(
            "owner", "repository", F.explode("matches.value_hash").alias("value_hash")
        )
        .filter(F.isnotnull("value_hash"))
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def find_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    example_owners: int = 3,
    example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """``(doc_id, document_key, findings)`` for every row, findings by start and then by detector.

    A finding has its ``kind``, its ``start`` and exclusive ``end`` in code points and in bytes, the
    SHA-256 ``value_hash``, the value's ``n_repositories`` and ``n_owners``, and a ``verdict``:

    - ``example``: in at least ``example_repositories`` repositories of ``example_owners`` owners;
    - ``live``: not that widely copied, and random-looking;
    - ``inert``: a placeholder, a plain number or too uniform to be a credential.

    ``start`` and ``end`` enclose the value. The whole match, with any name that the value is
    assigned to, runs from the code point ``match_start`` to the same end.

    ``owner`` defaults to what precedes the first ``/`` of the repository. All null repositories
    count as one, and so do null owners, so neither they nor repeated rows can turn a credential
    into an example. Each repeated row gets its own result, and so does a null id. A null or empty
    text has no findings, a long one is scanned whole, and other columns are ignored. An empty
    table gives no rows.
    """
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    texts = docs.select(document_key(), repository, owner, sanitized_text())
    per_detector = (
        _extract_matches(F.col("text"), one, rank) for rank, one in enumerate(detectors)
    )
    scanned = settle(
        texts.toDF("document_key", "repository", "owner", "text")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("matches", F.flatten(F.array_compact(F.array(*per_detector))))
        .drop("text")
    )
    many_owners = F.col("n_owners") >= example_owners
    widespread = many_owners & (F.col("n_repositories") >= example_repositories)
    verdict = (
        F.when(widespread, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("inert")
    )
    finding = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "rank",
        F.lit([detector.kind for detector in detectors])[F.col("rank")].alias("kind"),
        "end",
        (F.col("byte_end") - F.col("byte_length")).alias("byte_start"),
        "byte_end",
        "value_hash",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    found = (
        lookup_join(
            _extract_candidates(scanned),
            _count_repos_and_owners(scanned),
            ["value_hash"],
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    return scanned.join(found, "row", "left").select(
        "document_key.doc_id",
        "document_key",
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _unredacted_ranges(found: DataFrame) -> DataFrame:
    """For each text with live findings, the byte ranges before them and where its tail starts."""
    earlier = (
        Window.partitionBy("document_key")
        .orderBy("byte_start", "byte_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.isnull("covered") | (F.col("byte_start") > F.col("covered"))
    stretch = F.struct(F.coalesce("covered", F.lit(0)).alias("from"), "byte_start")
    return (
        found.select("document_key", F.inline("findings"))
        .filter(F.col("verdict") == "live")
        .select("document_key", "byte_start", "byte_end")
        .distinct()
        .withColumn("covered", F.max("byte_end").over(earlier))
        .groupBy("document_key")
        .agg(
            F.struct(
                F.sort_array(F.collect_list(F.when(opens, stretch))).alias("stretches"),
                F.max("byte_end").alias("tail"),
            )
        )
    )


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]", **options) -> DataFrame:
    """``docs`` with each live finding of :func:`find_secrets` replaced by ``marker``.

    Findings that overlap or touch become one marker. All rows stay, and only ``text`` changes;
    a text without live findings, a null one included, stays exactly as it is.
    """
    key = get_unused_column_name(docs, "key")
    keep = get_unused_column_name(docs, "keep")
    harmless = settle(_unredacted_ranges(find_secrets(docs, **options)).toDF(key, keep))

    def rebuilt(data: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
            return part.cast("string")

        parts = F.transform(
            f"{keep}.stretches", lambda s: between(s["from"], s["byte_start"])
        )
        return F.concat_ws(
            marker, parts, between(F.col(f"{keep}.tail"), F.length(data))
        )

    # Bytes are sliced in constant time, and the one-element array has them copied only once.
    redacted = F.transform(F.array(sanitized_text().cast("binary")), rebuilt)[0]
    return (
        docs.withColumn(key, document_key())
        .join(harmless, key, "left")
        .withColumn(
            "text", F.when(F.isnotnull(keep), redacted).otherwise(F.col("text"))
        )
        .drop(key, keep)
    )
