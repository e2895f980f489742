"""Report queries that run each corpus operator on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.documents import sanitized_text
from linernotes.llm.embedding_dedup import find_near_duplicate_vectors
from linernotes.llm.license_scan import scan_licenses
from linernotes.llm.minhash_dedup import find_near_duplicate_groups
from linernotes.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from linernotes.llm.quality import fit_quality_model, evaluate_quality
from linernotes.llm.secret_scan import BASE_DETECTORS, DETECTORS, find_secrets
from linernotes.llm.sentence_pieces import round_trip_pieces
from linernotes.llm.substring_dedup import remove_repeated_passages
from linernotes.llm.tables import approved_ids, is_approved, read_table
from linernotes.llm.token_store import read_token_store, write_token_store
from linernotes.llm.tokenizing import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from linernotes.llm.url_filter import SiteRule, apply_site_rules, filter_urls
from linernotes.llm.url_rules import mine_url_rules
from linernotes.operators.joins import lookup_join
from linernotes.storage.scratch import new_scratch_path

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate secrets by kind and its likely live credentials.

    ``spans`` lists ``kind:start:end`` for the three base kinds and, as kind ``live``, for every
    owner-specific credential of any kind. A base span covers the full match, including the name in
    an assignment; a live span covers only the value. ``base_sha256`` hashes only the base spans.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def make_span(start: Column, end: Column, rank: Column, kind: Column) -> Column:
        fields = {"start": start, "rank": rank, "end": end, "kind": kind}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def get_match_span(finding: Column) -> Column:
        return make_span(
            finding["match_start"], finding["end"], finding["rank"], finding["kind"]
        )

    def get_value_spans(verdict: str) -> Column:
        rank, kind = F.lit(len(DETECTORS)), F.lit(verdict)
        findings = filter_findings("verdict", verdict)
        spans = F.transform(
            findings, lambda f: make_span(f["start"], f["end"], rank, kind)
        )
        return F.array_distinct(spans)

    kinds = [detector.kind for detector in BASE_DETECTORS]
    base_spans = F.sort_array(
        F.transform(filter_findings("kind", *kinds), get_match_span)
    )
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(
            F.sort_array(F.concat(base_spans, get_value_spans("live")))
        ).alias("spans"),
        F.size(get_value_spans("live")).cast("long").alias("n_live"),
        F.size(get_value_spans("example")).cast("long").alias("n_examples"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(sanitized_text(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the 2048-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_path(WORD_TOKENIZER), end_id=0).drop("ids")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics, similarity to approved text and filter result."""
    docs = read_table(spark, data_dir, "documents")
    scored = evaluate_quality(
        docs, fit_quality_model(docs, approved_ids(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label URLs by site rule, falling back to the label of the document id in the URL path."""
    approvals = labels.groupBy("doc_id").agg(
        F.bool_and(is_approved()).alias("approved")
    )
    doc_id = F.regexp_extract("path", "/([0-9]+)", 1).try_cast("long")
    urls = apply_site_rules(pages, SITE_RULES).select(
        "url", "verdict", doc_id.alias("doc_id")
    )
    label_verdict = F.when(F.col("approved"), "allow").when(~F.col("approved"), "block")
    joined = lookup_join(urls, approvals, ["doc_id"], "left")
    return joined.select("url", F.coalesce("verdict", label_verdict).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed by the site rules or rules mined from labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_url_rules(
        _label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return filter_urls(pages, SITE_RULES, mined_rules).drop("url")


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate count and group at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.85 on five-word shingles)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode back to its text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_pieces(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == sanitized_text()).alias("round_trip"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document by name or notice text."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return (
        scanned.withColumns(
            {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
        )
        .withColumn("n_matches", F.size("matches").cast("long"))
        .drop("matches")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to a token store at ``out`` and read it back without the token ids."""
    path = out or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, path, tokenizer_path(WORD_TOKENIZER), end_id=2)
    return read_token_store(spark, path).drop("ids")
