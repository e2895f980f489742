"""Per-file bad-record budget: skip malformed lines and reject files that exceed the limit."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.errors import MalformedLineLimitError
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import union_with_source
from linernotes.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of malformed lines allowed per file.
MAX_BAD_DUMP_RECORDS = 100
MAX_BAD_JSON_RECORDS = 10_000

# Exclude up to this many rejected files with isin() to avoid a shuffle; use an anti join for more.
MAX_NAMED_FILES = 1_000


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a delivery.

    ``files`` has ``(feed, file_name, n_lines, n_malformed, accepted)``, ``malformed`` has every
    malformed line, and ``accepted`` maps each feed to the well-formed lines of its accepted files.
    """

    files: DataFrame
    malformed: DataFrame
    accepted: dict[str, DataFrame]


def _summarize_parse_results(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per malformed line, plus one row per file counting its well-formed lines."""
    columns = [
        "file_name",
        "well_formed",
        *(
            F.when(~F.col("well_formed"), F.col(c)).alias(c)
            for c in ("line_id", "raw_line")
        ),
    ]
    combined_df = union_with_source(
        {feed: parsed_df.select(*columns) for feed, parsed_df in feeds.items()}, "feed"
    )
    return combined_df.groupBy(*combined_df.columns).agg(F.count("*").alias("n_lines"))


def enforce_bad_record_budget(
    feeds: Mapping[str, DataFrame], max_bad: int, fail: bool = False
) -> ValidationResult:
    """Validate each file independently in a single pass over the parsed feeds.

    A file with more than ``max_bad`` malformed lines is logged and rejected entirely. If ``fail``
    is set, raise ``MalformedLineLimitError`` instead.
    """
    summary_df = materialize(_summarize_parse_results(feeds))
    is_malformed = ~F.col("well_formed")
    file_stats_df = (
        summary_df.groupBy("feed", "file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.when(is_malformed, F.col("n_lines")).otherwise(0)).alias(
                "n_malformed"
            ),
        )
        .withColumn("accepted", F.col("n_malformed") <= max_bad)
    )
    rejected_df = file_stats_df.filter(~F.col("accepted"))
    rejected_files = rejected_df.take(MAX_NAMED_FILES + 1)
    for file in rejected_files:
        message = f"{file.file_name} has {file.n_malformed} malformed lines; {max_bad} are allowed."
        if fail:
            raise MalformedLineLimitError(message)
        log.warning("Refused: %s", message)

    def get_accepted_lines(feed: str) -> DataFrame:
        valid_df = feeds[feed].filter("well_formed")
        if len(rejected_files) > MAX_NAMED_FILES:
            rejected_names_df = rejected_df.filter(F.col("feed") == feed).select(
                "file_name"
            )
            return lookup_join(valid_df, rejected_names_df, ["file_name"], "left_anti")
        return valid_df.filter(
            ~F.col("file_name").isin(
                [f.file_name for f in rejected_files if f.feed == feed]
            )
        )

    malformed_df = summary_df.filter(is_malformed).select(
        "feed", "file_name", "line_id", "raw_line"
    )
    return ValidationResult(
        file_stats_df, malformed_df, {feed: get_accepted_lines(feed) for feed in feeds}
    )
