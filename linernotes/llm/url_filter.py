"""Allow or block URLs using site rules, falling back to mined rules. Requires no shuffle."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.documents import with_struct_fields
from linernotes.llm.url_rules import RuleIndex, TokenRule, url_part, url_tokens

_MATCH_TYPE = pa.struct(
    {
        "mined_rule": pa.string(),
        "mined_verdict": pa.string(),
        "confidence": pa.float64(),
    }
)


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's host and path prefix, such as ``example.com/en/``."""
        return self.host + self.path


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    Ties on length go to the first rule listed. ``rule`` and ``verdict`` are null if none matches.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")

    def match_rule(rule: SiteRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    lowercase_host = F.translate(
        url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    longest_first = sorted(site_rules, key=lambda rule: -len(rule.name))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        pages.withColumns({"host": lowercase_host, "path": url_part(url, 2)}),
        F.coalesce(*map(match_rule, longest_first), no_match),
    )


def filter_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Run :func:`apply_site_rules`, falling back to the best match in ``token_rules``.

    Adds that match as ``mined_rule``, ``mined_verdict`` and ``confidence``. Existing columns with
    the same names as the new ones are overwritten. A URL that matches no rule is allowed, as is one
    that is null, empty or missing ``://`` (its host and path are empty). Long URLs are not
    truncated. Each row is classified by its URL alone, regardless of its id or any duplicates.
    Empty input produces empty output.
    """
    index = RuleIndex(token_rules)

    @F.arrow_udf("mined_rule string, mined_verdict string, confidence double")
    def find_best_rule(token_lists: pa.Array) -> pa.Array:
        rules = map(index.best, token_lists.to_pylist())
        matches = [r and (" ".join(r.tokens), r.verdict, r.confidence) for r in rules]
        return pa.array(matches, _MATCH_TYPE)

    classified = with_struct_fields(
        apply_site_rules(pages, site_rules), find_best_rule(url_tokens(F.col("url")))
    )
    return classified.withColumn(
        "verdict", F.coalesce("verdict", "mined_verdict", F.lit("allow"))
    )
