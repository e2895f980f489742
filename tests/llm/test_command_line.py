"""Tests for listing and running corpus queries from the CLI."""

import pytest

from linernotes.llm import queries
from linernotes.llm.__main__ import main
from tests.helpers import to_multiset


def test_runs_query_and_writes_output(spark, odd_corpus, tmp_path):
    main(["license_report", odd_corpus, str(tmp_path / "report")])
    output_df = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(output_df) == to_multiset(
        queries.license_report(spark, odd_corpus)
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "similar_document_groups" in capsys.readouterr().out
