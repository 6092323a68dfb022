"""Tests for the corpus job CLI, using the shared test SparkSession."""

import html
import re

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import read_rows
from wardledger.llm import cli
from wardledger.llm.warc import read_index


@pytest.fixture
def run(spark, monkeypatch, sample_dir, tmp_path):
    """Provide a function that runs a job on the sample tables and returns its output rows."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(name: str, *extra_args: str) -> list[dict]:
        cli.main([name, sample_dir, f"{tmp_path}/result.parquet", *extra_args])
        return read_rows(str(tmp_path), "result")

    return run_job


def test_extracts_articles_using_only_markup_as_labels(run, sample_dir):
    def extract_article(page_html: str) -> str:
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", page_html))
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        ]
        return "\n".join(filter(None, blocks))

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_rows(sample_dir, "pages")
    }
    assert {row["page_id"]: row["text"] for row in run("extract_articles")} == expected


def test_writes_archive_to_given_path_and_does_not_overwrite_results(
    run, spark, tmp_path
):
    records = run("archive_pages", f"{tmp_path}/archive")
    assert read_index(spark, f"{tmp_path}/archive").count() == len(records) > 0
    with pytest.raises(AnalysisException, match="already exists"):
        run("judge_page_urls")
