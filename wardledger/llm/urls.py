"""URL filtering by host and path rules, falling back to weighted keyword matching."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from wardledger.llm.executors import text_or_empty, with_text_fields
from wardledger.operators.joins import join_skewed
from wardledger.workspace import checkpoint

# A single match flags a URL as pornography, gambling, pharmaceutical spam or piracy.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen levitra livesex milf porn porno "
    "pornography sexcam sportsbook viagra warez xxx"
).split()

# Terms common in such URLs and in spam, keyed by weight. Higher weights are less often benign.
SOFT_TERMS = {
    0.75: "adult bets betting erotic escort escorts gambling jackpot nude payday pills spam "
    "torrent",
    0.5: "ads adserver bet blackjack bonus cheap crack dating hookup loans lottery meds pharmacy "
    "poker popup replica roulette sex sexy slots track tracker",
    0.25: "buy cash click discount farm free girls hot prize win x",
}

_TERM_MATCHES_SCHEMA = (
    "strict_hits long, soft_hits long, soft_weight double, terms array<string>"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms and the thresholds for blocking a URL.

    A URL is blocked if it matches any strict term, or at least `soft_hits` distinct soft terms
    with a total weight of at least `soft_weight`.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    soft_hits: int = 2
    soft_weight: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def terms_in(self, url: str) -> list[str]:
        """Return the distinct terms found in the decoded URL.

        Matches adjacent to a letter are ignored, so "essex" matches nothing.
        """
        if not len(self._automaton):
            return []
        padded_url = f" {unquote(url).lower()} "
        return sorted(
            {
                term
                for end, term in self._automaton.iter(padded_url)
                if not padded_url[end - len(term)].isalpha()
                and not padded_url[end + 1].isalpha()
            }
        )

    def findings(self, urls: pa.Array) -> list[tuple]:
        """Return `(strict_hits, soft_hits, soft_weight, terms)` for each URL."""
        results = []
        for terms in map(self.terms_in, urls.to_pylist()):
            weights = [self.soft[term] for term in terms if term not in self.strict]
            results.append(
                (len(terms) - len(weights), len(weights), float(sum(weights)), terms)
            )
        return results


DEFAULT_VOCABULARY = Vocabulary(
    frozenset(STRICT_TERMS),
    {term: weight for weight, terms in SOFT_TERMS.items() for term in terms.split()},
)


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_col: str = "url",
) -> DataFrame:
    """Add a `verdict` column that classifies each row's URL as allow or block.

    The longest `rule` matching the URL's `host` and `path` takes precedence, with ties going to
    the first rule. If no rule matches, the vocabulary is used: one Aho-Corasick scan of the full
    URL finds the distinct `terms`, summarized as `strict_hits`, `soft_hits` and `soft_weight`.

    A list of rules is applied in one pass without a shuffle. For a blocklist of any size, pass a
    DataFrame of `verdict`, `host` and `path`, which is joined instead. DataFrames are unordered,
    so ties resolve to block. A null rule path defaults to `/`, and rules with a null host or an
    unknown verdict are ignored.

    The host spans from the first `://` to the next `/`, `?`, `#` or the end, and is
    ASCII-lowercased. The path follows, up to `?` or `#`. Both are empty if `://` is missing, and
    null URLs are allowed. Duplicate rows are preserved, and the added columns overwrite existing
    columns with the same names.
    """
    url = text_or_empty(url_col)
    url_pattern = r"://([^/?#]*)([^?#]*)"
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    scored = with_text_fields(
        df, url_col, lambda urls: vocab_bc.value.findings(urls), _TERM_MATCHES_SCHEMA
    )
    parsed = scored.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, url_pattern, 1)),
            "path": regexp_extract(url, url_pattern, 2),
        }
    )
    is_soft_match = (col("soft_hits") >= vocabulary.soft_hits) & (
        col("soft_weight") >= vocabulary.soft_weight
    )
    term_verdict = when((col("strict_hits") > 0) | is_soft_match, "block").otherwise(
        "allow"
    )
    if isinstance(rules, DataFrame):
        with_rule = _join_longest_rule(parsed, rules)
    else:
        with_rule = parsed.withColumn("rule", _match_longest_rule(rules))
    return with_rule.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", term_verdict)}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    match_exprs = [
        when(
            dotted_host.endswith(_ascii_lower(lit(f".{rule.host}")))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _join_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `rule` column with the longest rule matching each row's `host` and `path`."""
    site = _ascii_lower(col("host"))
    prefix = coalesce("path", lit("/"))
    valid_rules = checkpoint(
        rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
        .select(site.alias("site"), prefix.alias("prefix"), "verdict")
        .distinct()
    )
    name = concat("site", "prefix")
    longest_matches = (
        join_skewed(
            _generate_rule_candidates(urls, valid_rules),
            valid_rules,
            ["site", "prefix"],
        )
        .groupBy("host", "path")
        .agg(F.max(struct(length(name), "verdict", name.alias("name"))).alias("rule"))
    )
    rows = urls.select(struct("*").alias("row"), "host", "path")
    joined = join_skewed(rows, longest_matches, ["host", "path"], "left")
    return joined.select(col("row").withField("rule", col("rule")).alias("row")).select(
        "row.*"
    )


def _generate_rule_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate candidate (`site`, `prefix`) join keys for each distinct `host` and `path`.

    Paths are truncated only to the prefix lengths used by the site's rules, which avoids joining
    a URL to every rule for its site.
    """

    def count_labels(column: str) -> Column:
        return size(split(column, r"\."))

    max_depth = rules.agg(F.max(count_labels("site"))).first()[0] or 1
    depths = sequence(lit(1), least(count_labels("host"), lit(max_depth)))
    sites = (
        urls.select("host", "path")
        .distinct()
        .withColumn("depth", explode(depths))
        .selectExpr("host", "path", "substring_index(host, '.', -depth) AS site")
    )
    prefix_lengths = rules.select("site", length("prefix").alias("length")).distinct()
    return (
        join_skewed(sites, prefix_lengths, ["site"])
        .filter("length <= length(path)")
        .selectExpr("host", "path", "site", "left(path, length) AS prefix")
    )
