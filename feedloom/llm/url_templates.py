"""Classify URLs with explicit rules, falling back to a tree of path templates learned from labelled URLs.

Each host's tree is built one level at a time, for all hosts at once. Segments that look like numbers or ids are
replaced with placeholders. Under each node, branches that are rare, or whose labels do not differ significantly from
their siblings', are merged into the wildcard ``*`` along with their subtrees. A template is blocked when its smoothed
rate of unwanted URLs is high.

Every step is an aggregation or a join that Spark can split, so the job tolerates data skew across hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tasks import column, sanitise_text
from feedloom.operators.joins import join_on
from feedloom.workspace import written

ALLOW, BLOCK = "allow", "block"

# Words typical of gambling, pharmacy, adult and link spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
)

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_unwanted")
# Rates are clipped to [_NOISE, 1 - _NOISE] to allow for label noise.
_NOISE = 0.05
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Segments that vary from page to page: UUIDs and long hexadecimal ids, then numbers and dates.
_PLACEHOLDER_PATTERNS = {
    "{id}": r"^[0-9a-fA-F-]{16,}(\.\w+)?\z",
    "{number}": r"^\d[\d_-]*(\.\w+)?\z",
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths that start with ``path``, on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Learns and scores URL path templates.

    A branch with at least ``min_support`` URLs keeps its segment, unless both it and its siblings are labelled and
    its rate is not significantly different: a G statistic below ``min_difference``, by default the 1% level. This
    applies at every depth. A template's purity is its rate of unwanted URLs, smoothed with ``smoothing``
    pseudo-counts at its host's rate, which is itself smoothed towards ``base_rate``. Templates with a purity of at
    least ``max_purity`` are blocked.
    """

    min_support: int = 5
    min_difference: float = 6.63
    smoothing: float = 4.0
    base_rate: float = 0.1
    max_purity: float = 0.8

    def segments(self, path: Column) -> Column:
        """Split a path into segments, replacing ids and numbers with placeholders."""
        return F.transform(F.array_remove(F.split(path, "/"), ""), _normalise_segment)

    def fit(self, urls_df: DataFrame) -> DataFrame:
        """Learn a ``template`` and ``purity`` for each distinct ``host`` and ``segments`` from ``is_unwanted``."""
        count_exprs = [F.count("*"), F.count("is_unwanted"), F.count_if("is_unwanted")]
        leaves_df = (
            urls_df.groupBy("host", "segments")
            .agg(*count_exprs)
            .toDF("host", "segments", *_COUNT_COLUMNS)
        )
        level_dfs = [
            written(
                leaves_df.withColumns(
                    {"template": F.lit(""), "n_left": F.size("segments")}
                )
            )
        ]
        while not (pending_df := level_dfs[-1].filter("n_left > 0")).isEmpty():
            level_dfs.append(written(self._descend(pending_df)))
        leaves_df = reduce(DataFrame.unionByName, level_dfs).filter("n_left = 0")

        templates_df = leaves_df.groupBy("host", "template").agg(*_sum_counts())
        priors_df = (
            templates_df.groupBy("host")
            .agg(*_sum_counts())
            .select("host", self._rate(F.lit(self.base_rate)).alias("prior"))
        )
        scored_df = join_on(templates_df, priors_df, ["host"]).withColumn(
            "purity", self._rate(F.col("prior"))
        )
        scored_df = scored_df.select("host", "template", "purity")
        return join_on(
            leaves_df.select("host", "segments", "template"),
            scored_df,
            ["host", "template"],
        )

    def _descend(self, leaves_df: DataFrame) -> DataFrame:
        """Extend each template with its next segment, or with a wildcard if that branch is merged.

        Below a node with fewer than ``min_support`` URLs every branch merges, so its paths are completed in one step.
        """
        node_keys = ["host", "template"]
        branch_keys = ["host", "template", "segment"]
        leaves_df = leaves_df.withColumn(
            "segment", F.element_at("segments", -F.col("n_left"))
        )
        branches_df = leaves_df.groupBy(*branch_keys).agg(*_sum_counts())
        branches_df = branches_df.withColumn(
            "rate", F.try_divide("n_unwanted", "n_labelled")
        )
        nodes_df = branches_df.groupBy(*node_keys).agg(
            F.sum("n_urls").alias("node_n_urls"),
            F.sum("n_labelled").alias("node_n_labelled"),
            F.percentile_approx("rate", 0.5).alias("typical_rate"),
        )
        keep_separate = F.expr("n_labelled IN (0, node_n_labelled)") | (
            _g_statistic() >= self.min_difference
        )
        branch_name = F.when(
            (F.col("n_urls") >= self.min_support) & keep_separate, F.col("segment")
        ).otherwise("*")
        branch_names_df = join_on(branches_df, nodes_df, node_keys).select(
            *branch_keys, branch_name.alias("name"), "node_n_urls"
        )
        n_segments = F.when(
            F.col("node_n_urls") < self.min_support, F.col("n_left")
        ).otherwise(1)
        template = F.concat(
            "template", F.repeat(F.concat(F.lit("/"), "name"), n_segments)
        )
        extended_df = join_on(leaves_df, branch_names_df, branch_keys, "left")
        extended_df = extended_df.withColumns(
            {"template": template, "n_left": F.col("n_left") - n_segments}
        )
        return extended_df.drop("segment", "name", "node_n_urls")

    def _rate(self, prior: Column) -> Column:
        return (F.col("n_unwanted") + self.smoothing * prior) / (
            F.col("n_labelled") + self.smoothing
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding any query or fragment."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def contains_any_word(text: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label for a fetched page: whether it contains any of ``words``, ignoring case. Null stays null."""
    return text.rlike(
        r"(?iu)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
    )


def classify_urls(
    df: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    ``is_unwanted`` is the training label. Rows where it is null, such as URLs not yet fetched, are classified but
    excluded from the label counts. Rows are not deduplicated. The longest matching rule applies, with ties going to
    the first listed. A null URL or one without ``://`` has an empty host and path. Empty input gives empty output.
    """
    passthrough_columns = {
        f"other_{index}": name
        for index, name in enumerate(df.drop(*_OUTPUT_COLUMNS).columns)
    }
    urls_df = df.select(
        *map(column, passthrough_columns.values()),
        *extract_host_and_path(sanitise_text(url_column)),
        is_unwanted,
    )
    urls_df = urls_df.toDF(
        *passthrough_columns, "host", "path", "is_unwanted"
    ).withColumn("segments", tree.segments(F.col("path")))

    scored_df = join_on(
        urls_df.drop("is_unwanted"), tree.fit(urls_df), ["host", "segments"]
    )
    predicted_verdict = F.when(F.col("purity") >= tree.max_purity, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("winner", _longest_matching_rule(rules)).select(
        *[
            F.col(temp_name).alias(name)
            for temp_name, name in passthrough_columns.items()
        ],
        "host",
        "path",
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.verdict", predicted_verdict).alias("verdict"),
        F.expr("if(template = '', '/', template) AS template"),
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalise_segment(segment: Column) -> Column:
    return F.coalesce(
        *[
            F.when(segment.rlike(pattern), placeholder)
            for placeholder, pattern in _PLACEHOLDER_PATTERNS.items()
        ],
        segment,
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _g_statistic() -> Column:
    """Compute the G statistic of a branch's labels against its node's median rate, which is robust to outliers."""
    observed, expected = (
        F.least(F.greatest(name, F.lit(_NOISE)), F.lit(1 - _NOISE))
        for name in ("rate", "typical_rate")
    )
    return (
        2
        * F.col("n_labelled")
        * (
            observed * F.log(observed / expected)
            + (1 - observed) * F.log((1 - observed) / (1 - expected))
        )
    )
