"""Judge URLs by hand-written rules and by a tree of path templates learned from labelled pages.

Numbers and hexadecimal ids in a path become ``{n}`` and ``{id}``. All paths of one host and depth
start out under one template of wildcards, such as ``/*/*``. A segment branches off only if the
share of good pages under it differs significantly from that of its siblings. Siblings that differ
in the same direction are merged into one branch, and all others stay merged under the wildcard.
Branches are split again until each is uniform, which gives templates such as ``/*/ads/*``.
A template is blocked if its *purity* is low: its share of good pages, smoothed towards that of
the rest of its host, which is smoothed towards that of all pages. Only built-in functions are used.

A null URL, or one without ``://``, has an empty host and path. Null labels are ignored, and
repeated rows count as often as they occur. A URL under no known template gets the purity of its
host, or else that of all pages. Without any labels, the tree allows everything. Long URLs are read
whole, and an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.frames import carry, checkpoint_to_storage
from tallyhouse.operators.lookups import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}+\b"
# The chi-squared value with one degree of freedom that chance exceeds once in a thousand times.
_CRITICAL_G = 10.83


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """What ``learn_templates`` found. Its tables grow with the hosts, and stay distributed."""

    levels: Sequence[DataFrame]
    """From the root down: the ``child`` and ``label`` of each ``segment`` that leaves a node."""
    templates: DataFrame
    """The leaves: ``node``, ``host``, ``template``, ``pages``, ``good`` and ``purity``."""
    hosts: DataFrame
    overall_purity: float


def learn_templates(
    labelled: DataFrame, min_pages: int = 5, smoothing: float = 5.0
) -> TemplateTree:
    """Grow the tree from rows with a ``url`` and a boolean ``good``.

    A branch needs ``min_pages`` labels. ``smoothing`` is the number of pages that the wider
    estimate counts for in a purity.
    """
    known = labelled.where(col("good").isNotNull()).select(
        *_parse_host_and_path(), "good"
    )
    paths = checkpoint_to_storage(
        _assign_root_node(known)
        .groupBy("host", "segments", "template", "node")
        .agg(count("*").alias("pages"), count_if("good").alias("good"))
    )
    levels = []
    while not (
        level := checkpoint_to_storage(_find_branches(paths, min_pages))
    ).isEmpty():
        levels.append(level)
        paths = checkpoint_to_storage(_descend(paths, level))

    def smoothed(good: Column, pages: Column, wider: Column | float) -> Column:
        return (good + smoothing * wider) / (pages + smoothing)

    all_pages, all_good = _sum_label_counts(paths).first()
    overall = all_good / all_pages if all_pages else 1.0
    hosts = checkpoint_to_storage(
        _sum_label_counts(paths, "host").toDF("host", "host_pages", "host_good")
    )
    good, pages, host_good, host_pages = map(
        col, ("good", "pages", "host_good", "host_pages")
    )
    rest_of_host = smoothed(host_good - good, host_pages - pages, overall)
    templates = _sum_label_counts(paths, "node", "host", _template_text())
    purity = smoothed(good, pages, rest_of_host).alias("purity")
    return TemplateTree(
        levels,
        checkpoint_to_storage(
            templates.join(hosts, "host").select(*templates.columns, purity)
        ),
        hosts.select(
            "host", smoothed(host_good, host_pages, overall).alias("host_purity")
        ),
        overall,
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to each ``url``.

    The longest rule that fits decides; of equally long ones, the first. Where none fits, the tree
    decides. The added columns replace any of the same name.
    """
    placed = reduce(
        _descend, tree.levels, _assign_root_node(carry(pages, *_parse_host_and_path()))
    )
    purity = coalesce("purity", "host_purity", lit(tree.overall_purity))
    rule = _longest_matching_rule(rules)
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"], when(purity < min_purity, BLOCK).otherwise(ALLOW)
        ),
        "template": _template_text(),
        "purity": purity,
    }
    others = {
        name: col("row")[name] for name in pages.columns if name.lower() not in added
    }
    return (
        placed.join(tree.templates.select("node", "purity"), "node", "left")
        .join(tree.hosts, "host", "left")
        .select(*(value.alias(name) for name, value in (others | added).items()))
    )


def _parse_host_and_path() -> list[Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path")]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    cases = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _assign_root_node(urls: DataFrame) -> DataFrame:
    """Add the generalised ``segments``, their ``template`` of wildcards and its ``node``."""
    shape = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    depth = size("segments")
    return urls.withColumn("segments", array_remove(split(shape, "/"), "")).withColumns(
        {
            "template": array_repeat(lit("*"), depth),
            "node": _node_id(col("host"), depth),
        }
    )


def _find_branches(paths: DataFrame, min_pages: int) -> DataFrame:
    """The segments that leave each node, at the shallowest ``depth`` at which any stands out."""
    step = posexplode("segments").alias("depth", "segment")
    steps = paths.select("node", "pages", "good", step)
    segments = _sum_label_counts(steps, "node", "depth", "segment").where(
        col("pages") >= min_pages
    )
    nodes = _sum_label_counts(paths, "node").toDF("node", "node_pages", "node_good")
    # The bar rises with the number of siblings that could be tested, as in Bonferroni's rule.
    bar = _CRITICAL_G + 2 * log(col("node_pages") / min_pages)
    is_better = col("good") / col("pages") > col("node_good") / col("node_pages")
    unusual = checkpoint_to_storage(
        join_lookup(segments, nodes, "node")
        .where(_g_statistic() > bar)
        .select("node", "depth", "segment", is_better.alias("is_better"))
    )
    shallowest = unusual.groupBy("node").agg(F.min("depth").alias("depth"))
    first, others = F.min("segment"), count("*") - 1
    label = when(others == 0, first).otherwise(
        format_string("(%s|%d more)", first, others)
    )
    branch = ["node", "depth", "is_better"]
    merged = (
        unusual.groupBy(branch)
        .agg(
            label.alias("label"),
            _node_id(F.hex("node"), col("depth"), first).alias("child"),
        )
        .join(shallowest, ["node", "depth"])
    )
    return join_lookup(unusual, merged, branch).drop("is_better")


def _descend(paths: DataFrame, level: DataFrame) -> DataFrame:
    """Move the paths that take one of the branches of ``level`` to its child."""
    forks = level.select("node", "depth").distinct()
    at_fork = join_lookup(paths, forks, "node", "left")
    at_fork = at_fork.withColumn("segment", get("segments", col("depth")))

    def relabel(old: Column, depth: Column) -> Column:
        return coalesce(when(depth == col("depth"), col("label")), old)

    moved = {
        "template": transform("template", relabel),
        "node": coalesce("child", "node"),
    }
    branched = at_fork.join(level.drop("depth"), ["node", "segment"], "left")
    return branched.withColumns(moved).select(paths.columns)


def _g_statistic() -> Column:
    """The likelihood-ratio test of a segment's labels against the other labels of its node."""

    def log_likelihood(good: Column, pages: Column) -> Column:
        terms = [
            when(n > 0, n * log(n / pages)).otherwise(0.0) for n in (good, pages - good)
        ]
        return terms[0] + terms[1]

    good, pages, all_good, all_pages = map(
        col, ("good", "pages", "node_good", "node_pages")
    )
    apart = log_likelihood(good, pages) + log_likelihood(
        all_good - good, all_pages - pages
    )
    return 2 * (apart - log_likelihood(all_good, all_pages))


def _sum_label_counts(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("good").alias("good")
    )


def _node_id(*parts: Column) -> Column:
    return unhex(md5(concat_ws("/", *(part.cast("string") for part in parts))))


def _template_text() -> Column:
    return concat(lit("/"), array_join("template", "/")).alias("template")
