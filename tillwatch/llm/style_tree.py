"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where elements at the same DOM position share a node. Nodes
with the same layout and text on all their pages are boilerplate; nodes that vary are content.

The tree is a table with one row per node, built by aggregation, so a host of any size is
distributed across the cluster. Each page is then joined to the statistics for its own nodes.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwatch.functions.columns import sum_if
from tillwatch.llm.dom import Page, template_hash
from tillwatch.llm.page_pruning import NodeStatistics, main_text
from tillwatch.llm.url_filters import parse_host_and_path
from tillwatch.llm.workers import make_text_udf
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged

_FEATURES_SCHEMA = "array<struct<node: long, feature: long, chars: int, times: int>>"


def _extract_features(page: Page) -> list[tuple[int, int, int, int]]:
    """Count a page's style and text features per node. Style features have zero ``chars``."""
    feature_counts = Counter(
        (element.node, element.style, 0) for element in page.elements
    )
    text_lengths = {
        (element.node, template_hash(text)): len(text) for element, text in page.blocks
    }
    feature_counts.update((*key, chars) for key, chars in text_lengths.items())
    return [(*feature, count) for feature, count in feature_counts.items()]


def _parse_pages(htmls: pa.Array, hosts: pa.Array):
    return map(Page, htmls.to_pylist(), hosts.to_pylist())


def _build_style_tree(features_df: DataFrame) -> DataFrame:
    """Compute :class:`NodeStatistics` for each ``node`` that occurs on at least two pages.

    Presentation importance is the entropy of the node's styles. Content importance is one minus
    the length-weighted mean entropy of each text's distribution across the node's pages.
    Both entropies are normalised to at most 1.
    """
    feature_totals_df = (
        features_df.select(F.inline("features"))
        .groupBy("node", "feature", (F.col("chars") == 0).alias("is_style"))
        .agg(*(F.sum(name).alias(name) for name in ("chars", "times")))
    )
    is_style = F.col("is_style")
    frequency = F.col("times")
    entropies_df = feature_totals_df.groupBy("node").agg(
        F.count_if(is_style).alias("styles"),
        sum_if(is_style, frequency).alias("uses"),
        sum_if(is_style, frequency * F.log(frequency)).alias("style_logs"),
        F.try_divide(F.sum(F.col("chars") * F.log(frequency)), F.sum("chars")).alias(
            "text_entropy"
        ),
    )
    shared_nodes_df = (
        features_df.select(_explode_nodes()).groupBy("node").count().where("count > 1")
    )
    style_uses = F.col("uses")
    return entropies_df.join(shared_nodes_df, "node").select(
        "node",
        "styles",
        (1 - F.col("style_logs") / (style_uses * F.log(style_uses))).alias(
            "presentation"
        ),
        F.coalesce(1 - F.col("text_entropy") / F.log("count"), F.lit(1.0)).alias(
            "content"
        ),
    )


def _explode_nodes() -> Column:
    return F.explode(F.array_distinct("features.node")).alias("node")


def _page_statistics(pages_df: DataFrame) -> DataFrame:
    """Collect the node statistics for each ``page_hash`` into a ``tree`` array."""
    arrow_type = to_arrow_type(DataType.fromDDL(_FEATURES_SCHEMA))
    features_udf = make_text_udf(
        lambda *cols: pa.array(map(_extract_features, _parse_pages(*cols)), arrow_type),
        _FEATURES_SCHEMA,
    )
    features_df = pages_df.select(
        "page_hash", features_udf("html", "host").alias("features")
    )
    # Deduplicate repeated fetches of a page, which add no information about the template.
    staged_features = Staged(features_df.distinct())
    staged_tree = Staged(_build_style_tree(staged_features.rows))
    page_nodes_df = lookup_join(
        staged_features.rows.select("page_hash", _explode_nodes()),
        staged_tree.rows,
        ["node"],
    )
    node_stats = F.collect_list(F.struct(*staged_tree.rows.columns)).alias("tree")
    staged_stats = staged_features.succeeded_by(
        page_nodes_df.groupBy("page_hash").agg(node_stats)
    )
    staged_tree.discard()
    return staged_stats.rows


def extract_main_text(pages_df: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    Prunes branches scoring below ``min_importance`` and those marked up as menus, headers, footers,
    sidebars, notices, adverts, forms or comments. Returns ``page_id``, ``url`` and ``text``, which
    holds the remaining blocks of the main branch, one per line.

    Null or empty HTML yields empty text. Malformed, very long or deeply nested HTML is parsed in
    full. Pages without a host are treated as one site. Rows with null or duplicate ids are all
    returned, but identical pages count only once in their host's tree. Other columns are ignored,
    and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array, hosts: pa.Array, trees: pa.Array) -> pa.Array:
        texts = []
        for page, node_rows in zip(_parse_pages(htmls, hosts), trees.to_pylist()):
            tree = {row.pop("node"): NodeStatistics(**row) for row in node_rows or ()}
            texts.append(main_text(page, tree, min_importance))
        return pa.array(texts, pa.string())

    pages_df = pages_df.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        parse_host_and_path(F.col("url"))[0].alias("host"),
    ).withColumn("page_hash", F.xxhash64("host", "html"))
    enriched_df = lookup_join(
        pages_df, _page_statistics(pages_df), ["page_hash"], "left"
    )
    text = make_text_udf(extract_batch, "string")("html", "host", "tree")
    return enriched_df.select("page_id", "url", text.alias("text"))
