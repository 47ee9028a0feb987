"""Main text extraction for web pages, using a decision tree over shallow text block features.

The features follow Kohlschütter, Fankhauser and Nejdl (WSDM 2010): the word count and link
density of a block and its two neighbours, extended with structural features from the markup.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martsmith.llm.batches import map_texts
from martsmith.llm.corpus import alias_passthrough_columns, with_computed_once
from martsmith.llm.html_blocks import CONTENT, UNMARKED, text_blocks
from martsmith.llm.labelled_blocks import build_labelled_pages

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "words": pa.int32(),
            "link_density": pa.float64(),
            "region": pa.int32(),
            "heading": pa.bool_(),
        }
    )
)


class SplitNode(NamedTuple):
    """A decision tree split. Each child is another node or a boolean leaf (True keeps the block)."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def extract_main_text(
    pages: DataFrame, tree: SplitNode | bool | None = None
) -> DataFrame:
    """Replace ``html`` with ``text``, the page's content blocks separated by blank lines.

    The default tree is trained on ``load_example_pages``. Null HTML and pages with no content
    blocks produce an empty string. Each page is processed in full and independently, with no
    shuffle. Other columns are preserved, but an existing ``text`` column is overwritten.
    """
    if tree is None:
        tree = train_block_tree(load_example_pages(pages.sparkSession))
    blocks_df, passthrough_cols = alias_passthrough_columns(
        pages, {"blocks": extract_page_blocks(F.col("html"))}, ["html", "text"]
    )
    content_blocks = F.filter(
        "blocks", lambda _, index: _tree_to_column(tree, _block_features(index))
    )
    text_df = _with_page_features(blocks_df).withColumn(
        "text", F.array_join(content_blocks["text"], "\n\n")
    )
    return text_df.select(*passthrough_cols, "text")


def extract_page_blocks(html: Column) -> Column:
    """Parse each page into an array of block structs using ``text_blocks``."""

    def parse_pages(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(text_blocks, pages.to_pylist()), _BLOCKS_TYPE)
            for pages in chunks
        )

    return map_texts(html, parse_pages, from_arrow_type(_BLOCKS_TYPE).simpleString())


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the labelled training pages bundled with the library."""
    schema = pa.schema({"blocks": _BLOCKS_TYPE, "wanted": pa.list_(pa.bool_())})
    return spark.createDataFrame(pa.Table.from_pylist(build_labelled_pages(), schema))


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 7,
    min_samples_leaf: int = 4,
) -> SplitNode | bool:
    """Train a decision tree on ``blocks`` (from ``extract_page_blocks``) and ``wanted`` label arrays.

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. Unlabelled blocks
    are ignored. If there are no labels, the tree keeps every block.
    """

    def build_example(label: Column, index: Column) -> Column:
        features = (
            value.cast("double").alias(name)
            for name, value in _block_features(index).items()
        )
        return F.struct(label.alias("wanted"), *features)

    examples_df = (
        _with_page_features(labelled_pages)
        .select(F.inline(F.transform("wanted", build_example)))
        .dropna()
    )
    sample = (
        examples_df.orderBy(F.xxhash64(*examples_df.columns))
        .limit(max_blocks)
        .toArrow()
    )
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    return _grow_tree(columns.pop("wanted"), columns, max_depth, min_samples_leaf)


def _with_page_features(pages: DataFrame) -> DataFrame:
    blocks_df = with_computed_once(pages, "blocks", F.col("blocks"))
    return with_computed_once(
        blocks_df, "has_content", F.array_contains("blocks.region", CONTENT)
    )


def _block_features(index: Column) -> dict[str, Column]:
    """Build the feature columns for ``blocks[index]``. Missing neighbours count as empty blocks."""
    block, features = F.get("blocks", index), {}
    # If a page marks its content region, treat unmarked blocks like explicit boilerplate.
    is_outside_content = F.col("has_content") & (block["region"] == UNMARKED)
    features["placement"] = block["region"] - is_outside_content.cast("int")
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        for metric in ("link_density", "words"):
            features[prefix + metric] = F.coalesce(
                F.get("blocks", index + offset)[metric], F.lit(0)
            )
    return features | {"heading": block["heading"].cast("int")}


def _tree_to_column(node: SplitNode | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(node, bool):
        return F.lit(node)
    left, right = (
        _tree_to_column(child, features) for child in (node.at_most, node.above)
    )
    return F.when(features[node.feature] <= node.threshold, left).otherwise(right)


def _grow_tree(
    labels: np.ndarray,
    features: Mapping[str, np.ndarray],
    max_depth: int,
    min_samples_leaf: int,
) -> SplitNode | bool:
    """Recursively split to minimize Gini impurity. Ties favour the earlier feature and True leaves."""
    total, positives = len(labels), int(labels.sum())
    best_impurity = _gini_impurity(positives, total) - 1e-9
    best_split = None
    for name, values in features.items() if max_depth else ():
        unique_values, value_indices = np.unique(values, return_inverse=True)
        left_counts = np.cumsum(np.bincount(value_indices))[:-1]
        left_positives = np.cumsum(np.bincount(value_indices, labels))[:-1]
        impurities = _gini_impurity(left_positives, left_counts) + _gini_impurity(
            positives - left_positives, total - left_counts
        )
        impurities[np.minimum(left_counts, total - left_counts) < min_samples_leaf] = (
            np.inf
        )
        if impurities.min(initial=np.inf) < best_impurity:
            split_index = impurities.argmin()
            best_impurity = impurities[split_index]
            best_split = (
                name,
                float(unique_values[split_index] + unique_values[split_index + 1]) / 2,
            )
    if best_split is None:
        return 2 * positives >= total

    def grow_subtree(mask: np.ndarray) -> SplitNode | bool:
        child_features = {name: values[mask] for name, values in features.items()}
        return _grow_tree(labels[mask], child_features, max_depth - 1, min_samples_leaf)

    left_mask = features[best_split[0]] <= best_split[1]
    left = grow_subtree(left_mask)
    right = grow_subtree(~left_mask)
    return left if left == right else SplitNode(*best_split, left, right)


def _gini_impurity(positives: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    return positives * (total - positives) / np.maximum(total, 1)
