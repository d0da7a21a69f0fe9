"""Depth-first traversal of a thread document's MIME part tree.

The tree is held as a flat array, and each node is expanded in place into its children, once per
level. This runs within the row, so a tree of any depth needs neither a shuffle nor a Python UDF.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.expressions import collection_literal
from sortroom.functions.json_text import ANY_STRING_LENGTH
from sortroom.schemas import MIME_PARTS

PLAIN = "text/plain"
HTML = "text/html"

# The strides sum to more than the JSON reader's maximum nesting depth of 1,000.
_STRIDES = [2**power for power in range(10)]


def extract_text_parts(payload: Column) -> Column:
    """Return the non-empty plain and HTML parts in order, skipping children of text parts."""
    root_part = F.struct(
        payload["mimeType"].alias("mimeType"),
        payload["body"].alias("body"),
        _null_children().alias("parts"),
    )

    def expand_container(part: Column) -> Column:
        is_leaf = part["parts"].isNull() | part["mimeType"].isin(PLAIN, HTML)
        leaf = F.array(part.withField("parts", _null_children()))
        return F.when(is_leaf, leaf).otherwise(_parse_children(part))

    leaves = _walk(F.coalesce(payload["parts"], F.array(root_part)), expand_container)
    return F.filter(
        leaves,
        lambda part: part["mimeType"].isin(PLAIN, HTML) & (part["body"]["data"] != ""),
    )


def flatten_parts(payload: Column) -> Column:
    """Return all descendant parts in pre-order, each with its `path` of child indexes."""

    def expand_node(node: Column) -> Column:
        visited = F.array(node.withField("parts", _null_children()))
        return F.concat(visited, _with_paths(_parse_children(node), node["path"]))

    return _walk(
        _with_paths(payload["parts"], F.array().cast("array<int>")), expand_node
    )


def _walk(nodes: Column, expand: Callable[[Column], Column]) -> Column:
    """Expand nodes in strides of 1, 2, 4, ... levels, skipping strides once no children remain."""

    def descend(level: Column, stride: Column) -> Column:
        expanded = F.aggregate(
            F.array_repeat(F.lit(0), stride),
            level,
            lambda acc, _: F.flatten(F.transform(acc, expand)),
        )
        has_children = F.exists(level, lambda node: node["parts"].isNotNull())
        return F.when(has_children, expanded).otherwise(level)

    return F.aggregate(collection_literal(_STRIDES, "array<int>"), nodes, descend)


def _parse_children(part: Column) -> Column:
    return F.coalesce(
        F.from_json(part["parts"], MIME_PARTS, ANY_STRING_LENGTH), F.array()
    )


def _null_children() -> Column:
    return F.lit(None).cast("string")


def _with_paths(parts: Column, parent_path: Column) -> Column:
    return F.transform(
        parts,
        lambda part, index: F.struct(
            F.concat(parent_path, F.array(index)).alias("path"),
            part["mimeType"].alias("mime_type"),
            F.length(part["body"]["data"]).alias("data_length"),
            part["body"]["attachmentId"].alias("attachment_id"),
            part["parts"].alias("parts"),
        ),
    )
