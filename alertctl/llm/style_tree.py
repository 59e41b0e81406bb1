"""Main content extraction for web pages using a site style tree (Yi, Liu and Li, 2003).

The page outlines of each host are merged by path into one tree, which is never built in memory: its nodes are
rows, and their statistics are sums. Parts that repeat across a site are boilerplate, and parts that vary are content:

- A node's *presentation importance* is the entropy of its styles (its sequences of children) across pages.
- Its *content importance* is one minus the mean entropy of its sentences' distributions across pages. Link text
  is treated as fully repeated.
- Its *composite importance* combines presentation importance with the mean importance of its text and children.

Low-importance branches are then pruned from each page. Ads and comments vary as much as articles do, so two more
rules lower a branch's importance: markup that identifies it as boilerplate sets it to zero, and a container that is
next to the most informative container, rather than inside it, is weighted by its own information content.

Similar paragraphs share a node, so a repeated notice can be mixed in with an article's paragraphs. A boilerplate
(``standing``) block appears on nearly all of a node's pages; it has zero importance and is removed individually.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from alertctl.llm.columns import sanitize_text
from alertctl.llm.markup import Role, parse_outline
from alertctl.llm.page_tree import PageTree
from alertctl.llm.tasks import annotate_texts
from alertctl.operators.ranking import deduplicate_by_key
from alertctl.operators.skew import lookup_join
from alertctl.scratch import materialize_as_table

IMPORTANCE_THRESHOLD = 0.3

# Matching siblings with these tags are parts of one text; others only if they share a class or contain only text.
_REPEATING_TAGS = ("section",)

# Minimum fraction and minimum number of a node's pages that must contain a block for it to be boilerplate.
_STANDING_SHARE, _STANDING_PAGES = 0.8, 3

# Hashes dominate shuffle size. Feature hashes need only be unique per node, and page text hashes per feature.
_FEATURE_BITS, _WORDING_BITS = 40, 16

_SENTENCE_END = re.compile(r"[.!?|·•] |[。！？]")
_NUMBER = re.compile(r"[0-9]+")

_NODE_TYPE = pa.struct(
    {"node": pa.int64(), "parent": pa.int32(), "role": pa.int32(), "family": pa.int32()}
)
_FEATURE_TYPE = pa.struct(
    {
        "place": pa.int32(),
        "feature": pa.int64(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
    }
)
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "wording": pa.int32(),
        "nodes": pa.list_(_NODE_TYPE),
        "features": pa.list_(_FEATURE_TYPE),
        "block_features": pa.list_(_FEATURE_TYPE),
        "blocks": pa.list_(
            pa.struct({"place": pa.int32(), "feature": pa.int64(), "text": pa.string()})
        ),
    }
)
_PRUNING_RESULT_SCHEMA = pa.schema(
    {"kept": pa.list_(pa.bool_()), "standing": pa.list_(pa.list_(pa.int64()))}
)


def _hash_text(text: str, seed: int = 0, bits: int = 63) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> (64 - bits)


def _extract_text_features(blocks: list[tuple[int, str]]) -> tuple[list, list, list]:
    """Return each node's distinct sentence features, its distinct block features, and the blocks with their hashes."""
    sentence_chars = Counter()
    block_chars = Counter()
    hashed_blocks = []
    for position, text in blocks:
        normalized = _NUMBER.sub("0", text)
        sentences = list(filter(None, _SENTENCE_END.split(normalized)))
        block_hash = _hash_text(normalized, bits=_FEATURE_BITS)
        for sentence in sentences:
            sentence_chars[position, _hash_text(sentence, bits=_FEATURE_BITS)] += len(
                sentence
            )
        block_chars[position, block_hash] += sum(map(len, sentences))
        hashed_blocks.append((position, block_hash, text))
    return (
        *(
            [(*key, chars, 0) for key, chars in counter.items()]
            for counter in (sentence_chars, block_chars)
        ),
        hashed_blocks,
    )


def _parse_page(html: str) -> tuple:
    """Parse a page into a row matching ``_PARSED_PAGE_SCHEMA``.

    ``layout`` hashes the page's nodes, and ``wording`` hashes its text. Each node has a style feature, with zero
    ``chars`` and the node's ``link_chars``, plus one feature per distinct sentence, with numbers normalized.
    """
    nodes, roles, blocks = parse_outline(html)
    boilerplate_flag = int(Role.FURNITURE)
    positions = {
        index: position
        for position, index in enumerate(
            i for i, role in enumerate(roles) if not role & boilerplate_flag
        )
    }
    blocks = [(positions[index], text) for index, text in blocks if index in positions]
    tree, sibling_groups, style_features = [], {}, []
    for index, position in positions.items():
        node = nodes[index]
        parent = positions.get(nodes[index].parent, -1)
        path_hash = _hash_text(
            f"{node.label} {node.place}", tree[parent][0] if tree else 0
        )
        is_repeating = (
            node.tag in _REPEATING_TAGS
            or "." in node.label
            or node.label == "div"
            and not node.style
        )
        tree.append(
            (
                path_hash,
                parent,
                roles[index],
                (
                    sibling_groups.setdefault((parent, node.label), position)
                    if is_repeating
                    else position
                ),
            )
        )
        style_features.append(
            (position, _hash_text(" ".join(node.style), 1), 0, node.link_chars)
        )
    text_hash = _hash_text("\n".join(text for _, text in blocks), bits=_WORDING_BITS)
    sentence_features, block_features, hashed_blocks = _extract_text_features(blocks)
    return (
        _hash_text(repr(tree)),
        text_hash,
        tree,
        style_features + sentence_features,
        block_features,
        hashed_blocks,
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if there is no host."""
    host = regexp_extract(
        lower(trim(url)), r"\A(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    return nullif(regexp_replace(host, r"\.?(:\d*)?\z", ""), lit(""))


def parse_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return ``page`` (non-HTML columns), ``site`` and ``_PARSED_PAGE_SCHEMA``. A page with no host is its own site."""
    site = xxhash64(
        coalesce(extract_host(sanitize_text(url)), sanitize_text(html))
    ).alias("site")
    passthrough_columns = [
        col("`" + name.replace("`", "``") + "`") for name in pages.drop(html).columns
    ]
    packed_df = pages.select(
        struct(*passthrough_columns).alias("page"), site, col(html).alias("html")
    )
    parsed_df = annotate_texts(
        packed_df,
        "html",
        _PARSED_PAGE_SCHEMA,
        lambda texts: zip(*map(_parse_page, texts.to_pylist())),
    )
    return parsed_df.drop("html").withColumn("layout", xxhash64("site", "layout"))


def _compute_feature_distribution(
    parsed_df: DataFrame, features_column: str
) -> DataFrame:
    """Aggregate the occurrences in ``features_column`` across pages, by ``node`` and ``feature``."""
    occurrences_df = parsed_df.select(
        "site", "wording", col("nodes.node").alias("paths"), inline(features_column)
    )
    return occurrences_df.groupBy(
        xxhash64("site", get("paths", "place")).alias("node"), "feature"
    ).agg(
        count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
        (F.min("wording") != F.max("wording")).alias("beyond_copies"),
    )


def _compute_node_statistics(parsed_df: DataFrame) -> DataFrame:
    """Compute style tree statistics for all sites, one row per ``node``. Both shuffles use partial aggregation."""
    pages = col("pages")
    chars = col("chars")
    is_style = col("chars") == 0
    nodes_df = (
        _compute_feature_distribution(parsed_df, "features")
        .groupBy("node")
        .agg(
            F.sum(when(is_style, pages)).alias("pages"),
            count_if(is_style).alias("styles"),
            F.sum(when(is_style, pages * log(pages))).alias("style_logs"),
            F.sum(when(col("beyond_copies"), chars * log(pages)).otherwise(0)).alias(
                "sentence_logs"
            ),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    # Smooth entropies by using base (pages + 1), so a small sample of pages cannot imply certainty.
    log_base = log1p(pages)
    non_link_ratio = 1 - least(try_divide("link_chars", chars), lit(1.0))
    content_importance = zeroifnull(
        (1 - try_divide("sentence_logs", chars) / log_base) * non_link_ratio
    )
    return nodes_df.select(
        "node",
        "pages",
        "styles",
        F.round((log(pages) - col("style_logs") / pages) / log_base, 9).alias(
            "presentation"
        ),
        F.round(content_importance, 9).alias("content"),
        non_link_ratio.alias("unlinked"),
        (chars / pages).alias("chars"),
    )


def _with_boilerplate_blocks(nodes_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add each node's boilerplate blocks (``standing``, about one page's worth at most) and their share of its text."""
    recurring_df = _compute_feature_distribution(parsed_df, "block_features").where(
        col("beyond_copies") & (col("pages") >= _STANDING_PAGES)
    )
    recurring_df = recurring_df.select(
        "node", "feature", col("pages").alias("holders"), col("chars").alias("held")
    )
    boilerplate_ratio = F.round(
        try_divide(F.sum("held"), F.max(col("chars") * col("pages"))), 9
    )
    boilerplate_df = (
        lookup_join(materialize_as_table(recurring_df), nodes_df, ["node"])
        .where(col("holders") >= _STANDING_SHARE * col("pages"))
        .groupBy("node")
        .agg(
            collect_list("feature").alias("standing"),
            boilerplate_ratio.alias("standing_share"),
        )
    )
    return nodes_df.join(boilerplate_df, "node", "left").fillna(0.0, "standing_share")


def build_page_trees(parsed_df: DataFrame) -> DataFrame:
    """Build a ``tree`` of nodes and statistics for each distinct ``layout``. Tree size is bounded by a single page."""
    layouts_df = deduplicate_by_key(
        parsed_df.select("layout", "site", "nodes"), ["layout"]
    )
    nodes_df = layouts_df.select(
        "layout", "site", posexplode("nodes").alias("place", "own")
    )
    nodes_df = nodes_df.select("layout", "site", "place", "own.*").withColumn(
        "node", xxhash64("site", "node")
    )
    stats_df = _with_boilerplate_blocks(
        materialize_as_table(_compute_node_statistics(parsed_df)), parsed_df
    )
    enriched_df = lookup_join(
        materialize_as_table(nodes_df.drop("site")), stats_df, ["node"]
    )
    node_struct = struct("place", *enriched_df.drop("place", "layout", "node").columns)
    return enriched_df.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("tree")
    )


def _is_main_content(block: Column) -> Column:
    is_retained, boilerplate_hashes = (
        get(col("verdict")[name], block.place) for name in _PRUNING_RESULT_SCHEMA.names
    )
    return is_retained & ~array_contains(boilerplate_hashes, block.feature)


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the page's main content blocks in order, one per line.

    Branches with importance below ``threshold`` are pruned. Entropy alone removes a repeated notice once it appears
    on three distinct pages of a host. Each page is parsed once. No task processes an entire host, and pruning is
    computed once per layout and reused for all its pages.

    Null or empty HTML and pages with no main content produce an empty string. Malformed or truncated markup is parsed
    as far as possible, and long or deeply nested pages in full. A page whose URL is null or has no host is scored alone.
    Duplicate rows are preserved, and duplicate pages do not make their text boilerplate. Ties for the most informative
    container go to the first. Empty input produces empty output. Any ``text`` column is replaced; all others are kept.
    """

    @arrow_udf(from_arrow_schema(_PRUNING_RESULT_SCHEMA))
    def prune_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            trees = (PageTree(nodes.as_py()) for nodes in batch)
            yield pa.array(
                [(tree.kept(threshold), tree.standing()) for tree in trees],
                pa.struct(_PRUNING_RESULT_SCHEMA),
            )

    parsed_df = materialize_as_table(parse_pages(pages, url, html), codec="zstd")
    pruning_df = materialize_as_table(
        build_page_trees(parsed_df).select(
            "layout", prune_trees("tree").alias("verdict")
        )
    )
    blocks_df = parsed_df.select(
        "page", "layout", "blocks", col("_metadata.row_index").alias("row")
    )
    joined_df = lookup_join(blocks_df, pruning_df, ["layout"], salt_by=["row"])
    page_with_text = col("page").withField(
        "text", array_join(F.filter("blocks", _is_main_content)["text"], "\n")
    )
    return joined_df.select(page_with_text.alias("page")).select("page.*")
