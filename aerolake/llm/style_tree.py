"""Extract the main text of web pages using a style tree per site (Yi, Liu and Li, 2003).

All pages from a host are merged into one tree whose nodes are layout box paths. The tree is stored
as a table of counts, so no task has to hold an entire site. A node's importance reflects how much
its child layout and its text vary across pages, both measured by entropy.

Variation alone would keep reader comments and rotating adverts, and gives no signal for single-page
sites. Links and elements marked up as boilerplate are therefore down-weighted, and text is only
extracted from the subtree that contains the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)

from aerolake.llm.markup import TextBlock, LayoutBox, parse_text_blocks, signed_hash
from aerolake.llm.steps import salted_join, store
from aerolake.llm.text import slice_batches

_CONTENT_TYPE = pa.struct({"feature": pa.int64(), "chars": pa.int32()})
_NODE_TYPE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "content": pa.list_(_CONTENT_TYPE)}
)
_OUTLINE_SCHEMA = """page_id long, digest long, nodes array<struct<
    node: long, style: long, content: array<struct<feature: long, chars: int>>>>"""

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"

# Importance multiplier for boxes marked up as boilerplate.
_BOILERPLATE_WEIGHT = 0.1

# Per-character score added when locating the article, since importance may be 0 everywhere.
_BASE_SCORE = 0.05

# Layout variation with unchanged text is weaker evidence than text variation.
_PRESENTATION_WEIGHT = 0.5


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, template_pages: int = 8
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, one text block per line.

    Nodes whose importance (0 to 1) is below ``threshold`` are dropped. Text that appears on
    ``template_pages`` distinct pages of a site counts fully as template, regardless of site size.
    An article that would be removed entirely is kept, so republished articles are not lost.

    Null or empty ``html`` yields empty text, and there is no limit on page length or depth.
    A page without a host is treated as its own site. Pages with identical text count once in the
    tree, but each row still gets a result. Empty input yields empty output.
    Rows with a null id are dropped, and other columns are ignored.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages = pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        "url",
        coalesce(host, concat(lit("#"), "page_id")).alias("site"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("text"),
    )
    outlines = store(pages.drop("url").mapInArrow(_extract_outlines, _OUTLINE_SCHEMA))
    tree = store(_build_style_tree(outlines, template_pages))

    page_nodes = outlines.select("page_id", explode("nodes.node").alias("node"))
    scored_pages = salted_join(
        page_nodes, tree, ["node"], size="visits", salt="page_id"
    ).groupBy("page_id")
    scored_pages = scored_pages.agg(
        collect_set(struct("node", "importance")).alias("ratings")
    )
    compressed_pages = pages.mapInArrow(_compress_pages, pages.schema)
    scored_pages = compressed_pages.join(
        scored_pages.hint("shuffle_hash"), "page_id", "left"
    )
    return scored_pages.mapInArrow(
        lambda batches: _prune_pages(batches, threshold),
        "page_id long, url string, text string",
    )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's text-bearing nodes, with hashes of their child layout and text blocks."""
    for batch in slice_batches(batches):
        digests, outlines = [], []
        for site, html in zip(batch["site"].to_pylist(), batch["text"].to_pylist()):
            digest, styles, contents = signed_hash(site), {}, defaultdict(dict)
            for box, text, _ in parse_text_blocks(html.decode(errors="replace"), site):
                if box.node not in styles:
                    styles[box.node] = signed_hash(str(list(box.children.items())))
                contents[box.node][signed_hash(text)] = len(text)
                digest = signed_hash(text, digest ^ box.node)
            digests.append(digest)
            outlines.append(
                [(n, style, list(contents[n].items())) for n, style in styles.items()]
            )
        nodes = pa.array(outlines, pa.list_(_NODE_TYPE))
        yield pa.record_batch(
            {"page_id": batch["page_id"], "digest": digests, "nodes": nodes}
        )


def _build_style_tree(outlines: DataFrame, template_pages: int) -> DataFrame:
    """Compute ``importance`` and ``visits`` for nodes that appear on multiple pages.

    Other nodes are omitted and default to importance 1.
    """
    distinct_pages = outlines.groupBy("digest").agg(
        first("nodes").alias("nodes"), count("*").alias("copies")
    )
    # Styles are counted alongside text blocks and are distinguished by chars == 0.
    style = struct(col("style").alias("feature"), lit(0).alias("chars"))
    features = distinct_pages.select("copies", inline("nodes"))
    features = features.select("node", "copies", inline(array_append("content", style)))
    counts = features.groupBy("node", "feature", "chars").agg(
        count("*").alias("seen"), F.sum("copies").alias("copies")
    )

    def sum_over_styles(value: Column) -> Column:
        return F.sum(when(col("chars") == 0, value))

    page_count = col("seen")
    total_chars = col("seen") * col("chars")
    log_frequency = log(least(page_count, lit(template_pages)))
    nodes = counts.groupBy("node").agg(
        sum_over_styles(col("copies")).alias("visits"),
        sum_over_styles(page_count).alias("pages"),
        (
            sum_over_styles(page_count * log(page_count)) / sum_over_styles(page_count)
        ).alias("style_spread"),
        (F.sum(total_chars * log_frequency) / F.sum(total_chars)).alias(
            "content_spread"
        ),
    )
    style_entropy = 1 - col("style_spread") / log("pages")
    content_entropy = 1 - col("content_spread") / log(
        least("pages", lit(template_pages))
    )
    importance = 1 - (1 - _PRESENTATION_WEIGHT * style_entropy) * (1 - content_entropy)
    return nodes.filter(col("pages") > 1).select(
        "node", "visits", importance.alias("importance")
    )


def _compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress pages before their only shuffle; zstd saves far more than the fast shuffle codec."""
    compress = zstandard.ZstdCompressor(3).compress
    for batch in slice_batches(batches):
        compressed = pa.array(
            [compress(html) for html in batch["text"].to_pylist()], pa.binary()
        )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", compressed)


def _prune_pages(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in slice_batches(batches):
        texts = []
        for page in batch.select(["site", "text", "ratings"]).to_pylist():
            blocks = parse_text_blocks(
                decompress(page["text"]).decode(errors="replace"), page["site"]
            )
            node_scores = {
                entry["node"]: entry["importance"] for entry in page["ratings"] or ()
            }
            texts.append(
                "\n".join(_select_important_text(blocks, node_scores, threshold))
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_important_text(
    blocks: list[TextBlock], node_scores: dict[int, float], threshold: float
) -> list[str]:
    chars, non_link_chars = Counter(), Counter()
    for box, text, link_chars in blocks:
        chars[box] += len(text)
        non_link_chars[box] += len(text) - link_chars
    weights = {
        box: _BOILERPLATE_WEIGHT if box.chrome else non_link_chars[box] / chars[box]
        for box in chars
    }
    importance = {
        box: _variation(box, node_scores) * weight for box, weight in weights.items()
    }
    candidates = [box for box in chars if not box.chrome]
    main_box = _find_main_content_box(
        {box: (importance[box] + _BASE_SCORE) * chars[box] for box in candidates}
    )
    content_boxes = [box for box in chars if not main_box or main_box.holds(box)]
    selected = {box for box in content_boxes if importance[box] >= threshold}
    if not selected:
        char_cutoff = (
            0
            if main_box and main_box.article
            else sum(non_link_chars[box] for box in candidates) / 2
        )
        selected = {
            box
            for box in content_boxes
            if weights[box] >= threshold and non_link_chars[box] > char_cutoff
        }
    return [text for box, text, _ in blocks if box in selected]


def _variation(box: LayoutBox, node_scores: dict[int, float]) -> float:
    """Return the box's variation score. Lists in a marked-up article score 1 even if repeated."""
    return 1.0 if box.is_list and box.article else node_scores.get(box.node, 1.0)


def _find_main_content_box(scores: dict[LayoutBox, float]) -> LayoutBox | None:
    """Return the marked-up article, or the smallest box with the headline and top-scoring box."""
    best_box = max(scores, key=scores.get, default=None)
    main_box = max(
        (box for box in scores if box.has_headline), key=scores.get, default=None
    )
    for box in filter(None, (main_box, best_box)):
        if box.article:
            return box.article
    while main_box and not main_box.holds(best_box):
        main_box = main_box.parent
    return main_box
