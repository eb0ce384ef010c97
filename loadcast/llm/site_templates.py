"""Extract the main text of web pages by removing site templates.

Every element subtree is hashed and counted per host, and recurring subtrees are removed. This
detects menus and notices regardless of how they are named. Boilerplate that varies by page, such
as reader comments, does not recur, so the remaining blocks are also filtered by their markup.

Pages are parsed once. Counting and removal run as Spark expressions over the materialized outlines.
"""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
)
from xxhash import xxh3_64_digest

from loadcast.llm.arrays import rebatch_by_text_size
from loadcast.llm.html_outline import Outline, is_prose
from loadcast.llm.tasks import Batches, Columns, map_batches, stored, to_utf8_bytes
from loadcast.operators.joins import skew_join, lookup_join
from loadcast.sources.scratch import frees_scratch

MIN_PAGES = 3
BOILERPLATE_SHARE = 0.01
PROSE_SHARE = 0.8

_SLICE_BYTES = 1 << 20
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_OUTLINE_SCHEMA = """page_id long, url string, story long, blocks array<struct<text: string, is_furniture: boolean>>,
    subtrees array<struct<hash: long, first: int, end: int, is_prose: boolean>>"""


@frees_scratch
def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    box_share: float = BOILERPLATE_SHARE,
    prose_share: float = PROSE_SHARE,
) -> DataFrame:
    """Return the main ``text`` and the number of ``template_blocks`` removed for each page.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. A subtree is part of the template if
    it appears on at least ``min_pages`` of its host's pages and on at least ``box_share`` of them.
    Because articles quote each other, the ``prose_share`` threshold applies instead to paragraphs,
    headings, subtrees holding most of a page's text and content inside an explicitly marked article.
    Pages with the same article text are counted once.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null, empty or textless ``html`` produces an empty text. Template removal is skipped for pages
    without a host. Duplicate rows are preserved, and other columns are ignored.
    """
    outlines = stored(extract_page_outlines(pages))
    templates = stored(find_templates(outlines, min_pages, box_share, prose_share))
    template_hashes = array_intersect(
        coalesce("templates", array().cast("array<long>")), "subtrees.hash"
    )
    template_subtrees = F.filter(
        "subtrees", lambda subtree: array_contains("recurring", subtree["hash"])
    )
    template_indices = flatten(
        transform(
            template_subtrees,
            lambda subtree: sequence(subtree["first"], subtree["end"] - 1),
        )
    )
    remaining_indices = array_except(
        transform("blocks", lambda _, i: i), template_indices
    )
    content_blocks = F.filter(
        transform("left", lambda i: get("blocks", i)),
        lambda block: ~block["is_furniture"],
    )
    # Exploding a one-element array stops the optimizer from inlining the expression into the higher-order functions.
    return (
        skew_join(outlines, templates, "host", "left")
        .withColumn("recurring", explode(array(template_hashes)))
        .withColumn("left", remaining_indices)
        .select(
            "page_id",
            "url",
            array_join(content_blocks["text"], " ").alias("text"),
            (size("blocks") - size("left")).alias("template_blocks"),
        )
    )


def extract_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into ``host``, text ``blocks``, ``subtrees`` and ``story`` (a hash of the candidate article)."""

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES, "html"):
            parsed = [
                _parse_outline(html.decode(errors="replace"))
                for html in batch["html"].to_pylist()
            ]
            columns = dict(
                zip(
                    ("story", "blocks", "subtrees"),
                    zip(*parsed, strict=True),
                    strict=True,
                )
            )
            yield {"page_id": batch["page_id"], "url": batch["url"], **columns}

    outlines = map_batches(
        pages.select("page_id", "url", to_utf8_bytes("html")),
        parse_batches,
        _OUTLINE_SCHEMA,
    )
    return outlines.withColumn(
        "host", nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    )


def find_templates(
    outlines: DataFrame, min_pages: int, box_share: float, prose_share: float
) -> DataFrame:
    """Collect each ``host``'s template subtree hashes into a ``templates`` array.

    The array size is bounded by the host's mean number of subtrees per page divided by ``box_share``.
    """
    outlines_with_host = outlines.dropna(subset="host")
    page_counts = outlines_with_host.groupBy("host").agg(
        count_distinct("story").alias("host_pages")
    )
    recurring_subtrees = (
        outlines_with_host.select("host", "story", inline("subtrees"))
        .groupBy("host", "hash")
        .agg(
            count_distinct("story").alias("pages"),
            bool_or("is_prose").alias("is_prose"),
        )
        .where(col("pages") >= min_pages)
    )
    page_threshold = when(col("is_prose"), prose_share).otherwise(box_share) * col(
        "host_pages"
    )
    templates = lookup_join(recurring_subtrees, page_counts, "host").where(
        col("pages") >= page_threshold
    )
    return templates.groupBy("host").agg(collect_list("hash").alias("templates"))


def _parse_outline(html: str) -> tuple[int, list[tuple], list[tuple]]:
    outline = Outline(html)
    article_indices, has_article_markup = outline.article_blocks()
    blocks = [(text, i not in article_indices) for i, text in enumerate(outline.blocks)]
    offsets = [
        0,
        *accumulate(
            0 if is_boilerplate else len(text) for text, is_boilerplate in blocks
        ),
    ]
    subtrees = []
    for element in outline.elements:
        content_chars = offsets[element.end] - offsets[element.first]
        is_prose_subtree = content_chars > 0 and (
            has_article_markup or is_prose(element) or 2 * content_chars > offsets[-1]
        )
        subtrees.append(
            (
                _to_signed_int(element.digest),
                element.first,
                element.end,
                is_prose_subtree,
            )
        )
    article_text = " ".join(
        text for text, is_boilerplate in blocks if not is_boilerplate
    )
    return _to_signed_int(xxh3_64_digest(article_text.encode())), blocks, subtrees


def _to_signed_int(digest: bytes) -> int:
    return int.from_bytes(digest, signed=True)
