"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, the hashes are counted per host, and the subtrees that recur across
many of the host's pages are removed (Gibson, Punera and Tomkins, "The volume and evolution of web page
templates", 2005). Frequency counts cannot detect boilerplate that varies between pages, such as rotating
adverts and reader comments, or the template of a single-page host, so the remaining blocks are also
filtered using the page's own markup.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.llm.batches import SLICE_BYTES, map_batches, slices
from tablewarden.llm.corpus import encode_utf8
from tablewarden.llm.markup import PageOutline
from tablewarden.operators.skew import skew_join
from tablewarden.runtime.scratch import Scratch, materialize

type Recurrence = Mapping[str, tuple[int, float]]

# Minimum number and fraction of a host's distinct pages that must contain a subtree for it to count as template.
# A subtree that meets the threshold for its role is removed regardless of position. The "frame" fraction also
# bounds a host's list of boilerplate hashes to 100 times its average number of subtrees per page.
# The thresholds by position ("place") detect section templates, however small the section is within the host.
# Articles can legitimately share sentences, so these thresholds never remove a paragraph surrounded by
# page-specific text or an item from a list or table, and are stricter for paragraphs in an <article>.
RECURRENCE_THRESHOLDS = {
    "frame": (2, 0.01),
    "box": (3, 0.5),
    "prose": (8, 2 / 3),
    "apart": (8, 0.0),
    "flow": (8, 0.0),
    "article": (16, 0.25),
}

# Text that recurs in fewer distinct articles than this is treated as a republished article.
MIN_ARTICLES = 3

# Maximum fraction of a near-duplicate's text that may differ, with a shared headline and with no headline.
MAX_EDITED_UNDER_HEADLINE = 0.5
MAX_EDITED = 0.05

# A marked-up article without a headline must contain this fraction of the page's text to be used as the main text.
MIN_ARTICLE_SHARE = 1 / 3

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
SUBTREE_KEYS = ["host", "hash", "role"]
OUTLINE_SCHEMA = (
    "blocks array<struct<text: string, in_article: boolean, headline: boolean, frame: boolean>>, "
    "subtrees array<struct<hash: bigint, role: string, first: int, end: int, "
    "place: string, parent_first: int, parent_end: int>>"
)


def extract_main_text(
    pages_df: DataFrame, thresholds: Recurrence = RECURRENCE_THRESHOLDS
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, template_blocks)`` for each ``(page_id, url, html)`` row.

    The text consists of the remaining blocks in page order, one per line, with character references decoded
    and whitespace collapsed. ``template_blocks`` counts the blocks removed as part of the host's template.

    Null or empty HTML produces empty text, and long pages are not truncated. A page whose URL is null or
    has no host has no template. Pages with identical content are counted once, and an article shared only by
    near-duplicates is kept, so duplicates never cause each other's removal. Text that recurs across distinct
    articles is removed from all of them, however short they are. Each input row produces one output row
    regardless of id, other columns are ignored, and empty input produces empty output.
    """
    outlines_df = materialize(
        parse_page_outlines(pages_df).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        compression="zstd",
    )
    with Scratch(pages_df.sparkSession) as scratch:
        counts_df = find_recurring_subtrees(outlines_df)
        boilerplate_df = scratch.keep(_find_site_boilerplate(counts_df, thresholds))
        candidates_df = materialize(
            _find_template_candidates(outlines_df, counts_df, thresholds)
        )
        page_candidates_df = scratch.keep(
            _group_candidates_by_page(
                _filter_cross_article_candidates(candidates_df, outlines_df)
            )
        )
    joined_df = skew_join(outlines_df, boilerplate_df, ["host"], "left").join(
        page_candidates_df, "row", "left"
    )
    boilerplate_subtrees = F.expr(
        "filter(subtrees, tree -> tree.role = 'frame' AND array_contains(frames, tree.hash))"
    )
    flagged_df = joined_df.withColumn(
        "blocks",
        _evaluate_once(
            F.struct(
                boilerplate_subtrees.alias("frames"),
                _unmarked_template_subtrees().alias("others"),
            ),
            _flag_template,
        ),
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~block["frame"] & ~block["template"]
    )
    extracted_df = flagged_df.withColumn(
        "text", _evaluate_once(content_blocks, _article_text)
    )
    template_count_expr = (
        "size(filter(blocks, block -> block.template)) AS template_blocks"
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", template_count_expr
    )


def parse_page_outlines(pages_df: DataFrame) -> DataFrame:
    """Parse each page into its ``host``, its ``PageOutline`` blocks and subtrees, and a ``content`` hash."""
    field_types = {
        field.name: field.type
        for field in to_arrow_schema(StructType.fromDDL(OUTLINE_SCHEMA))
    }

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slices(
            pc.binary_length(batch["html"]).to_numpy(), SLICE_BYTES
        ):
            outlines = [
                PageOutline(html.decode(errors="replace"))
                for html in batch["html"][row_slice].to_pylist()
            ]
            columns = {
                name: pa.array([getattr(outline, name) for outline in outlines], dtype)
                for name, dtype in field_types.items()
            }
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"][row_slice],
                    "url": batch["url"][row_slice],
                    **columns,
                }
            )

    input_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        encode_utf8("html").alias("html"),
    )
    host = F.nullif(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    content_hash = F.xxhash64(F.filter("blocks", lambda block: ~block["frame"])["text"])
    outlines_df = map_batches(
        input_df, parse_batch, f"page_id bigint, url string, {OUTLINE_SCHEMA}"
    )
    return outlines_df.withColumns({"host": host, "content": content_hash})


def find_recurring_subtrees(outlines_df: DataFrame) -> DataFrame:
    """Return ``(host, hash, role, pages, host_pages)`` for each subtree found on multiple distinct pages of a host."""
    pages_df = outlines_df.where("host IS NOT NULL")
    with Scratch(outlines_df.sparkSession) as scratch:
        host_counts_df = materialize(
            pages_df.groupBy("host").agg(
                F.count_distinct("content").alias("host_pages")
            )
        )
        occurrences_df = pages_df.select("host", "content", F.inline("subtrees"))
        subtree_counts_df = occurrences_df.groupBy(*SUBTREE_KEYS).agg(
            F.count_distinct("content").alias("pages")
        )
        return scratch.keep(
            skew_join(
                materialize(subtree_counts_df.where("pages > 1")),
                host_counts_df,
                ["host"],
            )
        )


def _meets_threshold(name: Column, thresholds: Recurrence) -> Column:
    required_pages = [
        F.when(
            name == category,
            F.greatest(F.lit(min_count), min_fraction * F.col("host_pages")),
        )
        for category, (min_count, min_fraction) in thresholds.items()
    ]
    return F.coalesce(F.col("pages") >= F.coalesce(*required_pages), F.lit(False))


def _find_site_boilerplate(counts_df: DataFrame, thresholds: Recurrence) -> DataFrame:
    """Return ``(host, frames)``: the hashes of template subtrees whose markup also identifies them as boilerplate."""
    boilerplate_df = counts_df.where(
        (F.col("role") == "frame") & _meets_threshold(F.col("role"), thresholds)
    )
    return boilerplate_df.groupBy("host").agg(F.collect_list("hash").alias("frames"))


def _find_template_candidates(
    outlines_df: DataFrame, counts_df: DataFrame, thresholds: Recurrence
) -> DataFrame:
    """Return each occurrence of a subtree that meets a threshold but is not marked up as boilerplate.

    Their number per host is unbounded, so they are joined rather than collected into a per-host array.
    """
    meets_role = _meets_threshold(F.col("role"), thresholds)
    meets_position = _meets_threshold(F.col("place"), thresholds)
    meets_any_position = F.exists(
        F.lit(["apart", "flow", "article", "item"]),
        lambda position: _meets_threshold(position, thresholds),
    )
    frequent_df = materialize(
        counts_df.where((F.col("role") != "frame") & (meets_role | meets_any_position))
    )
    occurrences_df = (
        outlines_df.where("host IS NOT NULL")
        .select("row", "host", F.inline("subtrees"))
        .where("role != 'frame'")
    )
    joined_df = skew_join(occurrences_df, frequent_df, SUBTREE_KEYS)
    removable_anywhere = meets_role | (F.col("place") == "apart")
    return (
        joined_df.where(meets_role | meets_position)
        .withColumn("anywhere", removable_anywhere)
        .drop("place", "pages", "host_pages")
    )


def _group_candidates_by_page(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.groupBy("row").agg(
        F.collect_list(F.struct(*candidates_df.drop("row", "host").columns)).alias(
            "suspects"
        )
    )


def _filter_cross_article_candidates(
    candidates_df: DataFrame, outlines_df: DataFrame
) -> DataFrame:
    """Keep the candidates that recur across distinct articles or only occur outside the marked-up article."""
    pages_df = outlines_df.join(
        materialize(_group_candidates_by_page(candidates_df)), "row"
    )
    blocks = F.transform(
        "blocks",
        lambda block, index: block.withField(
            "shared", _covers_block(F.col("suspects"), index)
        ),
    )
    has_article = F.exists(
        "blocks", lambda block: block["in_article"] & ~block["frame"]
    )
    article_blocks = _evaluate_once(
        has_article,
        lambda article_only: F.filter(
            blocks,
            lambda block: ~block["frame"] & (block["in_article"] | ~article_only),
        ),
    )

    def annotate_candidates(page: Column) -> Column:
        def annotate_subtree(subtree: Column) -> Column:
            subtree_blocks = F.slice(
                "blocks", subtree["first"] + 1, subtree["end"] - subtree["first"]
            )
            is_outside_article = page["marked"] & ~F.array_contains(
                subtree_blocks["in_article"], True
            )
            return subtree.withField("article", page["key"]).withField(
                "outside", is_outside_article
            )

        return F.transform("suspects", annotate_subtree)

    occurrences = _evaluate_once(
        F.struct(
            _evaluate_once(article_blocks, _article_key).alias("key"),
            has_article.alias("marked"),
        ),
        annotate_candidates,
    )
    is_template = (F.count_distinct("article") >= MIN_ARTICLES) | F.bool_and("outside")
    flagged_df = (
        pages_df.select("host", F.inline(occurrences))
        .groupBy(*SUBTREE_KEYS)
        .agg(is_template.alias("template"))
    )
    return skew_join(
        candidates_df,
        materialize(flagged_df.where("template").select(*SUBTREE_KEYS)),
        SUBTREE_KEYS,
        "left_semi",
    )


def _article_key(blocks: Column) -> Column:
    """Return a hash of the headline and longest shared block for near-duplicates, or the ``content`` hash otherwise."""
    shared_blocks = F.filter(blocks, lambda block: block["shared"])
    unique_blocks = F.filter(blocks, lambda block: ~block["shared"])
    headlines = F.filter(
        shared_blocks, lambda block: block["headline"] & block["in_article"]
    )["text"]
    max_edit_ratio = F.when(
        F.array_contains(unique_blocks["headline"], True), 0.0
    ).when(F.size(headlines) > 0, MAX_EDITED_UNDER_HEADLINE)
    edited_bytes = _total_text_bytes(
        F.filter(unique_blocks, lambda block: ~block["headline"])
    )
    longest_block = F.array_max(
        F.transform(
            shared_blocks,
            lambda block: F.struct(F.octet_length(block["text"]), block["text"]),
        )
    )
    is_near_duplicate = edited_bytes <= max_edit_ratio.otherwise(
        MAX_EDITED
    ) * _total_text_bytes(blocks)
    return F.when(is_near_duplicate, F.xxhash64(headlines, longest_block)).otherwise(
        F.col("content")
    )


def _unmarked_template_subtrees() -> Column:
    """Return a page's template candidates, excluding those surrounded by page-specific text within their parent.

    Candidates flagged ``anywhere`` are always included.
    """

    def get_content_index(block: Column, index: Column) -> Column:
        return F.when(
            ~block["frame"]
            & ~block["headline"]
            & ~_covers_block(F.col("suspects"), index),
            index,
        )

    def filter_candidates(content_indices: Column) -> Column:
        def has_content_in_range(start: Column, end: Column) -> Column:
            return F.exists(
                content_indices, lambda index: (start <= index) & (index < end)
            )

        def is_surrounded_by_content(subtree: Column) -> Column:
            return has_content_in_range(
                subtree["parent_first"], subtree["first"]
            ) & has_content_in_range(subtree["end"], subtree["parent_end"])

        return F.filter(
            "suspects",
            lambda subtree: subtree["anywhere"] | ~is_surrounded_by_content(subtree),
        )

    return F.when(
        F.isnotnull("suspects"),
        _evaluate_once(
            F.filter(F.transform("blocks", get_content_index), F.isnotnull),
            filter_candidates,
        ),
    )


def _covers_block(subtrees: Column, index: Column) -> Column:
    return F.coalesce(
        F.exists(
            subtrees,
            lambda subtree: (subtree["first"] <= index) & (index < subtree["end"]),
        ),
        F.lit(False),
    )


def _flag_template(template: Column) -> Column:
    def flag_block(block: Column, index: Column) -> Column:
        return block.withField(
            "template",
            _covers_block(template["frames"], index)
            | _covers_block(template["others"], index),
        )

    return F.transform("blocks", flag_block)


def _article_text(blocks: Column) -> Column:
    """Return the marked-up article's text if it has a headline or enough text, otherwise the text of all ``blocks``."""
    article_blocks = F.filter(blocks, lambda block: block["in_article"])
    is_main_content = F.array_contains(article_blocks["headline"], True) | (
        _total_text_bytes(article_blocks)
        >= MIN_ARTICLE_SHARE * _total_text_bytes(blocks)
    )
    return F.array_join(
        F.when(is_main_content, article_blocks).otherwise(blocks)["text"], "\n"
    )


def _total_text_bytes(blocks: Column) -> Column:
    return F.aggregate(
        blocks, F.lit(0), lambda acc, block: acc + F.octet_length(block["text"])
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
