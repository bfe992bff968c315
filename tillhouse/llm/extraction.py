"""Extract the main text of web pages by comparing pages from the same host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import group_without_coalescing
from tillhouse.llm.layouts import (
    ALIGNED_SLOT_TYPE,
    PARSED_PAGE_TYPE,
    SlotClassification,
    apply_verdicts,
    merge_outlines,
    place_layouts,
    read_pages,
)
from tillhouse.llm.wrappers import (
    CONSTANT_TEXT_THRESHOLD,
    MIN_NEW_CONTENT_RATIO,
    LINK_DENSITY_THRESHOLD,
    TEMPLATE_THRESHOLD,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.sources.folders import materialise, materialise_result

# One page per layout is aligned, in groups of about this many pages, or fewer if their outlines are large.
PAGES_PER_GROUP = 48
BYTES_PER_GROUP = 4 << 20

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame, pages_per_group: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each ``(page_id, url, html)`` row.

    Pages from the same host are aligned by simple tree matching. Nodes whose text is constant across pages form the
    site template; variable slots are content, unless the markup identifies them as boilerplate such as menus, adverts
    or comments. Blocks are joined in document order with a blank line between them, with character references decoded
    and whitespace within each block collapsed to a single space.

    One wrapper is induced per host, and text frequencies are counted over all the host's pages. Only distinct layouts
    are aligned, in groups whose wrappers are then merged, so large hosts do not limit parallelism. Each page is
    parsed once.

    Null or empty html produces empty text. A page with no host, or the only page on its host, is classified from its
    own markup. Repeated rows are each returned with their text, and duplicate pages count once. Null ids are passed
    through. Other columns are ignored.
    """
    url_host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    fallback_host = F.expr("concat('/', sha2(coalesce(html, ''), 256))")
    with_host = pages.select(
        "page_id", "url", F.coalesce(url_host, fallback_host).alias("host"), "html"
    )
    parsed = with_host.mapInArrow(
        read_pages,
        StructType(
            [*with_host.drop("html").schema, *from_arrow_type(PARSED_PAGE_TYPE)]
        ),
    )
    parsed = materialise(parsed, "pages")
    classifications = materialise_result(
        pages.sparkSession,
        lambda: _classify_layout_slots(parsed, pages_per_group),
        "verdicts",
    )

    classified = lookup(
        parsed.withColumn("draw", F.xxhash64("page_id", "url", "page")),
        classifications,
        "layout",
        "draw",
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    extracted = classified.select("page_id", "url", "tree", "verdicts").mapInArrow(
        apply_verdicts, schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _classify_layout_slots(pages: DataFrame, pages_per_group: int) -> DataFrame:
    """Return the slot classifications (``verdicts``) for each ``layout`` as a JSON array ordered by position."""
    layouts = _assign_layout_groups(pages, pages_per_group)
    wrappers = _induce_wrappers(layouts, max(pages_per_group, 2))
    replicated_wrappers = wrappers.selectExpr(
        "host", "outline", "explode(sequence(0L, groups - 1)) AS group"
    )
    cogrouped = group_without_coalescing(layouts, "host", "group").cogroup(
        group_without_coalescing(replicated_wrappers, "host", "group")
    )
    aligned_slots = materialise(
        cogrouped.applyInArrow(place_layouts, from_arrow_type(ALIGNED_SLOT_TYPE)),
        "places",
    )

    classifications = _classify_slots(
        _count_slot_texts(_deduplicate_pages(pages), aligned_slots), aligned_slots
    )
    classified = lookup(aligned_slots, classifications, "slot", "layout").withColumn(
        "verdict", F.struct(*SlotClassification._fields)
    )
    return _collect_by_layout(classified, "verdict").select(
        "layout", F.to_json("verdicts").alias("verdicts")
    )


def _assign_layout_groups(pages: DataFrame, layouts_per_group: int) -> DataFrame:
    """Return each distinct layout with its ``group``, its host's number of ``groups`` and its ``own_labels``.

    ``own_labels`` are the labels that appear in no other layout on the same host.
    """
    layouts = materialise(
        pages.select("host", "layout", "outline", "labels").distinct(), "layouts"
    )
    by_label = layouts.select(
        "host", "layout", F.explode("labels").alias("label")
    ).groupBy("host", "label")
    unique_labels = by_label.agg(
        F.min("layout").alias("layout"), F.count("*").alias("layouts")
    ).where("layouts = 1")
    unique_labels = unique_labels.groupBy("layout").agg(
        F.collect_list("label").alias("own_labels")
    )

    group_fraction = F.greatest(
        F.octet_length("outline") / BYTES_PER_GROUP, F.lit(1 / layouts_per_group)
    ).cast("decimal(20, 9)")
    group_counts = materialise(
        layouts.groupBy("host").agg(
            F.ceil(F.sum(group_fraction)).cast("long").alias("groups")
        ),
        "hosts",
    )
    enriched_layouts = lookup(
        layouts.drop("labels"), group_counts, "host", "layout"
    ).join(unique_labels, "layout", "left")
    return materialise(
        enriched_layouts.withColumn("group", F.pmod(F.xxhash64("layout"), "groups")),
        "layouts",
    )


def _induce_wrappers(layouts: DataFrame, fan_in: int) -> DataFrame:
    """Build each host's wrapper ``outline``, merging partial wrappers ``fan_in`` at a time until one remains."""
    completed = []
    pending = layouts.withColumn("parts", F.col("groups"))
    schema = "host string, groups long, parts long, group long, outline string"
    while True:
        merged = materialise(
            group_without_coalescing(pending, "host", "group").applyInArrow(
                merge_outlines, schema
            ),
            "wrappers",
        )
        completed.append(merged.where("parts = 1"))
        pending = merged.where("parts > 1").selectExpr(
            "host",
            "groups",
            f"(parts - 1) DIV {fan_in} + 1 AS parts",
            f"group DIV {fan_in} AS group",
            "outline",
            "CAST(NULL AS array<string>) AS own_labels",
        )
        if pending.isEmpty():
            return union_all(completed)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop exact duplicates and near-duplicates of earlier pages on the same host, in fingerprint order."""
    blocks = pages.select("host", "page", F.inline("blocks"))
    first_occurrences = blocks.groupBy("host", "text", "length").agg(
        F.min("page").alias("page")
    )
    new_char_counts = first_occurrences.groupBy("host", "page").agg(
        F.sum("length").alias("new_chars")
    )
    distinct_pages = pages.select(
        "host", "page", "layout", "own_chars", "blocks"
    ).distinct()
    return distinct_pages.join(new_char_counts.hint("merge"), ["host", "page"]).where(
        F.col("new_chars") >= MIN_NEW_CONTENT_RATIO * distinct_pages.own_chars
    )


def _count_slot_texts(pages: DataFrame, aligned_slots: DataFrame) -> DataFrame:
    """Count the ``pages`` where each ``text`` appears in each ``slot``, and those where it is the slot's first text."""
    layout_slots = materialise(_collect_by_layout(aligned_slots, "slot"), "slots")
    blocks = lookup(pages, layout_slots, "layout", "page").select(
        "slots", F.inline("blocks")
    )
    text_counts = blocks.groupBy(F.expr("slots[place] AS slot"), "text", "length").agg(
        F.count("*").alias("pages"),
        F.count_if("opens").alias("opened"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    return materialise(text_counts, "texts")


def _classify_slots(text_counts: DataFrame, aligned_slots: DataFrame) -> DataFrame:
    """Compute the ``SlotClassification`` fields for each ``slot``, using the same rules as ``Slot.judge``."""
    weight = F.sum(F.col("length") * F.col("pages"))
    totals = text_counts.groupBy("slot").agg(
        F.sum("opened").alias("filled"),
        weight.alias("weight"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    totals = materialise(totals, "totals")
    recurring_texts = lookup(
        text_counts.where("pages >= 2"), totals.select("slot", "filled"), "slot", "text"
    )
    constants = recurring_texts.where(
        F.col("pages") >= CONSTANT_TEXT_THRESHOLD * F.col("filled")
    ).groupBy("slot")
    constants = constants.agg(
        F.collect_list("text").alias("constants"), weight.alias("recurring")
    )

    slots = aligned_slots.select("slot", "above", "in_headline").distinct()
    slots = (
        slots.join(totals, "slot", "left")
        .join(constants, "slot", "left")
        .fillna(0)
        .withColumns(
            {
                "is_template": F.col("recurring")
                > TEMPLATE_THRESHOLD * F.col("weight"),
                "is_links": F.col("linked") > LINK_DENSITY_THRESHOLD * F.col("chars"),
                "constants": F.coalesce("constants", F.array()),
            }
        )
    )
    slots = materialise(slots.withColumnRenamed("filled", "pages"), "slots")
    slot_ancestors = slots.withColumn(
        "holder", F.explode(F.array_append("above", F.col("slot")))
    )
    subtree_stats = slot_ancestors.groupBy("holder").agg(
        F.expr(
            "sum(if(is_template, 0, greatest(chars - linked - recurring, 0))) AS varying_chars"
        ),
        F.expr(
            "bool_or(in_headline AND NOT is_template AND holder != slot) AS has_headline"
        ),
    )
    classified = slots.join(subtree_stats.withColumnRenamed("holder", "slot"), "slot")
    return materialise(classified.select("slot", *SlotClassification._fields), "slots")


def _collect_by_layout(aligned_slots: DataFrame, column: str) -> DataFrame:
    """Collect ``column`` for each ``layout`` into an array named ``<column>s``, ordered by position."""
    sorted_entries = F.array_sort(F.collect_list(F.struct("place", column)))
    return aligned_slots.groupBy("layout").agg(
        sorted_entries[column].alias(f"{column}s")
    )
