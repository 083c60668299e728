"""Main text extraction from web pages using per-host wrapper induction.

1. The most common DOM shapes of a host are aligned into a single tree of *slots*, called the *seed*.
2. Every page is aligned with the seed. An unmatched node gets a new slot under its parent's, so every node of every
   page has a slot. Spark measures how much each slot's text varies across the host.
3. The same statistics are computed per *layout*: pages with the same container structure, regardless of their text.
4. Slots that stay constant across articles are template. The remaining slots in the main region are content.
   Short repeated records after the article, such as comments, are down-weighted so they cannot outweigh it.

If a slot occurs on too few pages, extraction falls back to the markup alone. Pages are never grouped: a host of any
size contributes only counts, and each page is joined only to its host's most common slots and those of its layout.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.arrays import bounded_slices, map_chunks
from millrace.llm.dom import CONTAINER_TAGS, PROSE_TAGS, Node, Shape, match_trees, parse
from millrace.llm.frames import valid_utf8_text
from millrace.operators.keyed import top_per_group
from millrace.storage.scratch import materialize

_SEED_SHAPES, _SEED_SLOTS = 16, 1024
# Maximum number of slots joined to every page of a host. Overflow slots are joined only to the layouts that use them.
_SHARED_SLOTS = 1000
_MIN_PAGES = 3
# A slot with at least this many pages per distinct text, such as a rotating advert, also counts as constant.
_PAGES_PER_CONSTANT = 10
# Minimum mean record count for a list slot, and the article-to-record length ratio above which its records are short.
_LIST_RECORDS, _SHORT_RECORD_RATIO = 1.5, 3
# A text cannot identify an article if another text on the page has more than this many times its information score.
_INCIDENTAL_RATIO = 3
_LINE_LENGTH = 80
_CHUNK_BYTES = 1 << 21
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# A page summary without the text: its shape, plus each node's text hash, weight and record count in pre-order.
_COUNTS = pa.list_(pa.int32())
_OUTLINE = pa.struct(
    {
        "shape": pa.string(),
        "texts": pa.list_(pa.int64()),
        "weights": _COUNTS,
        "records": _COUNTS,
    }
)
_FILLED_SLOT = pa.struct(
    {
        "slot": pa.int64(),
        "parent": pa.int64(),
        "host_wide": pa.bool_(),
        "text": pa.int64(),
        "weight": pa.int32(),
        "records": pa.int32(),
    }
)
_FILLED_PAGE = pa.struct(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "layout": pa.int64(),
        "slots": pa.list_(_FILLED_SLOT),
    }
)


class SlotStats(NamedTuple):
    """A slot's page count, distinct text count, and mean weight and record count per page.

    Pages with the same article count once. ``one_offs`` is the number of texts that occur on only one page.
    """

    pages: int = 0
    texts: int = 0
    weight: float = 0.0
    records: float = 1.0
    one_offs: int = 0
    constant: bool = False


def induce_wrappers(
    pages_df: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its ``seed`` tree and slot statistics (``uses``), both as JSON.

    A host that exceeds the shared slot limit gets extra rows, each with the overflow ``uses`` of one ``layout``.

    Pages are deduplicated by article, ignoring menus, adverts and date lines, so that a duplicated article is not
    mistaken for template. Pages whose URL is null or has no host are skipped.
    """
    with_host_df = pages_df.select(
        _extract_host(url).alias("host"), valid_utf8_text(html).alias("html")
    ).where("host IS NOT NULL")
    outline = map_chunks(
        F.col("html"),
        partial(_map_array, _outline, _OUTLINE),
        from_arrow_type(_OUTLINE),
    )
    outlines_df = materialize(
        with_host_df.select("host", outline.alias("outline"))
        .select("host", "outline.*")
        .distinct()
    )
    shape_counts_df = outlines_df.groupBy("host", "shape").count()
    top_shapes_df = top_per_group(
        shape_counts_df, ["host"], [F.desc("count"), F.col("shape")], _SEED_SHAPES
    )
    ranked_shapes = F.array_sort(F.collect_list(F.struct("rank_no", "shape")))["shape"]
    host_shapes_df = top_shapes_df.groupBy("host").agg(ranked_shapes.alias("shapes"))
    seed = map_chunks(
        F.col("shapes"), partial(_map_array, _align_all, pa.string()), "string"
    )
    seeds_df = materialize(host_shapes_df.select("host", seed.alias("seed")))

    keyed_df = outlines_df.withColumn(
        "page", F.xxhash64("host", "shape", "texts", "weights")
    )
    page_slots_df = materialize(
        keyed_df.join(seeds_df, "host").mapInArrow(
            _fill_slots, from_arrow_type(_FILLED_PAGE)
        )
    )
    stats_df = materialize(_compute_slot_stats(page_slots_df))
    shared_df = materialize(
        top_per_group(
            stats_df, ["host"], [F.desc("pages"), F.col("slot")], _SHARED_SLOTS
        )
    )
    overflow_df = materialize(stats_df.join(shared_df, ["host", "slot"], "left_anti"))
    layout_slots_df = page_slots_df.select(
        "host", "layout", F.explode("slots.slot").alias("slot")
    ).join(overflow_df, ["host", "slot"])
    stats_json = F.to_json(
        F.map_from_entries(F.array_sort(F.collect_set(F.struct("slot", "use"))))
    ).alias("uses")
    host_wrappers_df = seeds_df.join(
        shared_df.groupBy("host").agg(stats_json), "host", "left"
    )
    return materialize(
        host_wrappers_df.unionByName(
            layout_slots_df.groupBy("host", "layout").agg(stats_json),
            allowMissingColumns=True,
        )
    )


def _identify_articles(page_slots_df: DataFrame) -> DataFrame:
    """Return, for each ``page``, the hash of the text that identifies its ``article``.

    Among texts with a high information score (length times the log of the slot's distinct text count), pick the one
    whose slot varies most. Date lines are too short to qualify, and adverts and about boxes vary too little. Long texts
    that vary within the layout take priority, since one layout's about box can share a slot with another's articles.
    """
    nodes_df = page_slots_df.select("host", "page", F.inline("slots")).where(
        "text IS NOT NULL"
    )
    nodes_df = nodes_df.where(F.col("host_wide") | (F.col("weight") > _LINE_LENGTH))
    cardinality_df = materialize(
        nodes_df.groupBy("host", "slot").agg(F.count_distinct("text").alias("texts"))
    )
    eligible_df = nodes_df.join(cardinality_df, ["host", "slot"]).where(
        F.col("host_wide") | (F.col("texts") >= _MIN_PAGES)
    )
    candidate = F.struct(
        "texts", (F.col("weight") * F.log("texts")).alias("information"), "text"
    )
    candidates_df = eligible_df.groupBy("page", "host_wide").agg(
        F.collect_list(candidate).alias("candidates"),
        F.max(candidate["information"]).alias("most"),
    )
    informative = F.filter(
        "candidates", lambda x: _INCIDENTAL_RATIO * x["information"] >= F.col("most")
    )
    return materialize(
        candidates_df.groupBy("page").agg(
            F.min_by(F.array_max(informative)["text"], "host_wide").alias("article")
        )
    )


def _compute_slot_stats(page_slots_df: DataFrame) -> DataFrame:
    """Compute ``use``, an array of the :class:`SlotStats` fields, for each recurring slot that has text.

    A template slot must occur on at least half the pages with its parent, so text shared by a few articles is kept.
    """
    slot_cols = ["host", "slot", "parent", "host_wide"]
    nodes_df = page_slots_df.join(_identify_articles(page_slots_df), "page").select(
        "host", "article", F.inline("slots")
    )
    per_article_df = nodes_df.groupBy(*slot_cols, "article").agg(
        F.min("text").alias("text"),
        F.max("weight").alias("weight"),
        F.max("records").alias("records"),
    )
    per_text_df = per_article_df.groupBy(*slot_cols, "text").agg(
        F.count("*").alias("pages"),
        F.sum("weight").alias("weight"),
        F.sum("records").alias("records"),
    )
    per_slot_df = per_text_df.groupBy(*slot_cols).agg(
        F.sum("pages").alias("pages"),
        F.count("*").alias("texts"),
        F.count_if(F.col("pages") == 1).alias("one_offs"),
        (F.count("text") > 0).alias("has_text"),
        *(
            (F.sum(metric) / F.sum("pages")).alias(metric)
            for metric in ("weight", "records")
        ),
    )
    recurring_df = materialize(per_slot_df.where(F.col("pages") >= _MIN_PAGES))
    parents_df = recurring_df.selectExpr(
        "host", "slot AS parent", "pages AS parent_pages"
    )
    is_frequent = 2 * F.col("pages") >= F.col("parent_pages")
    is_low_cardinality = F.col("texts") * _PAGES_PER_CONSTANT <= F.col("pages")
    is_constant = F.coalesce(
        is_frequent & ((F.col("texts") == 1) | is_low_cardinality), F.lit(False)
    )
    stats = F.array(
        "pages", "texts", "weight", "records", "one_offs", is_constant.cast("double")
    )
    text_slots_df = recurring_df.where("has_text").join(
        parents_df, ["host", "parent"], "left"
    )
    return text_slots_df.where(F.col("host_wide") | is_constant).select(
        "host", "slot", "pages", stats.alias("use")
    )


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, inducing wrappers from ``pages_df`` if none are given.

    The text is the article and its headline, excluding menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines (``<br>`` also ends a block). The text is never truncated.

    Null or empty HTML yields an empty string, and pages without a host are extracted without a wrapper. Duplicate rows
    and rows with null ids are preserved. Other columns are ignored, and empty input yields no rows.
    """
    wrappers_df = (
        induce_wrappers(pages_df, url, html) if wrappers_df is None else wrappers_df
    )
    with_host_df = pages_df.select(
        F.col(key).alias("page_id"),
        F.col(url).alias("url"),
        _extract_host(url).alias("host"),
        valid_utf8_text(html).alias("html"),
    )
    joined_df = with_host_df.join(
        wrappers_df.where("layout IS NULL").drop("layout"), "host", "left"
    )
    joined_df = _with_layout_stats(joined_df, wrappers_df.where("layout IS NOT NULL"))
    text = F.arrow_udf(_extract_texts, "string")("html", "seed", "uses", "further_uses")
    return joined_df.select("page_id", "url", text.alias("text"))


def _with_layout_stats(pages_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Join per-layout slot statistics to pages. If there are none, skip the extra parse needed to find each layout."""
    if layouts_df.isEmpty():
        return pages_df.withColumn("further_uses", F.lit(None).cast("string"))
    layout = map_chunks(
        F.col("html"), partial(_map_array, _read_layout, pa.int64()), "bigint"
    )
    layout_stats_df = layouts_df.selectExpr("host", "layout", "uses AS further_uses")
    return pages_df.withColumn("layout", layout).join(
        layout_stats_df, ["host", "layout"], "left"
    )


class Wrapper:
    """A host's slot tree and the statistics used to separate template from content."""

    def __init__(self, seed: str | None, *stats_json: str | None) -> None:
        self._root = _shape_to_tree(json.loads(seed)) if seed else Node("body", "body")
        self._numbers = {slot: index for index, slot in enumerate(self._root.walk())}
        self._uses = {
            int(slot): SlotStats(*stats)
            for payload in stats_json
            if payload
            for slot, stats in json.loads(payload).items()
        }

    def align(self, page: Node) -> dict[Node, int]:
        """Map every node of a page to its host-wide slot id."""
        return _assign_remaining_slots(
            page,
            {node: self._numbers[slot] for node, slot in match_trees(page, self._root)},
        )

    def extract(self, page: Node) -> str:
        node_stats = {
            node: self._uses.get(slot)
            for node, slot in self.align(_strip_boilerplate(page)).items()
        }
        # Fall back to the node's own metrics if its slot occurs on too few pages.
        node_stats = {
            node: stats or SlotStats(1, 1, _non_link_length(node), node.records)
            for node, stats in node_stats.items()
        }
        template = {
            node for node, stats in node_stats.items() if stats.constant
        } | self._layout_template(page, node_stats)
        variable_nodes = {
            node for node in page.walk() if node.blocks and node not in template
        }
        if variable_nodes:
            variable_nodes |= _find_duplicate_content(page, node_stats, variable_nodes)
        # If only boilerplate varies, all pages contain the same article.
        content = variable_nodes or set(page.walk())
        weights = _region_weights(
            {node: node_stats[node] for node in page.walk() if node in content}
        )
        main_nodes = [
            node
            for region in _main_regions(page, lambda node: weights.get(node, 0))
            for node in region.walk()
        ]
        blocks = sorted(
            block
            for node in main_nodes
            if node in content or node.tag == "h1"
            for block in node.blocks
        )
        if blocks and not any(node.tag == "h1" for node in main_nodes):
            headlines = (
                block
                for node in variable_nodes
                if node.tag == "h1"
                for block in node.blocks
                if block < blocks[0]
            )
            blocks[:0] = sorted(headlines)[-1:]
        return "\n".join(block.text for block in blocks)

    def _layout_template(
        self, page: Node, node_stats: Mapping[Node, SlotStats]
    ) -> set[Node]:
        """Return the nodes that are constant within the page's layout.

        A node that shares a container with variable text must also be nearly constant across the host, because a
        layout may consist only of versions of one article.
        """
        slots = _assign_remaining_slots(page, {page: _layout_hash(page)})
        template = set()
        for container in _iter_containers(page):
            constant_nodes = [node for node in container if slots[node] in self._uses]
            if any(node.blocks and slots[node] not in self._uses for node in container):
                constant_nodes = [
                    node
                    for node in constant_nodes
                    if node_stats[node].texts * _PAGES_PER_CONSTANT
                    <= node_stats[node].pages
                ]
            template.update(constant_nodes)
        return template


def _find_duplicate_content(
    page: Node, node_stats: Mapping[Node, SlotStats], variable_nodes: set[Node]
) -> set[Node]:
    """Find content nodes misclassified as template because most or all pages are versions of one article."""
    duplicates = set()
    only_one_line_varies = sum(map(_non_link_length, variable_nodes)) <= _LINE_LENGTH
    for container in _iter_containers(page):
        constant_nodes = [
            node for node in container if node.blocks and node not in variable_nodes
        ]
        # Template text recurs. If most of a slot's texts occur only once, it holds article-specific content.
        article_nodes = [
            node
            for node in constant_nodes
            if 2 * node_stats[node].one_offs > node_stats[node].texts
        ]
        headline = next((node for node in constant_nodes if node.tag == "h1"), None)
        has_constant_body = len(constant_nodes) > 1 and 2 * sum(
            map(_non_link_length, constant_nodes)
        ) > sum(map(_non_link_length, container))
        if (
            headline
            and has_constant_body
            and (
                container[0].tag == "article"
                or headline in article_nodes
                or only_one_line_varies
            )
        ):
            duplicates.update(constant_nodes)
        elif not variable_nodes.isdisjoint(container):
            duplicates.update(article_nodes)
    return duplicates


def _assign_remaining_slots(page: Node, slots: dict[Node, int]) -> dict[Node, int]:
    """Add each unassigned node to ``slots``, hashing its parent's slot, label and index among same-label siblings."""
    sibling_counts = Counter()
    for parent in page.walk():
        for child in parent.children:
            if child not in slots:
                sibling_counts[parent, child.label] += 1
                slots[child] = _hash(
                    f"{slots[parent]} {sibling_counts[parent, child.label]} {child.label}"
                )
    return slots


def _child_containers(node: Node) -> list[Node]:
    """Return the children that are containers or named elements. Article contents are excluded from the layout."""
    if node.tag == "article":
        return []
    return [
        child
        for child in node.children
        if child.tag in CONTAINER_TAGS or child.label != child.tag
    ]


def _iter_containers(container: Node) -> Iterator[list[Node]]:
    """Yield one list per container: the container itself, then its descendants outside any nested container."""
    nested = dict.fromkeys(_child_containers(container))
    yield [
        container,
        *(
            node
            for child in container.children
            if child not in nested
            for node in child.walk()
        ),
    ]
    for child in nested:
        yield from _iter_containers(child)


def _layout_hash(container: Node) -> int:
    """Hash the container tree. As in a parsed page, consecutive identical containers are collapsed unless unnamed."""
    child_hashes = []
    for child in _child_containers(container):
        child_hash = _layout_hash(child)
        if child_hashes[-1:] != [child_hash] or child.label in ("div", "td"):
            child_hashes.append(child_hash)
    return _hash(f"{container.label}{child_hashes}")


def _region_weights(node_stats: Mapping[Node, SlotStats]) -> dict[Node, float]:
    """Weight nodes for main region selection. A list of short records after the longest text counts as one record."""
    weights = {node: stats.weight for node, stats in node_stats.items()}
    text_nodes = [node for node in node_stats if node.blocks]
    body = max(
        (node for node in text_nodes if node_stats[node].records < _LIST_RECORDS),
        key=weights.get,
        default=None,
    )
    for node in text_nodes if body else ():
        record_weight = weights[node] / node_stats[node].records
        is_short_list = (
            node_stats[node].records >= _LIST_RECORDS
            and _SHORT_RECORD_RATIO * record_weight < weights[body]
        )
        if is_short_list and node.blocks[0].place > body.blocks[-1].place:
            weights[node] = record_weight
    return weights


def _main_regions(page: Node, weight_fn: Callable[[Node], float]) -> list[Node]:
    """Find the article from semantic markup, falling back to the innermost container with most of the variable text."""
    region = page
    while region.tag != "article":
        child_weights = {
            child: _subtree_sum(child, weight_fn) for child in region.children
        }
        semantic_nodes = [
            child
            for child in child_weights
            if child_weights[child] and _contains_tag(child, "article", "main")
        ]
        prose_weight = weight_fn(region) + sum(
            weight for child, weight in child_weights.items() if child.tag in PROSE_TAGS
        )
        best = max(semantic_nodes or child_weights, key=child_weights.get, default=None)
        if best is None or best.tag not in CONTAINER_TAGS:
            break
        # Sections of one article share a label but may differ in shape.
        sections = [
            child
            for child in child_weights
            if child is best or child.label == best.label not in ("div", "td", "tr")
        ]
        section_weight = sum(map(child_weights.get, sections))
        is_dominant = (
            section_weight > prose_weight
            if semantic_nodes
            else not prose_weight and 2 * section_weight > sum(child_weights.values())
        )
        if not is_dominant:
            break
        if len(sections) > 1:
            return sections
        region = best
    if region.tag != "article":
        region.children = [
            child for child in region.children if not _is_link_list(child)
        ]
    return [region]


def _strip_boilerplate(page: Node) -> Node:
    _prune_boilerplate(page, _subtree_sum(page, _text_length))
    return page


def _prune_boilerplate(node: Node, page_length: int) -> None:
    """Remove nodes marked up as boilerplate, unless they wrap the whole page, as some forms do."""

    def wraps_main_content(child: Node) -> bool:
        if child.tag not in CONTAINER_TAGS:
            return False
        return (
            _contains_tag(child, "main")
            or _contains_tag(child, "h1")
            and 2 * _subtree_sum(child, _text_length) > page_length
        )

    node.children = [
        child
        for child in node.children
        if not child.furniture or wraps_main_content(child)
    ]
    for child in node.children:
        _prune_boilerplate(child, page_length)
    node.shape = (node.label, tuple(child.shape for child in node.children))


def _is_link_list(node: Node) -> bool:
    return (
        node.tag not in PROSE_TAGS
        and not _contains_tag(node, "h1")
        and 2 * _subtree_sum(node, _non_link_length) < _subtree_sum(node, _text_length)
    )


def _contains_tag(node: Node, *tags: str) -> bool:
    return any(descendant.tag in tags for descendant in node.walk())


def _subtree_sum(node: Node, metric_fn: Callable[[Node], float]) -> float:
    return sum(map(metric_fn, node.walk()))


def _text_length(node: Node) -> int:
    return sum(len(block.text) for block in node.blocks)


def _non_link_length(node: Node) -> int:
    """Return the length of the node's own text, excluding link text."""
    return sum(len(block.text) - block.linked for block in node.blocks)


def _extract_host(url: str) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(valid_utf8_text(url), _HOST, 1)), F.lit("")
    )


def _map_array(
    function: Callable[[Any], Any], result_type: pa.DataType, values: pa.Array
) -> pa.Array:
    return pa.array(map(function, values.to_pylist()), result_type)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _shape_to_tree(shape: Shape) -> Node:
    label = shape[0]
    children = [_shape_to_tree(child) for child in shape[1]]
    tag = label.partition(".")[0].rstrip("!")
    return Node(
        tag,
        label,
        children=children,
        shape=(label, tuple(child.shape for child in children)),
    )


def _upper_nodes(root: Node) -> set[Node]:
    """Return up to ``_SEED_SLOTS`` nodes of a tree, selected breadth-first."""
    nodes = [root]
    for node in nodes:
        nodes += node.children[: _SEED_SLOTS - len(nodes)]
    return set(nodes)


def _outline(html: str) -> tuple[str, list[int | None], list[int], list[int]]:
    page = _strip_boilerplate(parse(html))
    nodes = list(page.walk())
    shape = json.dumps(page.shape, separators=(",", ":"))
    hashes = [
        _hash("\n".join(block.text for block in node.blocks)) if node.blocks else None
        for node in nodes
    ]
    return (
        shape,
        hashes,
        list(map(_non_link_length, nodes)),
        [node.records for node in nodes],
    )


def _read_layout(html: str) -> int:
    return _layout_hash(_strip_boilerplate(parse(html)))


def _serialize_seed(root: Node) -> str:
    """Serialize the labels of a tree's :func:`_upper_nodes` as nested JSON."""
    slots = _upper_nodes(root)

    def to_shape(node: Node) -> Shape:
        return node.label, tuple(
            to_shape(child) for child in node.children if child in slots
        )

    return json.dumps(to_shape(root), separators=(",", ":"))


def _align_all(shapes: Sequence[str]) -> str:
    """Merge all trees into the first, inserting each unmatched node after its matched left sibling."""
    merged, *others = (
        _serialize_seed(_shape_to_tree(json.loads(shape))) for shape in shapes
    )
    for other in others:
        seed = _shape_to_tree(json.loads(merged))
        slots = dict(match_trees(_shape_to_tree(json.loads(other)), seed))
        for node, slot in slots.items():
            insert_index = 0
            for child in node.children:
                if child not in slots:
                    slot.children.insert(insert_index, child)
                insert_index = slot.children.index(slots.get(child, child)) + 1
        merged = _serialize_seed(seed)
    return merged


def _map_shape_to_slots(
    seed: str, shape: str
) -> tuple[int, list[tuple[int, int, int | None, bool]]]:
    """Return a shape's layout hash and each node's index, slot and parent slot, at both host and layout level."""
    page = _shape_to_tree(json.loads(shape))
    layout = _layout_hash(page)
    parents = {child: node for node in page.walk() for child in node.children}
    return layout, [
        (index, slots[node], slots.get(parents.get(node)), host_wide)
        for host_wide, slots in (
            (True, Wrapper(seed).align(page)),
            (False, _assign_remaining_slots(page, {page: layout})),
        )
        for index, node in enumerate(page.walk())
    ]


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each page outline to its layout hash and per-slot metrics."""
    get_slot_mapping = lru_cache(maxsize=256)(_map_shape_to_slots)

    def build_row(page: dict[str, Any]) -> tuple:
        layout, node_slots = get_slot_mapping(page["seed"], page["shape"])
        metrics = list(zip(page["texts"], page["weights"], page["records"]))
        return (
            page["host"],
            page["page"],
            layout,
            [(*slot, *metrics[index]) for index, *slot in node_slots],
        )

    for batch in batches:
        sizes = pc.add(
            pc.binary_length(batch["seed"]), pc.binary_length(batch["shape"])
        )
        for chunk in bounded_slices(sizes.to_numpy(), _CHUNK_BYTES):
            yield pa.RecordBatch.from_struct_array(
                pa.array(map(build_row, batch[chunk].to_pylist()), _FILLED_PAGE)
            )


def _extract_texts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    get_wrapper = lru_cache(maxsize=256)(Wrapper)
    for columns in batches:
        for chunk in bounded_slices(
            pc.binary_length(columns[0]).to_numpy(), _CHUNK_BYTES
        ):
            rows = zip(*(column[chunk].to_pylist() for column in columns))
            yield pa.array(
                (
                    get_wrapper(*wrapper_args).extract(parse(html))
                    for html, *wrapper_args in rows
                ),
                pa.string(),
            )
