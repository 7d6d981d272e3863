"""Extract the main text of web pages using wrappers induced from pages on the same host.

Pages are grouped at three levels: by host, by the DOM path to their article, and by full layout.
A few exemplars are sampled from every group with at least two distinct pages, however small its
share of the host. Each page is aligned with its groups' exemplars and votes on their nodes: which
ones it shares, which have identical text, and which contains its article. Spark aggregates the
votes, so even a heavily skewed group costs only a few rows per task. Nodes with constant text form
the template. The variable node chosen by most pages is the content slot.

Induction parses each page once and stores its skeleton for grouping and voting. Pages are scanned
three times, and are not shuffled as long as the wrappers are small enough to broadcast.
"""

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from cablake.llm.columns import (
    PIECE_BYTES,
    text_bytes,
    unwrap_rows,
    with_arrow_columns,
    wrap_rows,
)
from cablake.llm.dom import SECTIONS, TEXT_BLOCKS, Node, of_skeleton, parse, to_skeleton
from cablake.llm.tree_matching import Outline
from cablake.operators.joins import Lookup
from cablake.sources.scratch import materialize

EXEMPLARS = 3
LEVELS = range(3)
GROUP_KEYS = ["host", "level", "layout"]
# Fraction of eligible pages that must agree to classify a node as template or content slot.
AGREEMENT_THRESHOLD = 0.75
# Template blocks with these tags are retained when they introduce article text.
CAPTIONS = frozenset("caption dt h2 h3 h4 h5 h6 th".split())
# Minimum number of agreeing pages needed to override a page's own article markup.
QUORUM = 3
WRAPPER_CACHE_SIZE = 64 * len(LEVELS)
# A chunk of serialized skeletons this size covers about as many pages as a default HTML chunk.
SKELETON_CHUNK_BYTES = PIECE_BYTES // 16
SKELETON_SCHEMA = "layouts array<long>, skeleton binary"
VOTES_SCHEMA = (
    "votes array<struct<"
    "level int, exemplar int, node int, parent int, is_same boolean, is_slot boolean>>"
)


class Wrapper(NamedTuple):
    """An exemplar's outline, with template and slot vote counts keyed by node ID."""

    outline: Outline
    template: dict[int, int]
    slots: dict[int, int]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce ``wrappers`` (compressed JSON) per ``host``, ``level`` and ``layout``.

    ``pages`` must have ``url`` and ``html`` columns. Every page with a host votes, unless it is an
    exact or near duplicate of the exemplar being compared.
    """

    def build_skeletons(html_batch: pa.Array) -> dict:
        parsed = [
            (_hash_layouts(root), _serialize(to_skeleton(root)))
            for root in _parse_pages(html_batch)
        ]
        return {
            "layouts": [layouts for layouts, _ in parsed],
            "skeleton": [skeleton for _, skeleton in parsed],
        }

    def build_draft_wrappers(exemplars: pa.Array) -> dict:
        drafts = (
            [(Outline.entries_of(r), [], []) for r in _parse_pages(e.values)]
            for e in exemplars
        )
        return {"wrappers": list(map(_serialize, drafts))}

    def compute_votes(skeletons: pa.Array, wrapper_batch: pa.Array) -> dict:
        rows = zip(
            map(of_skeleton, map(_deserialize, skeletons.to_pylist())),
            wrapper_batch.to_pylist(),
        )
        return {
            "votes": [
                list(_generate_votes(root, cache.by_level(blobs)))
                for root, blobs in rows
            ]
        }

    def finalize_batch(draft_batch: pa.Array, vote_counts: pa.Array) -> dict:
        return {
            "wrappers": [
                _finalize_wrappers(d.as_py(), counts.as_py())
                for d, counts in zip(draft_batch, vote_counts)
            ]
        }

    valid_pages = (
        _wrap_with_host(pages)
        .drop("row")
        .filter("host IS NOT NULL AND length(html) > 0")
    )
    hashed_pages = valid_pages.withColumn("draw", xxhash64("html"))
    cache = _WrapperCache()
    page_skeletons = materialize(
        with_arrow_columns(
            hashed_pages, [col("html")], build_skeletons, SKELETON_SCHEMA
        ).drop("html")
    )
    exemplar_pages = (
        Lookup(_sample_exemplars(page_skeletons))
        .join_to(hashed_pages, ["host", "draw"])
        .groupBy(GROUP_KEYS)
        .agg(sort_array(collect_set("html")).alias("html"))
    )
    draft_lookup = Lookup(
        with_arrow_columns(
            exemplar_pages, [col("html")], build_draft_wrappers, "wrappers binary"
        ).drop("html")
    )
    joined = _with_wrappers(page_skeletons, draft_lookup)
    vote_inputs = [col("skeleton"), col("wrappers")]
    vote_counts = (
        with_arrow_columns(
            joined, vote_inputs, compute_votes, VOTES_SCHEMA, SKELETON_CHUNK_BYTES
        )
        .selectExpr("host", "layouts", "inline(votes)")
        .withColumn("layout", expr("layouts[level]"))
        .groupBy(*GROUP_KEYS, "exemplar", "node", "parent")
        .agg(
            count("*").alias("pages"),
            count_if("is_same").alias("same"),
            count_if("is_slot").alias("slot"),
        )
        .groupBy(GROUP_KEYS)
        .agg(
            expr(
                "collect_list(array(exemplar, node, parent, pages, same, slot)) AS tallies"
            )
        )
    )
    finalize_inputs = [col("wrappers"), sort_array("tallies")]
    finalized = with_arrow_columns(
        draft_lookup.rows.join(vote_counts, GROUP_KEYS),
        finalize_inputs,
        finalize_batch,
        "wrappers binary",
    )
    return finalized.select(*GROUP_KEYS, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text`` (the article's blocks joined by blank lines) and ``n_chars`` to every row.

    If ``wrappers`` is omitted, they are induced from ``pages``. Pages whose host has no wrappers,
    or whose URL is null or malformed, fall back to heuristics on their own markup and prose. Null
    HTML is treated as empty, duplicate rows get the same text, and empty input gives empty output.
    Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(html_batch: pa.Array, wrapper_batch: pa.Array) -> dict:
        rows = zip(_parse_pages(html_batch), wrapper_batch.to_pylist())
        return {
            "text": [
                _extract_page_text(root, cache.by_level(blobs)) for root, blobs in rows
            ]
        }

    cache = _WrapperCache()
    wrapper_lookup = Lookup(induce_wrappers(pages) if wrappers is None else wrappers)
    joined = _with_wrappers(_with_layouts(_wrap_with_host(pages)), wrapper_lookup)
    extracted = with_arrow_columns(
        joined, [col("html"), col("wrappers")], extract_batch, "text string"
    )
    with_length = extracted.withColumn("n_chars", length("text").cast("long"))
    return unwrap_rows(with_length, "text", "n_chars")


def _wrap_with_host(pages: DataFrame) -> DataFrame:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:[a-z]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return wrap_rows(pages, host=nullif(hostname, lit("")), html=text_bytes("html"))


def _parse_pages(html_batch: pa.Array) -> Iterator[Node]:
    return (parse(page.decode(errors="replace")) for page in html_batch.to_pylist())


def _with_layouts(pages: DataFrame) -> DataFrame:
    def compute_layouts(html_batch: pa.Array) -> dict:
        return {"layouts": list(map(_hash_layouts, _parse_pages(html_batch)))}

    return with_arrow_columns(
        pages, [col("html")], compute_layouts, "layouts array<long>"
    )


def _hash_layouts(root: Node) -> list[int]:
    """Return the page's group key within its host at each level, from coarsest to finest.

    A layout is a set of label paths, so it does not depend on how often an element repeats. Plain
    paragraphs, lists and quotations inside the article are excluded as they vary with the content.
    """
    path_hashes = {root: 0}
    for node in root.walk():
        for child in node.children:
            path_hashes[child] = zlib.crc32(
                f"/{child.label}".encode(), path_hashes[node]
            )
    article = _find_article(root, set())
    prose_nodes = {
        node for node in article.walk() if not (node.tag in SECTIONS or node.classes)
    }
    layout = [
        path_hashes[article],
        *sorted({path_hashes[node] for node in path_hashes.keys() - prose_nodes}),
    ]
    digest = hashlib.blake2b(str(layout).encode(), digest_size=8).digest()
    return [0, path_hashes[article], int.from_bytes(digest, signed=True)]


def _sample_exemplars(pages: DataFrame) -> DataFrame:
    """Sample a few page hashes (``draw``) from each group with at least two distinct pages."""
    exploded = pages.select(
        "host", "draw", posexplode("layouts").alias(*GROUP_KEYS[1:])
    )
    return (
        exploded.groupBy(*GROUP_KEYS, pmod("draw", lit(EXEMPLARS)))
        .agg(
            count("*").alias("pages"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        .groupBy(GROUP_KEYS)
        .agg(
            collect_list("lowest").alias("draws"),
            F.sum("pages").alias("pages"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .filter("lowest < highest")
        # Deduplicate groups: they are nested, so two of equal size that share a page are identical.
        .groupBy("host", "pages", "lowest")
        .agg(min_by(struct("level", "layout", "draws"), "level").alias("widest"))
        .select(
            "host",
            "widest.level",
            "widest.layout",
            explode("widest.draws").alias("draw"),
        )
    )


def _with_wrappers(pages: DataFrame, wrapper_lookup: Lookup) -> DataFrame:
    """Add a ``wrappers`` array with one entry per level, null where the page's group has none."""
    wrapper_cols = [f"wrappers_{level}" for level in LEVELS]
    for level, lookup in enumerate(wrapper_lookup.split_by("level", LEVELS)):
        keyed = pages.withColumn("layout", col("layouts")[level])
        joined = lookup.join_to(keyed, ["host", "layout"], "left")
        pages = joined.withColumnRenamed("wrappers", wrapper_cols[level])
    return pages.withColumn("wrappers", array(*wrapper_cols)).drop(
        "layout", *wrapper_cols
    )


def _generate_votes(
    root: Node, wrappers_by_level: list[list[Wrapper]]
) -> Iterator[tuple]:
    """Yield level, exemplar, node ID, parent ID, and flags for identical text and content slot."""
    digests = {node.digest for node in root.walk()}
    candidate_article = _find_article(root, set())
    for level, wrappers in enumerate(wrappers_by_level):
        for exemplar_idx, (outline, _, _) in enumerate(wrappers):
            pairs = outline.align(root, digests)
            shared_blocks = {
                page_node
                for page_node, exemplar_node in pairs
                if page_node.is_block and page_node.digest == exemplar_node.digest
            }
            if _is_duplicate_page(root, candidate_article, shared_blocks):
                continue
            slot = _find_article(root, shared_blocks)
            parents = (
                {child: node for _, node in pairs for child in node.children}
                if shared_blocks
                else {}
            )
            for page_node, exemplar_node in pairs:
                if (
                    page_node in shared_blocks
                    or page_node is slot
                    or page_node.children
                ):
                    parent_id = (
                        outline.numbers[parents[exemplar_node]]
                        if page_node in shared_blocks
                        else -1
                    )
                    yield level, exemplar_idx, outline.numbers[
                        exemplar_node
                    ], parent_id, page_node in shared_blocks, page_node is slot


def _is_duplicate_page(root: Node, article: Node, shared_blocks: set[Node]) -> bool:
    """Check if ``shared_blocks`` cover nearly the whole page or most of a clearly marked article."""
    shared_in_article = [node for node in article.walk() if node in shared_blocks]
    has_article_marker = article.role or any(
        node.tag == "h1" for node in shared_in_article
    )
    if has_article_marker and article is not root:
        return sum(node.chars for node in shared_in_article) >= 0.5 * article.chars
    return sum(node.chars for node in shared_blocks) >= 0.9 * root.chars


def _finalize_wrappers(drafts: bytes, vote_counts: list[list[int]]) -> bytes:
    """Populate the template and slots of a group's draft wrappers from its vote counts."""
    wrappers = _deserialize(drafts)
    pages_by_node = {
        (exemplar_idx, node_id): num_pages
        for exemplar_idx, node_id, _, num_pages, template_votes, _ in vote_counts
        if not template_votes
    }
    for (
        exemplar_idx,
        node_id,
        parent_id,
        num_pages,
        template_votes,
        slot_votes,
    ) in vote_counts:
        _, template, slots = wrappers[exemplar_idx]
        if (
            template_votes
            and template_votes
            >= AGREEMENT_THRESHOLD * pages_by_node[exemplar_idx, parent_id]
        ):
            template.append((node_id, template_votes))
        if slot_votes >= max(QUORUM, AGREEMENT_THRESHOLD * num_pages):
            slots.append((node_id, slot_votes))
    return _serialize(wrappers)


def _serialize(lists: list) -> bytes:
    return zlib.compress(json.dumps(lists).encode())


def _deserialize(packed: bytes) -> list:
    return json.loads(zlib.decompress(packed))


class _WrapperCache(dict):
    """Bounded per-task cache of deserialized wrappers, keyed by their serialized bytes."""

    def by_level(self, packed: list[bytes | None]) -> list[list[Wrapper]]:
        return [self[blob] for blob in packed]

    def __missing__(self, packed: bytes | None) -> list[Wrapper]:
        if len(self) == WRAPPER_CACHE_SIZE:
            self.clear()
        self[packed] = [
            Wrapper(Outline.of_entries(entries), dict(template), dict(slots))
            for entries, template, slots in (_deserialize(packed) if packed else [])
        ]
        return self[packed]


def _extract_page_text(root: Node, wrappers_by_level: list[list[Wrapper]]) -> str:
    digests = {node.digest for node in root.walk()}
    semantic_article = _find_semantic_article(root)
    protected_nodes = set(semantic_article.walk()) if semantic_article else set()
    template, slot_votes = set(), Counter()
    for wrappers in wrappers_by_level:
        level_votes = Counter()
        for wrapper in wrappers:
            for page_node, exemplar_node in wrapper.outline.align(root, digests):
                node_id = wrapper.outline.numbers[exemplar_node]
                template_votes = (
                    wrapper.template.get(node_id, 0)
                    if page_node.digest == exemplar_node.digest
                    else 0
                )
                if template_votes >= (QUORUM if page_node in protected_nodes else 1):
                    template.add(page_node)
                if (
                    node_id in wrapper.slots
                    and page_node.chars
                    and (not semantic_article or page_node in protected_nodes)
                ):
                    level_votes[page_node] += wrapper.slots[node_id]
        # Prefer the finest level with votes: its pages are the most similar, even if they are few.
        slot_votes = level_votes or slot_votes
    slot = (
        max(slot_votes, key=slot_votes.get)
        if slot_votes
        else _find_article(root, template)
    )
    preceding_nodes = (
        []
        if _has_title(slot)
        else takewhile(lambda node: node is not slot, root.walk())
    )
    titles = [
        text
        for node in preceding_nodes
        if node.tag == "h1"
        for text in _extract_slot_texts(node, template)
    ]
    return "\n\n".join([*titles[-1:], *_extract_slot_texts(slot, template)])


def _extract_slot_texts(slot: Node, template: set[Node]) -> list[str]:
    """Return a slot's texts, dropping template blocks unless they caption retained text."""
    texts, should_keep = [], False
    for block in reversed(list(_iter_blocks(slot))):
        should_keep = block is not None and (
            block not in template or should_keep and block.tag in CAPTIONS
        )
        if should_keep:
            texts.append(block.text)
    return texts[::-1]


def _iter_blocks(node: Node) -> Iterator[Node | None]:
    """Yield the text blocks in a subtree, with None in place of boilerplate and link lists."""
    if node.text:
        yield node
    for child in node.children:
        is_prose = child.tag in TEXT_BLOCKS and child.tag not in ("ul", "ol")
        is_menu = not is_prose and child.link_chars > 0.8 * child.chars
        yield from (
            [None]
            if is_menu or child.is_furniture and not child.chars
            else _iter_blocks(child)
        )


def _find_semantic_article(root: Node) -> Node | None:
    """Find the element marked up as the article, falling back to the main content element."""
    candidates = [node for node in root.walk() if node.role and node.chars]
    if len(candidates) > 1:
        # Teasers and replies are also marked up as articles, but are short and lack the page title.
        max_chars = max(node.chars - node.link_chars for node in candidates)
        candidates = [
            node
            for node in candidates
            if _has_title(node) or 2 * node.chars > max_chars
        ]
        candidates.sort(
            key=lambda node: (_has_title(node), node.role == "article", node.chars)
        )
    return candidates[-1] if candidates else None


def _find_article(root: Node, template: set[Node]) -> Node:
    """Find the closest container of the non-template prose, including its title and sections."""
    scope = _find_semantic_article(root) or root
    if scope.role == "article":
        return scope
    parents = {child: node for node in scope.walk() for child in node.children}

    def iter_containers(node: Node) -> Iterator[Node]:
        while node := parents.get(node):
            if node.tag not in TEXT_BLOCKS:
                yield node

    blocks = [node for node in parents if node.is_block and node not in template]
    title_containers = {
        container
        for block in blocks
        if block.tag == "h1"
        for container in iter_containers(block)
    }
    prose_weights = Counter()
    scores = Counter({scope: 0})
    for block in blocks:
        weight = max(block.chars - 2 * block.link_chars, 0)
        for distance, container in enumerate(iter_containers(block)):
            prose_weights[container] += weight
            scores[container] += weight * (
                4 if container in title_containers and not distance else 3**-distance
            )

    best = max(scores, key=scores.get)
    for parent in iter_containers(best):
        sibling_weight = sum(
            prose_weights[sibling]
            for sibling in parent.children
            if _is_continuation(best, sibling)
        )
        adds_title = parent in title_containers and best not in title_containers
        if (
            not (sibling_weight or adds_title)
            or prose_weights[best] + sibling_weight < 0.7 * prose_weights[parent]
        ):
            break
        best = parent
    return best


def _is_continuation(section: Node, sibling: Node) -> bool:
    same_tag_and_classes = (section.tag, section.classes) == (
        sibling.tag,
        sibling.classes,
    )
    return (
        sibling is not section
        and same_tag_and_classes
        and bool(section.classes or section.tag == "section")
    )


def _has_title(node: Node) -> bool:
    return any(
        descendant.tag == "h1" and descendant.chars for descendant in node.walk()
    )
