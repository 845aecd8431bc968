"""Per-node features and training labels for the article extraction model."""

import re
from collections.abc import Sequence

from lauter.llm.page_tree import HEADING_TAGS, Node

# Node labels: article content, boilerplate (FURNITURE), or a container of both (FRAME).
CONTENT, FURNITURE, FRAME = range(3)

# Tags, ARIA roles and class/id keywords that identify page regions.
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer form header menu "
    "menubar nav navigation search".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
PROSE_TAGS = frozenset("blockquote dd dt figcaption li p pre td th".split())
PARAGRAPH_TAGS = PROSE_TAGS - {"td"} | HEADING_TAGS
# Modifier classes such as "has-sidebar" describe a node's context or topic, not the node itself.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABEL_ATTRIBUTE = "data-content"
LONG_TEXT_CHARS = 100

# Prior weights of each feature for (CONTENT, FURNITURE, FRAME), before training.
PRIOR_WEIGHTS = {
    "any node": (0.0, 0.0, -1.0),
    "named as furniture": (-4.0, 4.0, -4.0),
    "named as article": (3.0, -3.0, 0.0),
    "beside the named article": (-3.0, 3.0, 0.0),
    "core": (3.0, -3.0, 0.0),
    "holds the core": (0.0, -4.0, 3.0),
    "within the core": (1.5, -1.5, 0.0),
    "beside the core": (-0.5, 0.5, 0.0),
    "like the core": (1.5, -1.5, 0.0),
    "mostly links": (-2.0, 2.0, 0.0),
    "long text": (0.5, -0.5, 0.0),
    "prose element": (0.25, -0.25, 0.0),
    "heading": (0.25, -0.25, 0.0),
    "headline": (1.5, -1.5, 0.0),
}
# Prior transition weights, indexed by parent label (row) and child label (column).
PRIOR_EDGES = ((1.0, -1.0, -8.0), (-8.0, 1.0, -8.0), (0.0, 0.0, 0.0))


def node_features(nodes: Sequence[Node]) -> list[tuple[bool, ...]]:
    """Return a boolean feature vector for each node, in `PRIOR_WEIGHTS` order.

    The core is the non-boilerplate node with the most non-link text in itself and its child
    paragraphs.
    """
    prose_chars = [node.own_chars - node.own_link_chars for node in nodes]
    subtree_prose = _sum_subtrees(nodes, prose_chars)
    subtree_links = _sum_subtrees(nodes, [n.own_link_chars for n in nodes])
    is_boilerplate, in_article = _flag_semantic_regions(nodes)
    contains_article = _sum_subtrees(nodes, in_article)
    is_eligible = (
        in_article if contains_article[0] else [not flag for flag in is_boilerplate]
    )
    core_idx = _find_core_node(
        nodes, [chars * eligible for chars, eligible in zip(prose_chars, is_eligible)]
    )
    is_core = [i == core_idx for i in range(len(nodes))]
    contains_core = _sum_subtrees(nodes, is_core)
    in_core = _propagate_flags(nodes, is_core)
    is_similar = _propagate_flags(
        nodes,
        [core_idx > 0 and _is_similar_sibling(node, nodes[core_idx]) for node in nodes],
    )
    return [
        (
            True,
            is_boilerplate[i],
            in_article[i],
            contains_article[0] > 0 and not contains_article[i],
            is_core[i],
            contains_core[i] > 0 and not is_core[i],
            in_core[i] and not is_core[i] and not is_boilerplate[i],
            not contains_core[i] and not in_core[i],
            is_similar[i] and not in_core[i],
            subtree_links[i] > subtree_prose[i] and not contains_core[i],
            prose_chars[i] >= LONG_TEXT_CHARS,
            node.tag in PROSE_TAGS,
            node.tag in HEADING_TAGS,
            node.tag == "h1",
        )
        for i, node in enumerate(nodes)
    ]


def node_labels(nodes: Sequence[Node]) -> list[int] | None:
    """Return the label of each node, or None if the page is unlabelled.

    Labels come from `data-content="yes"` and `"no"` annotations, which descendants inherit.
    Pages without annotations fall back to their article or main element, if any.
    """
    annotations = [node.attributes.get(LABEL_ATTRIBUTE) for node in nodes]
    if any(annotations):
        is_content = [False] * len(nodes)
        for i in range(1, len(nodes)):
            is_content[i] = (
                annotations[i] == "yes"
                if annotations[i]
                else is_content[nodes[i].parent]
            )
    elif any(_has_tag(node, ARTICLE_TAGS) for node in nodes):
        is_content = _flag_semantic_regions(nodes)[1]
    else:
        return None
    content_chars = _sum_subtrees(
        nodes, [node.own_chars * flag for node, flag in zip(nodes, is_content)]
    )
    labels = [
        CONTENT if flag else FRAME if n else FURNITURE
        for flag, n in zip(is_content, content_chars)
    ]
    return labels if content_chars[0] else None


def strip_semantic_markup(nodes: Sequence[Node]) -> list[Node]:
    """Copy the nodes, dropping all attributes and replacing semantic tags with `div`."""
    semantic_tags = ARTICLE_TAGS | BOILERPLATE_TAGS
    return [
        Node(
            n.parent,
            "div" if n.tag in semantic_tags else n.tag,
            {},
            n.own_chars,
            n.own_link_chars,
        )
        for n in nodes
    ]


def _flag_semantic_regions(nodes: Sequence[Node]) -> tuple[list[bool], list[bool]]:
    """Return per-node masks of the regions marked up as boilerplate and as article.

    A node containing most of the non-link text and all article signals is never boilerplate.
    """
    name_words = [_extract_name_words(node) for node in nodes]
    has_article_tag = [_has_tag(node, ARTICLE_TAGS) for node in nodes]
    has_article_word = [
        bool(words & ARTICLE_WORDS) and not words & BOILERPLATE_WORDS
        for words in name_words
    ]
    signal_counts = _sum_subtrees(
        nodes,
        [
            t or w or node.tag == "h1"
            for t, w, node in zip(has_article_tag, has_article_word, nodes)
        ],
    )
    subtree_prose = _sum_subtrees(
        nodes, [node.own_chars - node.own_link_chars for node in nodes]
    )

    def is_marked_boilerplate(i: int) -> bool:
        if not (
            name_words[i] & BOILERPLATE_WORDS or _has_tag(nodes[i], BOILERPLATE_TAGS)
        ):
            return False
        has_all_signals = signal_counts[i] == signal_counts[0] and (
            signal_counts[0] > 0 or nodes[i].tag == "form"
        )
        return not (has_all_signals and 2 * subtree_prose[i] > subtree_prose[0])

    is_boilerplate = _propagate_flags(
        nodes, list(map(is_marked_boilerplate, range(len(nodes))))
    )
    for article_mask in (
        [_has_tag(node, {"article"}) for node in nodes],
        has_article_tag,
        has_article_word,
    ):
        in_article = [
            a and not b
            for a, b in zip(_propagate_flags(nodes, article_mask), is_boilerplate)
        ]
        if any(in_article):
            break
    return is_boilerplate, in_article


def _find_core_node(nodes: Sequence[Node], prose_chars: list[int]) -> int:
    scores = [0] * len(nodes)
    signatures = list(map(_node_signature, nodes))
    for i, node in enumerate(nodes):
        # Consecutive leaf divs with the same signature also count as paragraphs.
        is_repeated_div = (
            node.tag == "div" and signatures[i - 1 : i + 2].count(signatures[i]) > 1
        )
        scores[
            node.parent if node.tag in PARAGRAPH_TAGS or is_repeated_div else i
        ] += prose_chars[i]
    return scores.index(max(scores)) if any(scores) else -1


def _node_signature(node: Node) -> tuple:
    return node.parent, node.tag, node.attributes.get("class")


def _is_similar_sibling(node: Node, core: Node) -> bool:
    """Check whether a node shares the core's parent, tag and class, as article sections do."""
    return ("class" in core.attributes or core.tag == "section") and _node_signature(
        node
    ) == _node_signature(core)


def _has_tag(node: Node, tags: set[str] | frozenset[str]) -> bool:
    return node.tag in tags or node.attributes.get("role") in tags


def _extract_name_words(node: Node) -> set[str]:
    if not node.attributes or node.tag in ("html", "body"):
        return set()
    names = f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}"
    return {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _sum_subtrees(nodes: Sequence[Node], values: Sequence[int]) -> list[int]:
    """Sum `values` over each node and its descendants."""
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _propagate_flags(nodes: Sequence[Node], flags: Sequence[bool]) -> list[bool]:
    """Return a mask of the flagged nodes and all their descendants."""
    propagated = list(flags)
    for i in range(1, len(nodes)):
        propagated[i] = propagated[i] or propagated[nodes[i].parent]
    return propagated
