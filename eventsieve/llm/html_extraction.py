"""Extract the main text of web pages by labelling blocks as content or boilerplate with a minimum cut.

A linear classifier gives each block the log-odds of being content, used as the unary cost of mislabelling it.
Adjacent and sibling blocks incur a smoothness penalty for having different labels, which is higher the closer they
are in the DOM tree. The minimum cut is the lowest-cost labelling of the whole page. As a result, a short line or a
single link inside an article is kept, while a full sentence among navigation menus is dropped.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.html_blocks import Block, Element, split_page
from eventsieve.llm.min_cut import source_side

# Log-odds coefficients for the block features, whose values range from 0 to 1. These are hand-tuned for
# common page layouts; ``fit_weights`` adapts them to labelled pages.
WEIGHTS = {
    "bias": -2.5,
    "in_main": 4.5,
    "outside_declared_article": -2.0,
    "in_boilerplate": -10.0,
    "box_among_paragraphs": -4.5,
    "link_share": -3.5,
    "length": 1.5,
    "ends_sentence": 0.5,
    "title_of_main": 4.5,
}
# Penalties for giving different labels to adjacent and to non-adjacent sibling blocks, respectively.
NEIGHBOUR_COST, SIBLING_COST = 1.6, 0.4
_CAPACITY_PER_COST = 100
_FULL_LENGTH = 200
_MAX_TREE_DISTANCE = 6
_MAIN_ELEMENT_BONUS = 3
_TRAINING_ITERATIONS = 500

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense alert complementary consent contentinfo copyright cta dialog disclaimer discussion foot gdpr "
    "header legal login masthead modal nav notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side signup social subscribe tags toolbar topbar widget".split()
)
# Boilerplate keywords that also match as substrings, as in "sitefooter".
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|navbar|navigat|newsletter|sidebar|sponsor"
)
# Classes such as "has-sidebar" or "tag-social" describe the page rather than identify a section of it.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TEXT_CONTAINER_TAGS = frozenset(
    "blockquote dl figure li ol section table tbody thead tr ul".split()
)


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in document order, separated by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only pages yield
    an empty string. Malformed markup is parsed much as a browser would, and long pages are not truncated. Ties are
    labelled as boilerplate. Rows are processed independently, so duplicates are preserved.
    """

    @F.arrow_udf("STRING")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", weights) for html in batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(F.make_valid_utf8("html")))


def fit_weights(
    labelled_df: DataFrame, max_blocks: int = 100_000, l2_penalty: float = 1.0
) -> dict[str, float]:
    """Fit the classifier by logistic regression on pages with ``html`` and ground-truth main ``text``.

    A block is labelled as content if it equals a paragraph of that text. At most ``max_blocks`` blocks, sampled by
    hash, are collected to the driver. The fit starts from ``WEIGHTS`` and is regularized towards them by
    ``l2_penalty``, so unobserved features keep their default weight and empty input returns ``WEIGHTS``.
    """

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def build_examples_udf(pages: pa.Array, texts: pa.Array) -> pa.Array:
        page_examples = (
            _build_training_examples(html.as_py() or "", text.as_py() or "")
            for html, text in zip(pages, texts, strict=True)
        )
        return pa.array(page_examples, pa.list_(pa.list_(pa.float64())))

    blocks_df = labelled_df.select(
        F.xxhash64("html").alias("page"),
        build_examples_udf("html", "text").alias("blocks"),
    )
    sample = (
        blocks_df.select("page", F.posexplode("blocks"))
        .orderBy(F.xxhash64("page", "pos"))
        .take(max_blocks)
    )
    examples = np.array([row.col for row in sample]).reshape(-1, len(WEIGHTS) + 1)
    features = examples[:, :-1]
    labels = examples[:, -1]
    prior = np.array(list(WEIGHTS.values()))
    # This bound on the Hessian guarantees monotonic convergence (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(_TRAINING_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        weights += inv_hessian_bound @ (
            features.T @ (labels - probabilities) - l2_penalty * (weights - prior)
        )
    return dict(zip(WEIGHTS, weights.tolist(), strict=True))


def extract_page_text(html: str, weights: Mapping[str, float] = WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_page(html)
    features = list(_extract_features(blocks, elements))
    log_odds = (
        sum(weights[name] * value for name, value in block_features.items())
        for block_features in features
    )
    costs = _smoothness_edges(
        blocks, [block_features["in_boilerplate"] for block_features in features]
    )
    edges = ((u, v, round(cost * _CAPACITY_PER_COST)) for u, v, cost in costs)
    content_indices = source_side(
        [round(value * _CAPACITY_PER_COST) for value in log_odds], edges
    )
    return "\n\n".join(blocks[i].text for i in sorted(content_indices))


def _build_training_examples(html: str, text: str) -> list[list[float]]:
    """Return one example per block: its feature values followed by its label."""
    (blocks, elements), paragraphs = split_page(html), set(text.split("\n\n"))
    featurized_blocks = zip(blocks, _extract_features(blocks, elements), strict=True)
    return [
        [*(float(features[name]) for name in WEIGHTS), float(block.text in paragraphs)]
        for block, features in featurized_blocks
    ]


def _extract_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[dict[str, float]]:
    text_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    markers = _find_boilerplate_markers(elements, text_lengths)
    content_lengths = [
        0 if markers[block.inner] else size
        for block, size in zip(blocks, text_lengths, strict=True)
    ]
    main = _find_main_element(blocks, elements, content_lengths)
    main_is_article = _is_article(main)
    main_elements = _expand_to_siblings(main, elements, content_lengths)
    main_indices = {
        i for element in main_elements for i in range(element.first, element.end)
    }
    paragraph_length = sum(
        content_lengths[i] for i in main_indices if blocks[i].owner.tag == "p"
    )
    is_mostly_paragraphs = (
        paragraph_length > sum(content_lengths[i] for i in main_indices) * 2 / 3
    )
    for i, block in enumerate(blocks):
        in_main = i in main_indices
        is_title = block.owner.tag == "h1" and (in_main or i == main.first - 1)
        yield {
            "bias": 1,
            "in_main": in_main,
            "outside_declared_article": main_is_article and not in_main,
            "in_boilerplate": bool(
                markers[block.inner]
                - ({"header"} if is_title and in_main and main_is_article else set())
            ),
            "box_among_paragraphs": is_mostly_paragraphs
            and block.owner.tag == "div"
            and block.owner is not main,
            "link_share": block.link_share,
            "length": min(len(block.text) / _FULL_LENGTH, 1),
            "ends_sentence": block.text[-1] in ".!?。",
            "title_of_main": is_title,
        }


def _find_boilerplate_markers(
    elements: list[Element], text_lengths: list[float]
) -> dict[Element, frozenset[str]]:
    """Map each element to the boilerplate tags and keywords found on it or its ancestors.

    Markers are ignored on an article with a title, and on a wrapper that contains both the title or ``<main>``
    and most of the non-link text.
    """
    length_prefix_sums = list(accumulate(text_lengths, initial=0))
    main_wrappers = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in main_wrappers:
            main_wrappers.update((element, element.parent))
    markers = {None: frozenset()}
    for element in elements:
        element_markers = _BOILERPLATE_TAGS & {element.tag}
        if element.names and element.tag not in ("html", "body"):
            words = map(
                str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", element.names))
            )
            element_markers |= {
                word
                for word in words
                if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word)
            }
        has_most_text = (
            element.end - element.first > 2
            and length_prefix_sums[element.end] - length_prefix_sums[element.first]
            > length_prefix_sums[-1] * 2 / 3
        )
        is_wrapper = element in main_wrappers and (
            has_most_text or element.tag in ("article", "main")
        )
        markers[element] = (
            markers[element.parent]
            if is_wrapper
            else markers[element.parent] | element_markers
        )
    return markers


def _is_article(element: Element) -> bool:
    return element.tag == "article" or not {"article", "articleBody"}.isdisjoint(
        element.names.split()
    )


def _find_main_element(
    blocks: list[Block], elements: list[Element], content_lengths: list[float]
) -> Element:
    """Return the element with the highest content score, boosting explicit articles and text after the title.

    A block's length is credited to its outermost enclosing article. Outside articles it goes to the nearest
    multi-block container, skipping lists, tables and untitled sections, and half as much to that container's parent.
    Except for explicit articles, an element's score is discounted by the mean link density of its blocks.
    """
    is_title = _flag_titles(blocks, content_lengths)
    length_prefix_sums = list(accumulate(content_lengths, initial=0))
    link_prefix_sums = list(
        accumulate((block.link_share for block in blocks), initial=0)
    )
    title_prefix_sums = list(accumulate(is_title, initial=0))
    articles = {None: None}
    containers = {None: elements[0]}
    for element in elements:
        articles[element] = articles[element.parent] or (
            element if _is_article(element) else None
        )
        is_passthrough = (
            element.tag in _TEXT_CONTAINER_TAGS
            and title_prefix_sums[element.end] == title_prefix_sums[element.first]
        )
        containers[element] = (
            containers[element.parent]
            if is_passthrough or element.end - element.first == 1
            else element
        )
    content_scores = Counter({elements[0]: 0})
    for block, size in zip(blocks, content_lengths, strict=True):
        if article := articles[block.owner]:
            content_scores[article] += _MAIN_ELEMENT_BONUS * size
        else:
            container = containers[block.owner]
            content_scores[container] += size
            content_scores[container.parent or container] += size / 2

    def score_element(element: Element) -> float:
        title_idx = (
            bisect_right(
                title_prefix_sums, title_prefix_sums[max(element.first - 1, 0)]
            )
            - 1
        )
        length_from_title = (
            length_prefix_sums[element.end]
            - length_prefix_sums[min(max(title_idx, element.first), element.end)]
        )
        bonus = 1 + (_MAIN_ELEMENT_BONUS - 1) * length_from_title / (
            length_prefix_sums[element.end] - length_prefix_sums[element.first] or 1
        )
        link_density_sum = (
            0
            if _is_article(element)
            else link_prefix_sums[element.end] - link_prefix_sums[element.first]
        )
        return (
            content_scores[element]
            * (1 - link_density_sum / max(element.end - element.first, 1))
            * bonus
        )

    main = max(content_scores, key=score_element)
    if main.first and is_title[main.first - 1] and not _is_article(main):
        # The element after the title may be only the first of several content sections.
        title_container = containers[blocks[main.first - 1].owner]
        if (
            title_container is main.parent
            and title_container.first == main.first - 1
            and title_container.tag not in ("", "body")
        ):
            return title_container
    return main


def _flag_titles(blocks: list[Block], content_lengths: list[float]) -> list[bool]:
    """Flag ``<h1>`` blocks followed by substantial content, which excludes a site name above a menu."""
    title_scores, following_length = [], 0
    for block, size in zip(reversed(blocks), reversed(content_lengths), strict=True):
        following_length = size + following_length * (1 - block.link_share / 2)
        title_scores.append(following_length if block.owner.tag == "h1" and size else 0)
        following_length -= title_scores[-1]
    threshold = max(title_scores, default=0) / 2
    return [score > threshold for score in reversed(title_scores)]


def _expand_to_siblings(
    main: Element, elements: list[Element], content_lengths: list[float]
) -> list[Element]:
    """Return ``main`` and its sizeable siblings with the same ``names``, to handle articles split by ads."""
    min_length = sum(content_lengths[main.first : main.end]) / 4
    siblings = (
        element
        for element in elements
        if main.names and (element.parent, element.names) == (main.parent, main.names)
    )
    return [
        main,
        *(
            sibling
            for sibling in siblings
            if sum(content_lengths[sibling.first : sibling.end]) >= min_length
        ),
    ]


def _smoothness_edges(
    blocks: list[Block], is_boilerplate: list[bool]
) -> Iterator[tuple[int, int, float]]:
    """Yield block index pairs with their smoothness penalty. A boilerplate boundary adds 1 to the tree distance."""
    last_idx_by_parent = {}
    for i, block in enumerate(blocks):
        parent = block.owner.parent or block.owner
        if i:
            prev_owner = blocks[i - 1].owner
            distance = _tree_distance(prev_owner.parent or prev_owner, parent) + (
                is_boilerplate[i] != is_boilerplate[i - 1]
            )
            yield i - 1, i, NEIGHBOUR_COST / (1 + distance) ** 2
        if last_idx_by_parent.get(parent, i) < i - 1:
            yield last_idx_by_parent[parent], i, SIBLING_COST
        last_idx_by_parent[parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped where the smoothness penalty becomes negligible."""
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
