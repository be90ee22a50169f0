"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a few tag paths with long, well-punctuated text, while menus and notices
have paths with short, unpunctuated or linked text (Wu et al., "Web news extraction via
path ratios", CIKM 2013). Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from colsight.llm.batches import map_texts
from colsight.llm.html_blocks import Block, Page
from colsight.llm.html_roles import SUBHEADINGS, Role

THRESHOLD = 0.4
_PUNCTUATION = ".,;:!?。，、"
_MAX_LINK_DENSITY = 0.7
_ROLE_WEIGHTS = {Role.UNMARKED: 1, Role.MAIN: 8, Role.ARTICLE: 64}
_HEADLINE_WEIGHT = 8
# Fractions of a container's score propagated to its parent and to its children, respectively.
_OUTWARD, _INWARD = 0.33, 0.66
# Advertisement labels in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    r"(?:advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad):?",
    re.IGNORECASE,
)
_COPYRIGHT_LINE = re.compile(
    r"(?:©|copyright (?:©|\(c\)|\d{4})).{0,120}", re.IGNORECASE
)


def extract_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the `html` column with its extracted main `text`, keeping all other columns.

    An existing `text` column is overwritten. Duplicate rows are preserved, and empty input
    produces empty output.
    """
    return pages.withColumn("text", extract_main_text("html", threshold)).drop("html")


def extract_main_text(
    html_col: Column | str = "html", threshold: float = THRESHOLD
) -> Column:
    """Return the blocks scoring at least `threshold` times the page's top score, joined by spaces.

    Character references are decoded and whitespace is collapsed. Tied blocks are all kept. Null or
    empty HTML, and pages with only boilerplate such as menus and forms, yield an empty string.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        parsed = (
            Page(page.decode("utf-8-sig", "replace")) for page in pages.to_pylist()
        )
        return pa.array(
            [" ".join(select_blocks(page, threshold)) for page in parsed], pa.string()
        )

    return map_texts(html_col, extract_batch, "string")


def select_blocks(page: Page, threshold: float = THRESHOLD) -> list[str]:
    """Return the text of a page's content blocks in document order."""
    menu_blocks = _find_menu_blocks(page.blocks)
    menu_containers = {block.element.container for block in menu_blocks}
    blocks = [block for block in page.blocks if block not in menu_blocks]
    blocks = _drop_teasers(_drop_boilerplate_labels(page, blocks, menu_containers))
    headlines = (block for block in blocks if block.element.tag == "h1")
    headline = max(headlines, key=lambda block: block.element.role, default=None)

    container_scores = [0.0] * len(page.parents)
    path_score_floors = defaultdict(float)
    for path, path_blocks in _group_blocks_by(blocks, "path").items():
        score, length = path_score(path_blocks), sum(
            len(block.text) for block in path_blocks
        )
        for block in path_blocks:
            container_scores[block.element.container] += (
                score * len(block.text) / length
            )
        # When each paragraph has its own wrapper, only the tag path groups them together.
        wrappers = {block.element.container for block in path_blocks}
        if len(wrappers) == len(path_blocks) and not _is_top_level_wrapper(
            page, min(wrappers)
        ):
            path_score_floors[path] = score
    if headline:
        container_scores[headline.element.container] *= _HEADLINE_WEIGHT
    smoothed = _max_pool_sibling_scores(
        page, _smooth_scores(page, container_scores), menu_containers
    )

    scores = [
        max(smoothed[b.element.container], path_score_floors[b.element.path])
        for b in blocks
    ]
    min_score = threshold * max(scores, default=0)
    # Boost the headline, which is often next to the article's container rather than inside it.
    selected_idx = [
        i
        for i, score in enumerate(scores)
        if score * (1 + (blocks[i] is headline)) >= min_score
    ]
    continuation_idx = [
        idx
        for prev_idx, next_idx in pairwise(selected_idx)
        for idx in range(prev_idx + 1, next_idx)
        if _is_continuation(page, blocks[prev_idx], blocks[idx], blocks[next_idx])
    ]
    return [blocks[i].text for i in sorted(selected_idx + continuation_idx)]


def path_score(blocks: list[Block]) -> float:
    """Score a tag path by its non-link text length, text and punctuation per block, and role."""
    text = "".join(block.text for block in blocks)
    unlinked_length = len(text) - sum(block.linked for block in blocks)
    text_ratio = unlinked_length / len(blocks)
    punctuation_ratio = sum(map(text.count, _PUNCTUATION)) / len(blocks)
    # Multiple articles on one path indicate a list of teasers or comments, not the main article.
    is_list = len({block.element.article for block in blocks}) > 1
    weight = 1 if is_list else _ROLE_WEIGHTS[blocks[0].element.role]
    return weight * unlinked_length * math.sqrt(text_ratio * (punctuation_ratio + 1))


def _find_menu_blocks(blocks: list[Block]) -> set[Block]:
    """Return link-heavy blocks whose tag path or non-article container is also link-heavy."""
    non_article_blocks = [
        block for block in blocks if block.element.role != Role.ARTICLE
    ]
    link_heavy_paths, link_heavy_containers = (
        {key for key, members in groups.items() if _has_high_link_density(members)}
        for groups in (
            _group_blocks_by(blocks, "path"),
            _group_blocks_by(non_article_blocks, "container"),
        )
    )

    def is_menu(block: Block) -> bool:
        in_link_heavy_group = (
            block.element.path in link_heavy_paths
            or block.element.container in link_heavy_containers
        )
        return in_link_heavy_group and _has_high_link_density([block])

    return set(filter(is_menu, blocks))


def _drop_boilerplate_labels(
    page: Page, blocks: list[Block], menu_containers: set[int]
) -> list[Block]:
    """Drop standalone menu headings, advertisement labels and copyright lines."""
    block_counts = Counter(block.element.container for block in blocks)

    def is_label(block: Block) -> bool:
        element = block.element
        is_standalone = block_counts[element.container] == 1
        if element.role == Role.UNMARKED and _COPYRIGHT_LINE.fullmatch(block.text):
            return is_standalone or element.container in page.whole
        is_menu_heading = (
            element.tag in SUBHEADINGS and element.container in menu_containers
        )
        return is_standalone and (
            is_menu_heading or bool(_ADVERT_LABEL.fullmatch(block.text))
        )

    return [block for block in blocks if not is_label(block)]


def _drop_teasers(blocks: list[Block]) -> list[Block]:
    """Drop article elements without a headline if any article has both a headline and text."""
    articles = _group_blocks_by(blocks, "article")
    headlined_articles = {
        b.element.article for b in blocks if b.element.tag == "h1" and b.element.article
    }
    if not any(len(articles[article]) > 1 for article in headlined_articles):
        return blocks
    return [
        b
        for b in blocks
        if not b.element.article or b.element.article in headlined_articles
    ]


def _group_blocks_by(blocks: list[Block], field: str) -> dict[int, list[Block]]:
    groups = defaultdict(list)
    for block in blocks:
        groups[getattr(block.element, field)].append(block)
    return groups


def _has_high_link_density(blocks: list[Block]) -> bool:
    linked_length = sum(block.linked for block in blocks)
    return linked_length > _MAX_LINK_DENSITY * sum(len(block.text) for block in blocks)


def _is_top_level_wrapper(page: Page, container: int) -> bool:
    """Return whether a container is an unnamed child of the body, whose path is uninformative."""
    return not page.kinds[container] and page.parents[container].container in page.whole


def _is_continuation(
    page: Page, prev_block: Block, block: Block, next_block: Block
) -> bool:
    """Return whether a block between two selected blocks is an inset, short paragraph or lead."""
    prev_elem = prev_block.element
    next_elem = next_block.element
    if prev_elem.path == block.element.path == next_elem.path:
        return True
    is_lead = (
        prev_elem.tag == "h1"
        and block.element.role == next_elem.role
        and block.text[-1] in ".!?。"
    )
    return prev_elem.container not in page.whole and (
        is_lead or prev_elem.container == next_elem.container
    )


def _max_pool_sibling_scores(
    page: Page, scores: list[float], menu_containers: set[int]
) -> list[float]:
    """Assign sibling containers of the same kind their maximum score, treating them as one text.

    Top-level containers and kinds that also contain a menu are layout only, so they are not pooled.
    """
    layout_kinds = {0, *(page.kinds[container] for container in menu_containers)}
    group_keys = [
        (
            container
            if kind in layout_kinds or parent.container in page.whole
            else (parent.container, kind)
        )
        for container, (parent, kind) in enumerate(zip(page.parents, page.kinds))
    ]
    max_scores = defaultdict(float)
    for key, score in zip(group_keys, scores):
        max_scores[key] = max(max_scores[key], score)
    return [max_scores[key] for key in group_keys]


def _smooth_scores(page: Page, container_scores: list[float]) -> list[float]:
    """Propagate scores between containers, decaying with distance in the tree.

    This boosts headings, lists and short lines among long paragraphs. There is no decay within an
    article. Parents are indexed before their children, so one pass in each direction is enough.
    """
    edges = [
        (
            child,
            parent.container,
            *((1, 1) if parent.role == Role.ARTICLE else (_OUTWARD, _INWARD)),
        )
        for child, parent in enumerate(page.parents)
    ]
    smoothed = container_scores[:]
    for child, parent, outward, _ in reversed(edges[1:]):
        smoothed[parent] += outward * smoothed[child]
    for child, parent, outward, inward in edges[1:]:
        smoothed[child] += inward * (smoothed[parent] - outward * smoothed[child])
    return smoothed
