"""Prune boilerplate branches from a page's DOM using its site's style tree statistics.

A branch's composite importance combines its own presentation diversity with the importance of its
text and children. Entropy cannot detect noise that differs on every page, such as adverts and user
comments, or score a node that occurs on only one page. Markup heuristics cover those cases.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from tillwatch.llm.dom import PROSE_TAGS, Element, Page

# Tags and id, class or role keywords that indicate non-article content.
_NOISE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NOISE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    header masthead banner footer contentinfo copyright
    sidebar aside complementary widget related share sharing social
    notice cookie cookies consent alert popup modal newsletter subscribe signup login hidden
    ad ads advert adverts advertisement sponsor sponsored promo
    comment comments reply replies respond discussion
    """.split())

_BODY_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl".split())

# Decay factor for the weight of content in a branch's importance, applied once per node style.
_ATTENUATION = 0.9

# Link density above which a container is treated as a menu.
_MENU_LINK_SHARE = 0.7

# Minimum share of its parent's text for a branch to be treated as the article, and the lower
# threshold for a branch with the page's heading and multiple paragraphs.
_MAIN_SHARE, _HEADED_SHARE = 0.6, 0.15


class NodeStatistics(NamedTuple):
    """Cross-page statistics for a style tree node. Both importance scores range from 0 to 1."""

    styles: int
    presentation: float
    content: float


_SINGLETON_STATISTICS = NodeStatistics(1, 1.0, 1.0)


@dataclass(slots=True)
class _Branch:
    """Metrics for an element's subtree, excluding noise. A pruned branch has zero ``chars``."""

    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0
    importance: float = 0.0
    has_heading: bool = False
    has_article: bool = False


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main")


def _headings(element: Element) -> list[Element]:
    return [child for child in element.children if child.tag == "h1"]


@lru_cache(maxsize=4096)
def _has_noise_name(names: str) -> bool:
    """Check for noise keywords, ignoring modifier names such as ``has-sidebar``."""
    filtered_names = re.sub(r"(?<![a-z])(has|with|no|tag|category)[-_]\S*", "", names)
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    return not _NOISE_WORDS.isdisjoint(word.lower() for word in words)


def _is_marked_as_noise(
    element: Element, branch: _Branch, is_page_heading: bool
) -> bool:
    """Check whether an element's tag, names or link density mark it as noise.

    Except for ``nav``, ``aside`` and ``footer``, an element is exempt if it contains the article or
    a page-specific (not site-wide) heading.
    """
    if element.tag in ("nav", "aside", "footer"):
        return True
    if branch.has_article or (branch.has_heading and is_page_heading):
        return False
    if element.tag in _NOISE_TAGS or _has_noise_name(element.names):
        return True
    is_container = element.tag not in PROSE_TAGS or element.tag in ("ul", "ol")
    return is_container and branch.link_chars > _MENU_LINK_SHARE * branch.chars


def _build_branch(
    element: Element, stats: NodeStatistics, child_branches: list[_Branch]
) -> _Branch:
    branch = _Branch(sum(map(len, element.texts)), element.link_chars)
    branch.paragraphs = int(element.tag == "p" and not element.names)
    branch.has_heading, weighted_sum = element.tag == "h1", branch.chars * stats.content
    for child in child_branches:
        branch.chars += child.chars
        branch.link_chars += child.link_chars
        branch.paragraphs += child.paragraphs
        branch.has_heading |= child.has_heading
        branch.has_article |= child.has_article
        weighted_sum += child.chars * child.importance
    branch.has_article |= element.tag == "main" or (
        element.tag == "article" and branch.has_heading
    )
    content_weight = _ATTENUATION**stats.styles if child_branches else 1
    content_score = weighted_sum / max(branch.chars, 1)
    branch.importance = (
        1 - content_weight
    ) * stats.presentation + content_weight * content_score
    return branch


def _score_branches(
    page: Page, tree: Mapping[int, NodeStatistics], min_importance: float
) -> dict[Element, _Branch]:
    """Score every element's branch bottom-up, pruning noise."""
    in_article = {page.root: False}
    for element in page.elements[1:]:
        in_article[element] = in_article[element.parent] or _is_article(element.parent)

    branches = {}
    for element in reversed(page.elements):
        child_branches = [branches[child] for child in element.children]
        branch = _build_branch(
            element, tree.get(element.node, _SINGLETON_STATISTICS), child_branches
        )
        is_prose = (
            element.tag in PROSE_TAGS and not element.names and in_article[element]
        )
        is_template = branch.importance < min_importance and not (
            is_prose or branch.has_article
        )
        # Under a node shared by multiple pages, a heading survives pruning only if it varies.
        is_page_heading = in_article[element] or element.node in tree
        is_noise = is_template or _is_marked_as_noise(element, branch, is_page_heading)
        branches[element] = _Branch() if is_noise and element.parent else branch
    return branches


def _is_continuation(element: Element, sibling: Element) -> bool:
    """Check whether a sibling continues the element's text.

    Unnamed containers, and table rows made of containers, are treated as layout.
    """
    if sibling.tag in _BODY_TEXT_TAGS and not sibling.names:
        return True
    if (sibling.tag, sibling.names) != (element.tag, element.names):
        return False
    if element.tag == "tr":
        return not any(cell.children for cell in element.children)
    return bool(element.names) or element.tag not in ("div", "td")


def _find_main_child(
    element: Element, branches: Mapping[Element, _Branch]
) -> Element | None:
    """Return the child that contains the entire article, or None if there is no such child."""
    children = [child for child in element.children if branches[child].chars]
    text_shares = {
        child: branches[child].chars / branches[element].chars for child in children
    }
    with_heading = [child for child in children if branches[child].has_heading]
    with_article = [child for child in children if branches[child].has_article]
    if with_article:
        return max(with_article, key=text_shares.get)
    candidates = (
        [
            c
            for c in with_heading
            if branches[c].paragraphs > 1 and text_shares[c] >= _HEADED_SHARE
        ]
        or [child for child in children if _is_article(child)]
        or [child for child in children if text_shares[child] >= _MAIN_SHARE]
    )
    best = max(candidates, key=text_shares.get, default=None)
    if best is None or best.tag in _BODY_TEXT_TAGS:
        return None
    if with_heading and not branches[best].has_heading:
        return None
    return (
        None
        if any(_is_continuation(best, c) for c in children if c is not best)
        else best
    )


def _find_main_branch(page: Page, branches: Mapping[Element, _Branch]) -> Element:
    element = page.root
    while element.tag != "article" and (child := _find_main_child(element, branches)):
        element = child
    return element


def main_text(
    page: Page, tree: Mapping[int, NodeStatistics], min_importance: float
) -> str:
    """Return the text blocks of the page's main branch, one per line, excluding noise.

    An article mirrored across pages looks like template content. If entropy pruning empties the
    page, or a main branch with the page's heading, fall back to markup heuristics alone.
    """
    branches = _score_branches(page, tree, min_importance)
    if not branches[page.root].has_heading:
        markup_branches = _score_branches(page, {}, min_importance)
        markup_main = _find_main_branch(page, markup_branches)
        if not branches[markup_main if _headings(markup_main) else page.root].chars:
            branches = markup_branches
    main = _find_main_branch(page, branches)
    content_elements = {main, *(_headings(main) if main.parent else ())}
    for element in page.elements:
        if element.parent in content_elements and branches[element].chars:
            content_elements.add(element)
    return "\n".join(
        text for element, text in page.blocks if element in content_elements
    )
