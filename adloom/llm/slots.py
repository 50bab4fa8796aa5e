"""Select the template slot that contains a page's main article."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from adloom.llm.markup import CONTAINERS, Element, Page

# A list or container is a menu if at most this fraction of its text is outside links.
MENU_SHARE = 0.2
# Minimum fraction of a slot's non-template text for a child to count as the article, with and without the headline.
HEADED_SHARE, MAIN_SHARE = 0.25, 0.5
# A slot is itself the article if at least this fraction of its non-template text is outside its child containers.
OWN_SHARE = 0.15


class Slots:
    """Segments a page using the valid token classes of its host's template, or the page alone if there are none."""

    def __init__(self, page: Page, classes: Sequence[dict] = ()):
        self.page = page
        self.class_of = {
            token: index
            for index, token_class in enumerate(classes)
            for token in token_class["token"]
        }
        self.mean_weights = {
            token: weight
            for token_class in classes
            for token, weight in zip(token_class["token"], token_class["weight"])
        }
        self.is_printed = [block.token in self.class_of for block in page.blocks]
        self.headlines = [
            block.element
            for block in page.blocks
            if block.element.tag == "h1" and block.token not in self.class_of
        ]
        self.headed = _with_ancestors(self.headlines)
        self.wrappers = _with_ancestors(
            element
            for element in page.elements
            if element.tag == "main"
            or element.tag == "article"
            and element in self.headed
        )
        self.is_content = self._outside(self._furniture())
        self._content = _ElementTotals(
            block.weight * is_content
            for block, is_content in zip(page.blocks, self.is_content)
        )
        self._printed = _ElementTotals(
            block.weight * is_content * is_template
            for block, is_content, is_template in zip(
                page.blocks, self.is_content, self.is_printed
            )
        )

    def weight(self, element: Element) -> int:
        """Return an element's non-template text length, using the host mean if the template provides one."""
        return self.mean_weights.get(
            element.role, self._content.of(element)
        ) - self._printed.of(element)

    def main_text(self) -> str:
        """Return the article slot's non-template blocks, one per line, plus the headline even if it precedes the slot."""
        slot = self.page.elements[0]
        while slot.tag != "article" and (main_child := self._main_part(slot)):
            slot = main_child
        # A minor container with a template label, such as 'Comments' or 'Sponsored', is site boilerplate.
        labelled = [
            child
            for child in slot.children
            if child.tag in CONTAINERS - {"table"} and self._printed.of(child)
        ]
        is_article = self._outside(
            child
            for child in labelled
            if self.weight(child) < MAIN_SHARE * self.weight(slot)
        )
        block_indices = {
            index
            for index in range(slot.first_block, slot.end_block)
            if self.is_content[index]
            and is_article[index]
            and not self.is_printed[index]
        }
        headline_indices = [
            h1.first_block
            for h1 in self.headlines
            if h1.first_block < slot.end_block and self._may_head(h1)
        ]
        return "\n".join(
            self.page.blocks[index].text
            for index in sorted(block_indices.union(headline_indices[-1:]))
        )

    def _main_part(self, slot: Element) -> Element | None:
        """Return the child container holding the article, or None if it spans several or is directly in `slot`."""
        containers = [
            child
            for child in slot.children
            if child.tag in CONTAINERS and self.weight(child) > 0
        ]
        semantic_matches = [
            child for child in containers if child in self.wrappers
        ] or [child for child in containers if child.tag == "article"]
        if len(semantic_matches) == 1:
            return semantic_matches[0]
        total = self.weight(slot)
        with_headline = [
            child
            for child in containers
            if child in self.headed and child.end_block - child.first_block > 1
        ]
        if (
            len(with_headline) == 1
            and with_headline[0].tag != "section"
            and self.weight(with_headline[0]) >= HEADED_SHARE * total
        ):
            return with_headline[0]
        best = max(containers, key=self.weight, default=None)
        direct_weight = total - sum(map(self.weight, containers))
        if (
            best is None
            or self.weight(best) <= MAIN_SHARE * total
            or direct_weight >= OWN_SHARE * total
        ):
            return None
        # Siblings of the same kind are layout columns if they share a template class, and list items otherwise.
        sibling_classes = [
            self.class_of.get(child.role, child)
            for child in slot.children
            if child.kind == best.kind and child is not best
        ]
        return (
            best
            if not sibling_classes or self.class_of.get(best.role) in sibling_classes
            else None
        )

    def _may_head(self, headline: Element) -> bool:
        """Return whether a headline is in a content block or an article's header."""
        grandparent = headline.parent.parent
        return (
            self.is_content[headline.first_block]
            or grandparent is not None
            and grandparent.tag in ("article", "main")
        )

    def _furniture(self) -> list[Element]:
        """Return menus and elements marked up as boilerplate, except those that wrap the article, as some forms do."""
        non_link_lengths = _ElementTotals(block.weight for block in self.page.blocks)
        text_lengths = _ElementTotals(len(block.text) for block in self.page.blocks)
        page_weight = non_link_lengths.of(self.page.elements[0])

        def is_menu(element: Element) -> bool:
            return element.tag in ("div", "ul", "ol", "table") and non_link_lengths.of(
                element
            ) <= MENU_SHARE * text_lengths.of(element)

        def wraps_article(element: Element) -> bool:
            has_main_content = (
                element in self.headed
                and non_link_lengths.of(element) > MAIN_SHARE * page_weight
            )
            return (
                element in self.wrappers or has_main_content and element.tag != "header"
            )

        return [
            element
            for element in self.page.elements
            if (element.is_furniture or is_menu(element)) and not wraps_article(element)
        ]

    def _outside(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks that are outside all of the given elements."""
        depth_deltas = [0] * (len(self.page.blocks) + 1)
        for element in elements:
            depth_deltas[element.first_block] += 1
            depth_deltas[element.end_block] -= 1
        return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


class _ElementTotals:
    """Prefix sums of per-block values, for computing the total over any element."""

    def __init__(self, values: Iterable[int]):
        self._running = list(accumulate(values, initial=0))

    def of(self, element: Element) -> int:
        return self._running[element.end_block] - self._running[element.first_block]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
