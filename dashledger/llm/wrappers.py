"""Wrapper induction: align the DOM trees of a host's pages to separate the site template from page content.

A *wrapper* is a tree of *slots*. Each page is aligned with it by simple tree matching (Yang, 1991), and unmatched
nodes are added as new slots. Text that repeats in a slot across pages is treated as template. The article is the
subtree that contains most of the varying text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter

from dashledger.llm.dom import TEXT_TAGS, Block, Element, parse_page

# Above the first limit, siblings with the same label are treated as a list rather than as layout.
# Above the second (distinct labels), siblings are distinguished by tag only.
_MAX_LAYOUT_SIBLINGS = 6
_MAX_SIBLING_LABELS = 100

# Share of the varying text required to descend into a child. The threshold is lower if it contains the headline.
_DOMINANT_SHARE, _HEADLINE_SHARE = 0.6, 0.25

_MAX_LINK_DENSITY = 0.6
_MIN_TEMPLATE_RATIO = 0.1
_MAX_BYLINE_CHARS = 40


class _Slot:
    """A wrapper node, with text statistics from the pages aligned to it."""

    def __init__(self, label: tuple[str, ...]):
        self.label = label
        self.children: list[_Slot] = []
        self.pages: set[tuple[str, ...]] = set()
        self.chars = self.link_chars = 0
        self.texts: Counter[str] = Counter()
        self.template: set[str] = set()
        self.varying_chars = 0.0
        self.holds_comments = False

    def walk(self) -> Iterator["_Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def settle(self, template_threshold: float, total_pages: int) -> None:
        """Recursively identify template text and compute the average number of varying characters per page."""
        # A few pages may share a paragraph by chance. With only two pages, all of the slot's text must match.
        is_constant_slot = set(self.texts.values()) == {total_pages}
        min_pages = max(
            template_threshold * len(self.pages),
            _MIN_TEMPLATE_RATIO * total_pages,
            2 if is_constant_slot else 3,
        )
        self.template = {
            text for text, page_count in self.texts.items() if page_count >= min_pages
        }
        template_chars = sum(len(text) * self.texts[text] for text in self.template)
        self.varying_chars = max(
            self.chars - template_chars - self.link_chars, 0
        ) / max(len(self.pages), 1)
        for child in self.children:
            child.settle(template_threshold, total_pages)


class _Part:
    """A node in one page's tree. Similar sibling elements, such as paragraphs, are merged into one part."""

    def __init__(self, label: tuple[str, ...], elements: Sequence[Element]):
        self.label = label
        self.tag = elements[0].tag
        self.is_furniture = elements[0].is_furniture
        self.blocks = [block for element in elements for block in element.blocks]
        self.children = _group_siblings(
            [child for element in elements for child in element.children]
        )
        self.chars = sum(len(block.text) for block in self.blocks) + sum(
            child.chars for child in self.children
        )
        self.tags = {self.tag}.union(*(child.tags for child in self.children))
        self.slot: _Slot | None = None

    def walk(self) -> Iterator["_Part"]:
        """Yield this part and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def _group_siblings(siblings: Sequence[Element]) -> list[_Part]:
    if not siblings:
        return []
    labels = [element.label for element in siblings]
    if len(set(labels)) > _MAX_SIBLING_LABELS:
        labels = [label[:1] for label in labels]
    counts, groups = Counter(labels), {}
    for position, (label, element) in enumerate(zip(labels, siblings)):
        should_merge = element.tag in TEXT_TAGS or counts[label] > _MAX_LAYOUT_SIBLINGS
        groups.setdefault(
            (label, element.is_furniture, None if should_merge else position), []
        ).append(element)
    return [_Part(label, elements) for (label, _, _), elements in groups.items()]


def extract_articles(pages: Sequence[str], template_threshold: float) -> list[str]:
    """Induce a wrapper from pages of a single host and return each page's main text."""
    wrapper, trees = _Slot(()), []
    for html in pages:
        root, title = parse_page(html)
        tree = _Part((), [root])
        _merge_into_wrapper(
            wrapper,
            tree,
            _simple_tree_matching(wrapper, tree)[1],
            _get_dedup_key(tree, title),
        )
        trees.append(tree)
    wrapper.settle(template_threshold, len(wrapper.pages))
    _mark_comments(wrapper)
    return [
        "\n\n".join(block.text for block in sorted(_extract_content_blocks(tree)))
        for tree in trees
    ]


def _get_dedup_key(tree: _Part, title: str) -> tuple[str, ...]:
    """Return a key shared by duplicates of an article, so they count once and are not mistaken for template."""
    parts = list(tree.walk())
    longest = max(
        (
            block.text
            for part in parts
            if not part.is_furniture
            for block in part.blocks
        ),
        key=len,
        default="",
    )
    return (
        title,
        longest,
        *(block.text for part in parts if part.tag == "h1" for block in part.blocks),
    )


def _simple_tree_matching(slot: _Slot, part: _Part) -> tuple[int, tuple]:
    """Return the score and ``(slot, part, child pairs)`` triples of the best order- and ancestry-preserving matching.

    A node whose text also matches counts double, which breaks ties between siblings with the same label.
    """
    labels = {child.label for child in part.children}
    prev_row = [(0, ())] * (len(part.children) + 1)
    for child_slot in (child for child in slot.children if child.label in labels):
        row = [(0, ())]
        for column, child in enumerate(part.children):
            best = max(prev_row[column + 1], row[column], key=itemgetter(0))
            if child.label == child_slot.label:
                (score, pairs), (child_score, child_pairs) = prev_row[
                    column
                ], _simple_tree_matching(child_slot, child)
                if score + child_score > best[0]:
                    best = score + child_score, (
                        *pairs,
                        (child_slot, child, child_pairs),
                    )
            row.append(best)
        prev_row = row
    score, pairs = prev_row[-1]
    return score + 1 + any(block.text in slot.texts for block in part.blocks[:1]), pairs


def _merge_into_wrapper(
    slot: _Slot, part: _Part, pairs: tuple, page_key: tuple[str, ...]
) -> None:
    """Merge a page into the wrapper. An unmatched child gets a new slot after its previous sibling's slot."""
    part.slot = slot
    if page_key not in slot.pages:
        link_chars = {block.text: block.link_chars for block in part.blocks}
        slot.pages.add(page_key)
        slot.texts.update(link_chars.keys())
        slot.chars += sum(map(len, link_chars))
        slot.link_chars += sum(link_chars.values())
    matches = {
        child: (child_slot, child_pairs) for child_slot, child, child_pairs in pairs
    }
    position = 0
    for child in part.children:
        if child not in matches:
            slot.children.insert(position, _Slot(child.label))
        child_slot, child_pairs = matches.get(child) or (slot.children[position], ())
        position = slot.children.index(child_slot, position) + 1
        _merge_into_wrapper(child_slot, child, child_pairs, page_key)


def _mark_comments(slot: _Slot) -> None:
    """Flag comments without explicit markup: identically structured records with bylines whose count varies by page."""
    if slot.label[:1] == ("article",):
        return
    records_by_structure = defaultdict(list)
    for child in slot.children:
        _mark_comments(child)
        fields = [node for node in child.walk() if node.chars]
        if child.label[0] == "div" and len(fields) > 1 and any(map(_is_byline, fields)):
            records_by_structure[tuple(node.label for node in child.walk())].append(
                child
            )
    for records in records_by_structure.values():
        if len({len(record.pages) for record in records}) > 1:
            others = [child for child in slot.children if child not in records]
            is_thread = not slot.chars and all(
                other.label[0] in ("h2", "h3", "h4", "form") for other in others
            )
            for comment_slot in [slot, *records] if is_thread else records:
                comment_slot.holds_comments = True


def _is_byline(slot: _Slot) -> bool:
    return (
        slot.label[0] == "div" and slot.chars <= _MAX_BYLINE_CHARS * slot.texts.total()
    )


def _extract_content_blocks(tree: _Part) -> list[Block]:
    """Return the blocks in the page's article region, excluding template text and link lists."""
    _drop_boilerplate(tree, tree.chars)
    region, headlines = tree, []
    while region.tag != "article" and (dominant := _find_dominant_child(region)):
        headlines += [
            part
            for child in region.children[: region.children.index(dominant)]
            for part in _find_headlines(child)
        ]
        region = dominant
    parts = [*region.walk(), *([] if _find_headlines(region) else headlines[-1:])]
    content = [
        part
        for part in parts
        if part.slot.link_chars <= _MAX_LINK_DENSITY * part.slot.chars
        or part.tag == "h1"
    ]
    return [
        block
        for part in content
        for block in part.blocks
        if block.text not in part.slot.template
    ]


def _drop_boilerplate(part: _Part, page_chars: int) -> None:
    """Prune declared or detected boilerplate in place, unless it wraps the main content.

    Ads and comments also vary between pages, so template detection alone would miss them.
    """
    part.children = [
        child
        for child in part.children
        if not (child.is_furniture or child.slot.holds_comments)
        or "main" in child.tags
        or (
            child.tag != "header"
            and "h1" in child.tags
            and 2 * child.chars > page_chars
        )
    ]
    for child in part.children:
        _drop_boilerplate(child, page_chars)


def _find_headlines(part: _Part) -> list[_Part]:
    return (
        [node for node in part.walk() if node.tag == "h1" and node.slot.varying_chars]
        if "h1" in part.tags
        else []
    )


def _count_varying_chars(part: _Part) -> float:
    return sum(node.slot.varying_chars for node in part.walk() if node.tag != "h1")


def _find_dominant_child(part: _Part) -> _Part | None:
    """Return the child that contains the whole article, or None if there is no such child."""
    container_chars = {
        child: _count_varying_chars(child)
        for child in part.children
        if child.tag not in TEXT_TAGS
    }
    total = _count_varying_chars(part)
    with_headline = [
        child
        for child, chars in container_chars.items()
        if _find_headlines(child)
        and (chars > _HEADLINE_SHARE * total or "article" in child.tags)
    ]
    for child in with_headline or [
        child
        for child, chars in container_chars.items()
        if chars > _DOMINANT_SHARE * total
    ]:
        if child.tags & {"article", "main"} or not any(
            _is_article_continuation(other, child) for other in part.children
        ):
            return child
    return None


def _is_article_continuation(sibling: _Part, container: _Part) -> bool:
    """Check whether the article extends beyond ``container`` into a sibling paragraph or similar section."""
    is_similar = sibling.label == container.label and (
        len(sibling.label) > 1 or sibling.tag == "section"
    )
    return (
        sibling is not container
        and (is_similar or sibling.label == ("p",))
        and _count_varying_chars(sibling) > 0
    )
