"""Extract a page's article text from the variable slots of its host's template.

Repeated records, such as comments and teasers, are removed first, followed by fixed template text,
elements that the markup identifies as boilerplate, and link lists. The article is the remaining
region whose slots vary most across pages.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

from parcelmill.llm.markup import Block, parse_page, token

_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_REGION_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_RECORD_TAGS = frozenset(["article", "div", "li", "section"])
_LINK_DENSITY_THRESHOLD = 0.7
_MAX_LABEL_CHARS = 60
_MAX_BYLINE_CHARS = 200


class Slot(NamedTuple):
    """Text statistics for one element across a host's pages.

    Attributes:
        chars: Mean number of characters per page, excluding link text.
        own_chars: The portion of ``chars`` that appears on no other page.
        vector: Occurrence vector of the element's equivalence class; None if not in a template.
        repeats: Whether the element can occur more than once on a page.
    """

    chars: float
    own_chars: float
    vector: int | None = None
    repeats: bool = False


class Template(NamedTuple):
    """A host's fixed-text tokens and its variable slots, keyed by element role."""

    fixed: set[int]
    slots: dict[int, Slot]


def build_template(members: list[dict]) -> Template:
    """Build a template from the tokens that are reachable from the page root."""
    children = defaultdict(list)
    for member in members:
        children[member["parent"]].append(member)
    template, parents = Template(set(), {}), [0]
    while parents:
        for member in children.pop(parents.pop(), ()):
            if member["is_element"]:
                template.slots[member["token"]] = Slot(
                    *(member[name] for name in Slot._fields)
                )
                parents.append(member["token"])
            else:
                template.fixed.add(member["token"])
    return template


def extract_article_text(html: str, template: Template) -> str:
    """Return the text of the slots that make up a page's article."""
    blocks = [
        b for b in parse_page(html) if isinstance(b, Block) and not b.element.furniture
    ]
    blocks = _drop_repeated_records(blocks, template)
    blocks = [b for b in blocks if token(b.element.role, b.text) not in template.fixed]
    blocks = _drop_link_lists(_drop_boilerplate(blocks))
    slots = _resolve_slots(blocks, template)
    return "\n".join(
        block.text
        for block in _drop_recurring_slots(_find_main_region(blocks, slots), slots)
    )


def _drop_repeated_records(blocks: list[Block], template: Template) -> list[Block]:
    """Drop repeated containers that hold prose and a label or link of the same equivalence class."""
    containers = defaultdict(lambda: defaultdict(list))
    for block in blocks:
        for element in block.element.path:
            if element.tag in _RECORD_TAGS:
                containers[element.role][element].append(block)

    def get_label_roles(container: list[Block]) -> set[int]:
        counts = Counter(block.element.role for block in container)
        return {
            b.element.role
            for b in container
            if counts[b.element.role] == 1 and _is_label(b)
        }

    def is_record(role: int) -> bool:
        instances = containers[role].values()
        slot = template.slots.get(role)
        if len(instances) == 1 and not (slot and slot.repeats):
            return False
        shared_labels = set.intersection(*map(get_label_roles, instances))
        if slot:
            known_labels = shared_labels & template.slots.keys()
            shared_labels = {
                label
                for label in known_labels
                if template.slots[label].vector == slot.vector
            }
        inner_blocks = [block for container in instances for block in container]
        has_prose = slot or any(
            len(block.text) > _MAX_LABEL_CHARS for block in inner_blocks
        )
        has_title = any(map(_is_title, inner_blocks))
        return bool(
            shared_labels
            and has_prose
            and len(inner_blocks) > len(instances)
            and not has_title
        )

    record_roles = set(filter(is_record, containers))
    return [
        b
        for b in blocks
        if record_roles.isdisjoint(element.role for element in b.element.path)
    ]


def _is_label(block: Block) -> bool:
    return _is_link(block) or (
        len(block.text) <= _MAX_LABEL_CHARS and not _is_heading(block)
    )


def _is_link(block: Block) -> bool:
    return block.linked >= _LINK_DENSITY_THRESHOLD * len(block.text)


def _is_heading(block: Block) -> bool:
    return block.element.tag in _HEADING_TAGS


def _is_title(block: Block) -> bool:
    return block.element.tag == "h1"


def _drop_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks inside a form or an element named like "sidebar", unless it wraps the article."""
    suspects = [
        {element for element in block.element.path if element.suspect}
        for block in blocks
    ]
    wrappers = next((s for b, s in zip(blocks, suspects) if _is_title(b)), set())
    if not wrappers and all(suspects):
        article_suspects = next(
            (s for b, s in zip(blocks, suspects) if b.element.in_article), ()
        )
        wrappers = {element for element in article_suspects if not element.in_article}
    return [
        block
        for block, block_suspects in zip(blocks, suspects)
        if block_suspects <= wrappers
    ]


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop slots with high link density and slots that only hold teasers below linked headings."""
    excess_link_chars = Counter()
    counts = Counter()
    teaser_counts = Counter()
    for previous, block in zip([None, *blocks], blocks):
        role = block.element.role
        excess_link_chars[role] += block.linked - _LINK_DENSITY_THRESHOLD * len(
            block.text
        )
        counts[role] += 1
        teaser_counts[role] += bool(
            previous and _is_heading(previous) and _is_link(previous)
        )
    list_roles = {
        role
        for role in counts
        if excess_link_chars[role] >= 0 or teaser_counts[role] == counts[role] > 1
    }
    return [
        block
        for block in blocks
        if _is_title(block) or block.element.role not in list_roles
    ]


def _resolve_slots(blocks: list[Block], template: Template) -> dict[int, Slot]:
    """Map each block's element role to its template slot, falling back to this page's counts."""
    chars = Counter()
    for block in blocks:
        chars[block.element.role] += len(block.text) - block.linked
    return {role: template.slots.get(role) or Slot(n, n) for role, n in chars.items()}


def _find_main_region(blocks: list[Block], slots: dict[int, Slot]) -> list[Block]:
    """Descend from the page root while a single region holds most of the page-specific text.

    The descent stops at an element with paragraphs of its own, whose subregions are all part of
    the article. A region that contains the title or is marked up as the article gets a large score
    boost, which is reduced if the rest of its text is no longer than a byline.
    """

    def score_region(region: list[Block]) -> float:
        roles = {block.element.role for block in region if not _is_title(block)}
        weight = sum(slots[role].own_chars + 1 for role in roles)
        tags = (
            element.tag for block in region for element in block.element.path[depth:]
        )
        if {"h1", "article", "main"}.isdisjoint(tags):
            return weight
        return weight * (12 if weight > _MAX_BYLINE_CHARS else 3)

    selected, depth = blocks, 1
    while selected and selected[0].element.path[depth - 1].tag != "article":
        regions, direct_blocks = defaultdict(list), []
        for block in selected:
            path = block.element.path
            in_region = len(path) > depth and path[depth].tag in _REGION_TAGS
            (regions[path[depth].role] if in_region else direct_blocks).append(block)
        best = max(regions.values(), key=score_region, default=[])
        others_score = sum(
            score_region(region) for region in regions.values() if region is not best
        )
        # A region with no nested elements may just be the longest of several paragraphs.
        is_leaf = all(len(block.element.path) == depth + 1 for block in best)
        min_ratio = 20 if is_leaf else 1 if any(map(_is_title, best)) else 1.5
        has_subheading = not others_score and any(
            _is_heading(b) and not _is_title(b) for b in direct_blocks
        )
        if has_subheading or score_region(best) <= max(
            min_ratio * others_score, 10 * score_region(direct_blocks)
        ):
            break
        selected, depth = best, depth + 1
    if any(map(_is_title, selected)):
        return selected
    selected_ids = set(map(id, selected))
    return [block for block in blocks if id(block) in selected_ids or _is_title(block)]


def _drop_recurring_slots(blocks: list[Block], slots: dict[int, Slot]) -> list[Block]:
    """Drop slots whose text mostly recurs across the host's pages, such as ads and notices."""

    def unique_ratio(block: Block) -> float:
        slot = slots[block.element.role]
        return slot.own_chars / slot.chars if slot.chars else 1.0

    main_block = max(
        blocks, key=lambda block: slots[block.element.role].own_chars, default=None
    )
    return [
        b
        for b in blocks
        if _is_heading(b) or unique_ratio(b) >= unique_ratio(main_block) / 8
    ]
