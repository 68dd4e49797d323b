"""Wrapper induction: union-free regular expressions over the tags and text of a site's pages.

This follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). Each page yields an initial wrapper,
and two wrappers are generalised by aligning them and resolving each mismatch:

- text that differs becomes a slot, while text that never differs stays a constant;
- a sequence that occurs several times in a row becomes a repeated group, ``(...)+``;
- a sequence present in only one wrapper becomes optional, ``(...)?``.

Each term also tracks its occurrence count and total text length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from tillbook.llm.markup import HEADING_TAGS, LINK, TEXT, HtmlNode

MAX_GROUP_LENGTH = 4

# Above these limits the least frequent terms are pruned and their text mass is added to their
# parents. Terms that occur at least half of the time are always kept, so large templates are still
# recognised. Nodes that match no term are scored using only their own page.
MAX_CHILDREN = 100
MAX_TERMS = 1000

PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}

# Text counts as template text once it is identical on this many distinct pages.
MIN_TEMPLATE_PAGES = 3

# Text mass weights: the decay per level of nesting, and the discount for template text.
NESTED_WEIGHT, TEMPLATE_WEIGHT = 1 / 3, 0.01


@dataclass(eq=False)
class Term:
    """A wrapper tree node: an element, a group or text. ``constant`` is the hash of the text."""

    label: str
    children: list[Term]
    count: int = 1
    chars: int = 0
    constant: int | None = None
    optional: bool = False
    repeated: bool = False
    # The text mass of pruned children, and whether any of them was a non-text term.
    forgotten_mass: float = 0
    forgot_elements: bool = False
    # The HTML nodes of the current page that this term represents.
    parts: list[HtmlNode] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def is_text(self) -> bool:
        return self.label in (TEXT, LINK)

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.is_text:
            body = "#slot" if self.constant is None else "#constant"
        elif not self.is_group:
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_wrapper(node: HtmlNode) -> Term:
    """Build the wrapper for a single page, collapsing repeated sequences."""
    if node.text:
        chars = node.chars - node.link_chars
        constant = zlib.crc32(node.text.encode())
        return Term(node.label, [], 1, chars, constant, parts=[node])
    children = _collapse_repeats([build_wrapper(child) for child in node.children])
    for size in range(2, min(MAX_GROUP_LENGTH, len(children) // 2) + 1):
        labels = [child.label for child in children]
        ngrams = list(zip(*[labels[offset:] for offset in range(size)]))
        repeats = {
            a for a, b in zip(ngrams, ngrams[size:]) if a == b and len(set(a)) == size
        }
        if repeats:
            children = _collapse_repeats(_group_terms(children, repeats))
    return Term(node.label, children, parts=[node])


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge ``other`` into ``wrapper`` so it matches the pages of both. Mutates both inputs."""
    wrapper.count += other.count
    wrapper.chars += other.chars
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.forgotten_mass += other.forgotten_mass
    wrapper.forgot_elements |= other.forgot_elements
    wrapper.parts += other.parts
    if wrapper.constant != other.constant:
        wrapper.constant = None
    children = []
    for left, right in _align_terms(wrapper.children, other.children):
        if left and right:
            children.append(generalise(left, right))
        else:
            children.append(left or right)
            children[-1].optional = True
    wrapper.children = children
    if len(children) > MAX_CHILDREN:
        term_counts = [(child.count, child) for child in children]
        _prune_children(
            wrapper, _select_frequent_terms(term_counts, MAX_CHILDREN, wrapper.count)
        )
    return wrapper


def match(page: Term, wrapper: Term | None) -> Iterator[tuple[HtmlNode, Term]]:
    """Yield each HTML node with its matching site wrapper term, falling back to its page term."""
    for node in page.parts:
        yield node, wrapper or page
    for site_term, page_term in _align_terms(
        wrapper.children if wrapper else [], page.children
    ):
        if page_term:
            yield from match(page_term, site_term)


def is_constant(term: Term | None, min_pages: float) -> bool:
    """Return whether the term is non-repeated text identical on at least ``min_pages`` pages."""
    return (
        bool(term)
        and term.constant is not None
        and not term.repeated
        and term.count >= min_pages
    )


def compute_text_mass(term: Term, cache: dict[Term, float]) -> float:
    """Return a term's non-link character count, down-weighting nested and template text."""
    if term not in cache:
        total = term.chars * (
            TEMPLATE_WEIGHT if is_constant(term, MIN_TEMPLATE_PAGES) else 1
        )
        for child in term.children:
            total += compute_text_mass(child, cache) * _weight_in_parent(child)
        cache[term] = total + term.forgotten_mass
    return cache[term]


def prune_wrapper(wrapper: Term) -> Term:
    """Prune infrequent terms beyond ``MAX_TERMS`` in place, keeping shallower terms on ties."""
    term_counts = [(wrapper.count, wrapper)]
    for count, term in term_counts:
        term_counts += [(min(count, child.count), child) for child in term.children]
    if len(term_counts) > MAX_TERMS:
        retained_terms = _select_frequent_terms(term_counts, MAX_TERMS, wrapper.count)
        for term in retained_terms:
            _prune_children(term, retained_terms)
    return wrapper


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, omitting its HTML nodes."""

    def encode_term(term: Term) -> list:
        fields = (
            term.count,
            term.chars,
            term.constant,
            int(term.optional),
            int(term.repeated),
        )
        if term.forgotten_mass or term.forgot_elements:
            fields += term.forgotten_mass, int(term.forgot_elements)
        return [term.label, [encode_term(child) for child in term.children], *fields]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(serialized: str) -> Term:
    """Deserialize a wrapper produced by ``to_json``."""

    def decode_term(label: str, children: list, *fields) -> Term:
        return Term(label, [decode_term(*child) for child in children], *fields)

    return decode_term(*json.loads(serialized))


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Merge adjacent terms with the same label and similar structure into one repeated term."""
    merged = terms[:1]
    for term in terms[1:]:
        if (
            term.label == merged[-1].label
            and _jaccard_similarity(
                _descendant_labels(merged[-1]), _descendant_labels(term)
            )
            > 0.5
        ):
            generalise(merged[-1], term).repeated = True
        else:
            merged.append(term)
    return merged


def _group_terms(terms: list[Term], groups: set[tuple[str, ...]]) -> list[Term]:
    """Wrap each sequence of terms whose labels match an entry of ``groups`` in a group term."""
    if not groups:
        return terms
    labels, grouped, pos = tuple(term.label for term in terms), [], 0
    while pos < len(terms):
        ngrams = (labels[pos : pos + size] for size in range(MAX_GROUP_LENGTH, 1, -1))
        matched = next((ngram for ngram in ngrams if ngram in groups), ())
        members = terms[pos : pos + max(len(matched), 1)]
        group = Term(
            f"({' '.join(matched)})", members, min(term.count for term in members)
        )
        grouped.append(group if matched else terms[pos])
        pos += len(members)
    return grouped


def _align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences in order, maximising the number and similarity of matched terms."""
    if [term.label for term in left] == [term.label for term in right]:
        return list(zip(left, right))
    groups = {
        tuple(child.label for child in term.children)
        for term in left + right
        if term.is_group
    }
    left, right = _group_terms(left, groups), _group_terms(right, groups)
    if min(len(left), len(right)) <= MAX_CHILDREN:
        return _find_best_alignment(left, right)

    # Scoring all pairs of two long sequences takes quadratic memory. Match their common runs of
    # labels first, then align the gaps in chunks.
    pairs = []
    matcher = SequenceMatcher(
        None, [term.label for term in left], [term.label for term in right]
    )
    for _, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_span = left[left_start:left_end]
        right_span = right[right_start:right_end]
        for i in range(0, max(len(left_span), len(right_span)), MAX_CHILDREN):
            pairs += _align_terms(
                left_span[i : i + MAX_CHILDREN], right_span[i : i + MAX_CHILDREN]
            )
    return pairs


def _find_best_alignment(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    label_sets = {term: _descendant_labels(term) for term in left + right}
    scores = [[0.0] * (len(right) + 1)]
    for left_term in reversed(left):
        row = [0.0] * (len(right) + 1)
        next_row = scores[0]
        for j in reversed(range(len(right))):
            row[j] = max(next_row[j], row[j + 1])
            if left_term.label == right[j].label:
                match_score = 0.5 + _jaccard_similarity(
                    label_sets[left_term], label_sets[right[j]]
                )
                row[j] = max(row[j], next_row[j + 1] + match_score)
        scores.insert(0, row)

    pairs, j = [], 0
    for left_term, row, next_row in zip(left, scores, scores[1:]):
        while j < len(right) and row[j] == row[j + 1] > next_row[j]:
            pairs.append((None, right[j]))
            j += 1
        is_match = row[j] > next_row[j]
        pairs.append((left_term, right[j] if is_match else None))
        j += is_match
    return pairs + [(None, term) for term in right[j:]]


def _select_frequent_terms(
    term_counts: Sequence[tuple[int, Term]], limit: int, total_count: int
) -> set[Term]:
    """Return the top ``limit`` terms by count, plus any with at least half of ``total_count``."""
    ranked = enumerate(sorted(term_counts, key=lambda pair: -pair[0]))
    return {
        term
        for rank, (count, term) in ranked
        if rank < limit or 2 * count >= total_count
    }


def _prune_children(parent: Term, retained_terms: set[Term]) -> None:
    """Drop children not in ``retained_terms``, preserving the text mass of their ancestors."""
    for child in parent.children:
        if child not in retained_terms:
            parent.forgotten_mass += compute_text_mass(child, {}) * _weight_in_parent(
                child
            )
            parent.forgot_elements |= not child.is_text
    parent.children = [child for child in parent.children if child in retained_terms]


def _weight_in_parent(term: Term) -> float:
    if term.is_text or term.is_group or term.tag in PARAGRAPH_TAGS:
        return 1
    is_text_only = not term.forgot_elements and all(
        child.is_text for child in term.children
    )
    return 1 if term.repeated and is_text_only else NESTED_WEIGHT


def _descendant_labels(term: Term) -> set:
    """Return the child labels and the (child, grandchild) label pairs."""
    pairs = {
        (child.label, grandchild.label)
        for child in term.children
        for grandchild in child.children
    }
    return pairs | {child.label for child in term.children}


def _jaccard_similarity(left: set, right: set) -> float:
    return 1.0 if left == right else len(left & right) / len(left | right)
