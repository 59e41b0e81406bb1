"""In-memory reference implementation of one host's style tree, computing entropy directly from its definition."""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

from alertctl.llm.markup import Role, parse_outline


class NodeOccurrence(NamedTuple):
    """A node on one page: its child labels, character counts per sentence, and the full page text."""

    style: tuple[str, ...]
    sentences: Counter
    link_chars: int
    wording: tuple[str, ...]


def extract_nodes(html: str) -> dict[tuple, NodeOccurrence]:
    """Return a page's nodes keyed by path, in document order, excluding those marked up as boilerplate."""
    nodes, roles, blocks = parse_outline(html)
    blocks = [
        (index, text) for index, text in blocks if not roles[index] & Role.FURNITURE
    ]
    paths = []
    nodes_by_path = {}
    page_text = tuple(text for _, text in blocks)
    for node, role in zip(nodes, roles):
        paths.append((*(paths[node.parent] if paths else ()), node.label, node.place))
        if not role & Role.FURNITURE:
            nodes_by_path[paths[-1]] = NodeOccurrence(
                tuple(node.style), Counter(), node.link_chars, page_text
            )
    for index, text in blocks:
        for sentence in re.split(r"[.!?|·•] |[。！？]", re.sub("[0-9]+", "0", text)):
            nodes_by_path[paths[index]].sentences[sentence] += len(sentence)
    return nodes_by_path


def entropy(counts: list[int], base: int) -> float:
    total = sum(counts)
    return -sum(count / total * math.log(count / total, base) for count in counts)


def compute_node_stats(occurrences: list[NodeOccurrence]) -> dict[str, float]:
    base = len(occurrences) + 1
    styles = Counter(occurrence.style for occurrence in occurrences)
    char_counts = Counter()
    pages_by_sentence = defaultdict(list)
    for occurrence in occurrences:
        char_counts.update(occurrence.sentences)
        for sentence in occurrence.sentences:
            pages_by_sentence[sentence].append(occurrence.wording)
    shared_sentences = {
        sentence: pages
        for sentence, pages in pages_by_sentence.items()
        if any(page != pages[0] for page in pages)
    }
    repeated_chars = sum(
        char_counts[sentence] * entropy([1] * len(pages), base)
        for sentence, pages in shared_sentences.items()
    )
    total_chars = char_counts.total()
    non_link_ratio = (
        max(
            0,
            1 - sum(occurrence.link_chars for occurrence in occurrences) / total_chars,
        )
        if total_chars
        else 0
    )
    return {
        "pages": len(occurrences),
        "styles": len(styles),
        "presentation": entropy(list(styles.values()), base),
        "content": (
            (1 - repeated_chars / total_chars) * non_link_ratio if total_chars else 0
        ),
        "unlinked": non_link_ratio,
        "chars": total_chars / len(occurrences),
    }


def compute_reference_tree_stats(htmls: list[str]) -> list[list[dict[str, float]]]:
    """Return the node statistics for each page of a host."""
    pages = [extract_nodes(html) for html in htmls]
    occurrences_by_path = defaultdict(list)
    for page in pages:
        for path, occurrence in page.items():
            occurrences_by_path[path].append(occurrence)
    stats_by_path = {
        path: compute_node_stats(occurrences)
        for path, occurrences in occurrences_by_path.items()
    }
    return [[stats_by_path[path] for path in page] for page in pages]
