"""Simple tree matching (Yang, 1991) for sibling lists of any length."""

from __future__ import annotations

import numpy as np

# Base score for a matched node pair. As a tie-breaker, a pair scores one extra if both or neither are links.
_PAIR_KEY_BASE = 1 << 31


class TreeShape:
    """The structure of a tree, without text content. Identical structures have the same ``key``."""

    __slots__ = ("label", "is_link", "children", "size", "key")

    def __init__(self, label: str, is_link: bool, children: list[TreeShape]):
        self.label = label
        self.is_link = is_link
        self.children = children
        self.size = 1 + sum(child.size for child in children)
        self.key = hash((label, is_link, *(child.key for child in children)))


def match_siblings(
    left: list[TreeShape], right: list[TreeShape]
) -> tuple[int, dict[int, int]]:
    """Return the maximum number of node pairs preserving order and ancestry, and a ``right``-to-``left`` index map."""
    score, matches = _align(left, right, {})
    return score // _PAIR_KEY_BASE, matches


def _align(
    left: list[TreeShape], right: list[TreeShape], cache: dict
) -> tuple[int, dict[int, int]]:
    """Align two sibling lists. Identical subtrees score highest, so the common prefix and suffix need no search."""
    prefix_len, suffix_len, min_len = 0, 0, min(len(left), len(right))
    while prefix_len < min_len and left[prefix_len].key == right[prefix_len].key:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and left[-1 - suffix_len].key == right[-1 - suffix_len].key
    ):
        suffix_len += 1
    matches = {index: index for index in range(prefix_len)}
    matches |= {
        len(right) - offset: len(left) - offset for offset in range(1, suffix_len + 1)
    }
    score = (_PAIR_KEY_BASE + 1) * sum(right[index].size for index in matches)
    if prefix_len + suffix_len == min_len:
        return score, matches
    middle_score, middle_matches = _align_dp(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        cache,
    )
    return score + middle_score, matches | {
        prefix_len + j: prefix_len + i for j, i in middle_matches.items()
    }


def _align_dp(
    left: list[TreeShape], right: list[TreeShape], cache: dict
) -> tuple[int, dict[int, int]]:
    """Fill the dynamic programming table row by row, storing two bits per cell for the traceback."""
    indices_by_label: dict[str, dict[int, list[int]]] = {}
    for j, shape in enumerate(right):
        indices_by_label.setdefault(shape.label, {}).setdefault(shape.key, []).append(j)
    shape_groups = {
        label: [np.array(indices) for indices in by_key.values()]
        for label, by_key in indices_by_label.items()
    }

    best_scores = np.zeros(len(right) + 1, np.int64)
    backpointers = []
    for i in reversed(range(len(left))):
        if left[i].label not in shape_groups:
            continue
        match_scores = np.full(len(best_scores), -1, np.int64)
        for group in shape_groups[left[i].label]:
            match_scores[group] = (
                _match_score(left[i], right[group[0]], cache) + best_scores[group + 1]
            )
        skip_scores = best_scores
        best_scores = np.maximum.accumulate(
            np.maximum(best_scores, match_scores)[::-1]
        )[::-1]
        backpointers.append(
            (
                i,
                np.packbits(
                    [match_scores == best_scores, skip_scores == best_scores], axis=1
                ),
            )
        )

    matches, j = {}, 0
    for i, bits in reversed(backpointers):
        is_match, is_skip = np.unpackbits(bits, axis=1)
        j += int((is_match[j:] | is_skip[j:]).argmax())
        if is_match[j]:
            matches[j] = i
            j += 1
    return int(best_scores[0]), matches


def _match_score(left: TreeShape, right: TreeShape, cache: dict) -> int:
    cache_key = left.key, right.key
    if cache_key not in cache:
        cache[cache_key] = (
            _PAIR_KEY_BASE
            + (left.is_link == right.is_link)
            + _align(left.children, right.children, cache)[0]
        )
    return cache[cache_key]
