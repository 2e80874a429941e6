"""Greedy string tiling of token lists with Running Karp-Rabin matching (RKR-GST; Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1

# Tokens covered by a tile are marked by replacing them with None.
_Tokens = list[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return matches of at least ``min_length`` tokens that do not overlap in either list, longest first.

    Ties are broken by earliest position in ``item``, then in ``text``. None never matches.
    The search length is halved on each pass, so short matches are only searched for among still unmarked tokens.
    """
    item, text, tiles = list(item), list(text), []
    search_length = min(len(item), len(text))
    while search_length >= min_length:
        heap = [
            (-match.length, match)
            for match in _maximal_matches(item, text, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            parts = list(_unmarked_parts(item, text, match))
            if parts == [match]:
                tiles.append(match)
                item[match.item_start : match.item_start + match.length] = [
                    None
                ] * match.length
                text[match.text_start : match.text_start + match.length] = [
                    None
                ] * match.length
                continue
            for part in parts:
                if part.length >= search_length:
                    heapq.heappush(heap, (-part.length, part))
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return tiles


class IndexedText:
    """A text with a precomputed hash index, so tiling an item only processes the regions the two have in common."""

    def __init__(self, text: Sequence[int | None], min_length: int):
        self._text, self._min_length = text, min_length
        self._starts = _starts_by_hash(text, min_length)

    def tiles(self, item: Sequence[int]) -> list[Tile]:
        """Return the :func:`greedy_string_tiling` of ``item`` against the indexed text."""
        item_hashes = _starts_by_hash(item, self._min_length)
        positions, previous_end = [], 0
        for start in sorted(
            start
            for window_hash in item_hashes
            for start in self._starts.get(window_hash, ())
        ):
            if start > previous_end:
                positions.append(None)
            positions.extend(range(max(start, previous_end), start + self._min_length))
            previous_end = start + self._min_length
        candidate_tokens = [
            None if position is None else self._text[position] for position in positions
        ]
        tiles = greedy_string_tiling(item, candidate_tokens, self._min_length)
        return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]


def _starts_by_hash(tokens: _Tokens, length: int) -> dict[int, list[int]]:
    starts = defaultdict(list)
    for start, window_hash in _window_hashes(tokens, length):
        starts[window_hash].append(start)
    return starts


def _window_hashes(tokens: _Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield (start, rolling hash) for every window of ``length`` consecutive unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (base_power * tokens[end - length] if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield end - length + 1, window_hash


def _maximal_matches(item: _Tokens, text: _Tokens, min_length: int) -> Iterator[Tile]:
    """Yield maximal unmarked matches of at least ``min_length`` tokens, verifying hash hits to rule out collisions."""

    def tokens_match(i: int, t: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= t < len(text)
            and item[i] is not None
            and item[i] == text[t]
        )

    item_starts = _starts_by_hash(item, min_length)
    if not item_starts:
        return
    for text_start, window_hash in _window_hashes(text, min_length):
        for item_start in item_starts.get(window_hash, ()):
            if tokens_match(item_start - 1, text_start - 1):
                continue
            match_length = 0
            while tokens_match(item_start + match_length, text_start + match_length):
                match_length += 1
            if match_length >= min_length:
                yield Tile(item_start, text_start, match_length)


def _unmarked_parts(item: _Tokens, text: _Tokens, match: Tile) -> Iterator[Tile]:
    def is_unmarked(offset: int) -> bool:
        return (
            item[match.item_start + offset] is not None
            and text[match.text_start + offset] is not None
        )

    for unmarked, offsets in groupby(range(match.length), is_unmarked):
        if unmarked:
            offsets = list(offsets)
            yield Tile(
                match.item_start + offsets[0],
                match.text_start + offsets[0],
                len(offsets),
            )
