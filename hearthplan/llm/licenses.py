"""Detect license statements in documents using an ordered list of signature rules.

A single Aho-Corasick pass finds the rule keywords, and each rule's regex runs only on texts that contain
its keyword. Overlapping detections are then resolved. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import Ragged, Words, map_texts, to_struct_array
from hearthplan.llm.corpus import text_or_empty, with_struct_fields
from hearthplan.llm.license_rules import RULES, Rule

_DETECTION_SCHEMA = "rule: int, label: string, confidence: double, first_word: long, n_words: long, suppressed: boolean"
_DETECTION_FIELDS = {
    "rule": pa.int32(),
    "label": pa.string(),
    "confidence": pa.float64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "suppressed": pa.bool_(),
}


class Match(NamedTuple):
    """A word range ``[start, stop)`` matched by the rule at index ``rule``."""

    start: int
    stop: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, the sorted unsuppressed ``licenses``, and their maximum ``confidence``.

    Rules match against normalized text: words (runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased) joined by single spaces. ``detections`` lists every match in text order with its
    rule index and a ``suppressed`` flag. A match is suppressed if it is contained in a longer match or
    overlaps an unsuppressed match from an earlier rule. Null or empty text yields no words, no licenses
    and confidence 0.
    """
    scanner = _LicenseScanner(rules)
    scan_result = map_texts(
        text_or_empty(),
        scanner.scan,
        f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>",
    )

    def is_accepted(detection: Column) -> Column:
        return ~detection["suppressed"] & detection["label"].isNotNull()

    accepted = F.filter("detections", is_accepted)
    summary_cols = {
        "licenses": F.array_sort(F.array_distinct(accepted["label"])),
        "confidence": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
    }
    return with_struct_fields(docs, scan_result).withColumns(summary_cols)


def resolve_overlaps(matches: Sequence[Match]) -> set[Match]:
    """Return non-overlapping matches, dropping nested ones and preferring the earlier rule on overlap."""
    outermost, max_stop = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.stop, match.rule)
    ):
        if match.stop > max_stop:
            outermost.append(match)
            max_stop = match.stop
    accepted, covered_positions = set(), set()
    for match in sorted(outermost, key=lambda match: match.rule):
        if covered_positions.isdisjoint(positions := range(match.start, match.stop)):
            accepted.add(match)
            covered_positions.update(positions)
    return accepted


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            rules_by_keyword[rule.keyword].append(rule_idx)
        self._gated = list(rules_by_keyword.values())
        self._keywords = ahocorasick.Automaton()
        for keyword_id, keyword in enumerate(rules_by_keyword):
            self._keywords.add_word(keyword.encode().decode("latin-1"), keyword_id)
        self._keywords.make_automaton()

    def scan(self, texts: Ragged) -> pa.Array:
        words = Words.of(texts)
        # Prepend a space so that the space before word ``i`` is at ``words.spaced.offsets[i]``.
        normalized = b" " + words.spaced.values.tobytes()
        word_offsets = words.spaced.offsets
        text_offsets = word_offsets[words.offsets]
        keyword_hits = (
            self._keywords.iter(normalized.decode("latin-1")) if self._rules else ()
        )
        hit_ends, keyword_ids = np.fromiter(keyword_hits, np.dtype((np.int64, 2))).T
        matches = defaultdict(list)
        for text_idx, keyword_id in set(
            zip(
                (np.searchsorted(text_offsets, hit_ends) - 1).tolist(),
                keyword_ids.tolist(),
            )
        ):
            for rule_idx in self._gated[keyword_id]:
                for match in self._patterns[rule_idx].finditer(
                    normalized, text_offsets[text_idx], text_offsets[text_idx + 1] + 1
                ):
                    start, stop = (
                        np.searchsorted(word_offsets, match.span())
                        - words.offsets[text_idx]
                    )
                    matches[text_idx].append(Match(int(start), int(stop), rule_idx))
        detections = [
            self._detections(matches[i]) if i in matches else []
            for i in range(len(texts))
        ]
        detections = pa.array(detections, pa.list_(pa.struct(_DETECTION_FIELDS)))
        return to_struct_array(n_words=np.diff(words.offsets), detections=detections)

    def _detections(self, matches: list[Match]) -> list[tuple]:
        accepted = resolve_overlaps(matches)
        detections = []
        for match in sorted(matches):
            rule = self._rules[match.rule]
            n_words = match.stop - match.start
            detections.append(
                (
                    match.rule,
                    rule.label,
                    rule.confidence,
                    match.start,
                    n_words,
                    match not in accepted,
                )
            )
        return detections
