"""Detect licence statements using prioritised regex rules.

Rules match against a text's normalised words. A keyword prefilter limits each rule to the few texts
that contain one of its keywords. When detections overlap, the more specific one takes precedence.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factfold.llm.execution import Columns, batch_to_columns, map_texts
from factfold.llm.license_rules import LICENSE_RULES, LicenseRule
from factfold.llm.ragged import lengths_to_offsets
from factfold.llm.rows import ROW_KEY_SCHEMA, select_keyed_texts
from factfold.llm.words import NON_ALPHANUMERIC_TABLE, SPACE, split_words

_RESULT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_words bigint, detections array<struct<start: bigint, end: bigint, "
    "label: string, evidence: string, confidence: double, suppressed: boolean>>"
)


class Detection(NamedTuple):
    """A match of the rule at index ``rule`` over the word range ``[start, end)``."""

    start: int
    end: int
    priority: int
    rule: int


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Return each document's ``n_words`` and its licence ``detections``, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
    detection has zero-based word offsets ``start`` and ``end`` (exclusive), a ``label``, an
    ``evidence`` type, a ``confidence`` and a ``suppressed`` flag (see
    ``suppress_overlapping_detections``).
    """
    return map_texts(
        select_keyed_texts(documents), _LicenseScanner(rules), _RESULT_SCHEMA
    )


def suppress_overlapping_detections(detections: Sequence[Detection]) -> set[Detection]:
    """Resolve overlaps and return the retained detections.

    A retained detection suppresses lower-priority detections that it overlaps and equal-priority
    detections that it contains. Ties on the same span go to the earlier rule.
    """
    retained: set[Detection] = set()
    retained_by_position: dict[int, list[Detection]] = defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        positions = range(detection.start, detection.end)
        if not any(
            other.priority > detection.priority
            or other.start <= detection.start < detection.end <= other.end
            for position in positions
            for other in retained_by_position[position]
        ):
            retained.add(detection)
            for position in positions:
                retained_by_position[position].append(detection)
    return retained


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword_hash in split_words(
                pa.array([rule.keywords]), NON_ALPHANUMERIC_TABLE
            ).hashes():
                rule_ids_by_keyword[keyword_hash].append(rule_id)
        self._keywords = np.array(list(rule_ids_by_keyword), np.uint64)
        self._gated = list(rule_ids_by_keyword.values())

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], NON_ALPHANUMERIC_TABLE)
        offsets = lengths_to_offsets(words.counts)
        keyword_ids = (
            pc.index_in(words.hashes(), pa.array(self._keywords))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(keyword_ids >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1

        rule_ids_by_row = defaultdict(set)
        for row, keyword_id in set(zip(rows.tolist(), keyword_ids[positions].tolist())):
            rule_ids_by_row[row].update(self._gated[keyword_id])
        detections = [[] for _ in range(len(batch))]
        for row, rule_ids in rule_ids_by_row.items():
            matches = sorted(
                self._detect(words.between(offsets[row], offsets[row + 1]), rule_ids)
            )
            retained = suppress_overlapping_detections(matches)
            detections[row] = [
                self._describe(match, match not in retained) for match in matches
            ]
        return batch_to_columns(batch) | {
            "n_words": words.counts,
            "detections": detections,
        }

    def _detect(self, words: list[bytes], rule_ids: set[int]) -> Iterator[Detection]:
        text = b" %b " % b" ".join(words)
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE)
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            for match in _compile_whole_word_pattern(rule.pattern).finditer(text):
                start, end = np.searchsorted(space_offsets, match.span()).tolist()
                yield Detection(start, end, rule.evidence.value, rule_id)

    def _describe(self, detection: Detection, suppressed: bool) -> tuple:
        rule = self._rules[detection.rule]
        evidence = rule.evidence.name.lower()
        return (
            detection.start,
            detection.end,
            rule.label,
            evidence,
            rule.evidence / 100,
            suppressed,
        )


@cache
def _compile_whole_word_pattern(pattern: str) -> re.Pattern[bytes]:
    return re.compile(f" (?:{pattern})(?= )".encode())
