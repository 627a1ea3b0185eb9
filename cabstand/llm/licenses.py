"""License detection using priority-ordered signature rules.

The rules are the regular expressions in `license_signatures.txt`. A keyword prefilter lets most
texts skip regex matching entirely. When detections overlap, the earlier rule takes precedence. A
detection contained in a longer one of the same or a higher-priority tier is suppressed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.batches import split_by_bytes
from cabstand.llm.frames import limit_arrow_batch_size, select_texts

# Phrases that are always reported, regardless of any overlapping signature matches.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BASE_CONFIDENCE = 0.5
_NON_ALNUM_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NON_ALNUM_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_NON_ALNUM_BYTES),
)
_INNERMOST_GROUP_PATTERN = re.compile(r"\((?:\?:)?([^()]*)\)(?:[?*+]|\{[0-9,]+})?")
_DETECTION_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "label": pa.string(),
    "tier": pa.string(),
    "confidence": pa.float64(),
}
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(pa.struct(_DETECTION_FIELDS)),
    }
)


class Detection(NamedTuple):
    """A license match covering the zero-based word range [`start`, `end`)."""

    start: int
    end: int
    label: str
    tier: str
    confidence: float


@dataclass(frozen=True)
class Signature:
    """A detection rule. With confidence 0 it suppresses overlapping matches but is not reported."""

    label: str
    pattern: str
    tier: str
    confidence: float

    def keywords(self) -> frozenset[bytes]:
        """Return the literal words that every match must contain."""
        masked_pattern, num_replaced = re.sub(r"\[[^]]*]", "#", self.pattern), 1
        while num_replaced:
            masked_pattern, num_replaced = _INNERMOST_GROUP_PATTERN.subn(
                _group_placeholder, masked_pattern
            )
        words = re.split(r" (?![?*{])", masked_pattern)
        if "|" in masked_pattern or not any(map(str.isalnum, words)):
            raise ValueError(
                f"a signature needs a plain word outside brackets: {self.pattern}"
            )
        return frozenset(word.encode() for word in words if word.isalnum())


def read_signatures(rules_text: str | None = None) -> list[Signature]:
    """Parse signatures in the format of `license_signatures.txt`, defaulting to that file."""
    if rules_text is None:
        rules_text = (
            resources.files(__package__) / "license_signatures.txt"
        ).read_text("utf-8")
    signatures, tier, confidence = [], "", "1"
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            tier, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            signatures.append(
                Signature(*line.split(maxsplit=1), tier, float(confidence))
            )
    return signatures


def scan_licenses(
    documents_df: DataFrame,
    signatures: Sequence[Signature] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `detections` in text order, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Every occurrence of one of the
    `phrases` is reported in the `base` tier. Null and empty texts have no words or detections.
    Duplicate rows and rows with null ids each produce an output row.
    Long texts are not truncated, extra columns are ignored, and empty input produces no rows.
    """
    signatures = read_signatures() if signatures is None else signatures

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(signatures, phrases)
        for batch in split_by_bytes(batches, "text"):
            word_counts, detections = zip(*map(scanner.scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], word_counts, detections], schema=_RESULT_SCHEMA
            )

    encoded_df = select_texts(documents_df).withColumn(
        "text", col("text").cast("binary")
    )
    return limit_arrow_batch_size(encoded_df).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


class LicenseScanner:
    """Applies signatures, given in priority order, to one text at a time."""

    def __init__(self, signatures: Sequence[Signature], phrases: Mapping[str, str]):
        base_rules = (
            Signature(phrases[phrase], phrase, "base", _BASE_CONFIDENCE)
            for phrase in phrases
        )
        self._rules = [*signatures, *base_rules]
        self._tiers = list(dict.fromkeys(rule.tier for rule in self._rules))
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in self._rules
        ]
        self._needs = [rule.keywords() for rule in self._rules]
        self._keywords = frozenset().union(*self._needs)
        self._gated_by: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, keywords in enumerate(self._needs):
            self._gated_by[max(sorted(keywords), key=len)].append(rule_id)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and license detections for a UTF-8 text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        found_keywords = self._keywords.intersection(words)
        candidate_ids = (
            rule_id
            for keyword in found_keywords
            for rule_id in self._gated_by.get(keyword, ())
        )
        rule_ids = sorted(
            rule_id
            for rule_id in candidate_ids
            if self._needs[rule_id] <= found_keywords
        )
        detections = (
            list(self._detect(b" %b " % b" ".join(words), rule_ids)) if rule_ids else []
        )
        base_detections = [
            detection for detection in detections if detection.tier == "base"
        ]
        resolved_detections = self._resolve(
            [detection for detection in detections if detection.tier != "base"]
        )
        return len(words), sorted([*base_detections, *resolved_detections])

    def _detect(
        self, normalized_text: bytes, rule_ids: list[int]
    ) -> Iterator[Detection]:
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        )
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            for match in self._patterns[rule_id].finditer(normalized_text):
                start, end = np.searchsorted(space_offsets, match.span()).tolist()
                yield Detection(
                    start,
                    end,
                    _format_label(rule.label, match),
                    rule.tier,
                    rule.confidence,
                )

    def _resolve(self, by_priority: list[Detection]) -> Iterator[Detection]:
        """Drop detections nested in one of an equal or higher tier, then resolve overlaps by priority."""
        contained = set()
        max_end_by_tier = [0] * len(self._tiers)
        for detection in sorted(
            dict.fromkeys(by_priority), key=lambda d: (d.start, -d.end)
        ):
            tier = self._tiers.index(detection.tier)
            if detection.end <= max(max_end_by_tier[: tier + 1]):
                contained.add(detection)
            max_end_by_tier[tier] = max(max_end_by_tier[tier], detection.end)
        covered_positions: set[int] = set()
        for detection in by_priority:
            positions = range(detection.start, detection.end)
            if detection not in contained and covered_positions.isdisjoint(positions):
                covered_positions.update(positions)
                if detection.confidence:
                    yield detection


def _group_placeholder(group: re.Match) -> str:
    """Return a regex group's placeholder, keeping any outer spaces that all alternatives share."""
    alternatives = group[1].split("|")
    has_leading_space, has_trailing_space = (
        all(alt[index] == " " for alt in alternatives) for index in (0, -1)
    )
    return " " * has_leading_space + "#" + " " * has_trailing_space


def _format_label(template: str, match: re.Match) -> str:
    """Format the label with the captured version, if any, normalizing "2" or "2 0" to 2.0."""
    if not match.lastindex:
        return template.replace("-{}", "")
    return template.format(".".join([*match[1].decode().split(), "0"][:2]))
