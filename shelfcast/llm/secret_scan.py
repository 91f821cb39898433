"""Secret scanning for text, including credentials inside nested URL, Unicode, base64 and compressed encodings.

Detectors run on the raw text and on every layer that `layers.decode_layers` extracts from it. A finding is the span
of the original text that encodes the secret, as zero-based, end-exclusive code point offsets. The secret itself
is never returned. A span that would exceed the text's decoding budget is reported as `UNSCANNED_KIND`, so a
decompression bomb can neither exhaust a task's resources nor pass as clean.

Null or empty text has no findings, and long texts are scanned without truncation. Findings are sorted by start,
detector order and end. A span found in several layers is reported once, with the fewest encodings, and a decoded
secret nested in another finding of the same kind is dropped. Duplicate rows get identical results, and empty input
gives empty output. A result column overwrites a `keep` column of the same name.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.layers import Span, decode_layers
from shelfcast.llm.texts import column, vectorize_text_fn, map_text_batches

UNSCANNED_KIND = "unread"

_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: long, end: long, encodings: array<string>>>"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret, which is the last capture group, or the full match if there is none.

    Matches are leftmost-first and non-overlapping. Secrets under `min_length` bytes are dropped and not rescanned.
    With `whole_match`, the span covers the full match, including context such as the key before the secret.
    """

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int = 1
    whole_match: bool = False

    def spans(self, data: bytes) -> Iterator[Span]:
        for match in self.pattern.finditer(data):
            start, end = match.span(self.pattern.groups)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


_ASSIGNMENT = rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = (
    Detector("assign", re.compile(_ASSIGNMENT, re.IGNORECASE), 6),
    Detector("access", re.compile(rb"AKIA[A-Z0-9]+"), 20),
    Detector("hex", re.compile(rb"[0-9a-f]{24,}")),
)
# Optional detectors for vendor-documented formats, to be passed in addition to `DETECTORS`.
ISSUED_TOKEN_DETECTORS = (
    Detector("github", re.compile(rb"gh[oprsu]_[A-Za-z0-9]{36,}")),
    Detector("slack", re.compile(rb"xox[abprs]-[A-Za-z0-9-]{10,}")),
    Detector("stripe", re.compile(rb"[rs]k_live_[A-Za-z0-9]{16,}")),
    Detector(
        "private_key",
        re.compile(rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]+)"),
        32,
    ),
    Detector("url_password", re.compile(rb"://[\w.%+-]++:([\w.%+!$*~=-]++)@"), 6),
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


@dataclass(frozen=True)
class SecretScanner:
    """Finds and redacts secrets. Each text's decoding budget is `spare_bytes` plus `max_expansion` times its size."""

    detectors: Sequence[Detector] = DETECTORS
    max_expansion: int = 64
    spare_bytes: int = 32 * 1024**2

    def scan(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return one row per document with its `keep` columns and its findings (kind, start, end, encodings)."""
        return map_text_batches(
            docs,
            vectorize_text_fn(lambda text: (self.findings(text),)),
            _FINDINGS_SCHEMA,
            keep,
        )

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each finding with `mask`. Overlapping findings are merged into a single mask."""

        def redact_text(text: str, is_null: bool) -> tuple[str | None]:
            parts, position = [], 0
            for _, start, end, _ in self.findings(text):
                if start >= position:
                    parts += text[position:start], mask
                position = max(position, end)
            return (None if is_null else "".join([*parts, text[position:]]),)

        redacted_df = map_text_batches(
            docs,
            vectorize_text_fn(redact_text),
            "text string",
            docs.columns,
            [F.isnull("text")],
        )
        return redacted_df.select(*map(column, docs.columns))

    def findings(self, text: str) -> list[Finding]:
        data, matches = text.encode(), {}
        for layer in decode_layers(
            data, self.spare_bytes + self.max_expansion * len(data)
        ):
            if layer.unread:
                matches.setdefault(
                    (layer.place[0], len(self.detectors), layer.place[1]),
                    layer.encodings,
                )
            for detector_index, detector in enumerate(self.detectors):
                for span in detector.spans(layer.data):
                    start, end = layer.origin(*span)
                    matches.setdefault((start, detector_index, end), layer.encodings)
        if not matches:
            return []
        kinds = [*(detector.kind for detector in self.detectors), UNSCANNED_KIND]
        cumulative_chars = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        return [
            Finding(
                kinds[detector_index],
                int(cumulative_chars[start]) - 1,
                int(cumulative_chars[end - 1]),
                encodings,
            )
            for (start, detector_index, end), encodings in sorted(
                _drop_nested_findings(matches).items()
            )
        ]


def _drop_nested_findings(
    matches: dict[tuple[int, int, int], tuple],
) -> dict[tuple[int, int, int], tuple]:
    """Drop encoded findings nested in another from the same detector. Keys are (start, detector index, end)."""
    filtered, max_end_by_detector = {}, {}
    for (start, detector_index, end), encodings in sorted(
        matches.items(), key=lambda item: (item[0][0], -item[0][2])
    ):
        if not encodings or end > max_end_by_detector.get(detector_index, 0):
            filtered[start, detector_index, end] = encodings
        max_end_by_detector[detector_index] = max(
            end, max_end_by_detector.get(detector_index, 0)
        )
    return filtered
