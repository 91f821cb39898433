"""Decode nested encodings and map every decoded span back to the original bytes.

A worklist starts with the input text. Each decoder scans each layer for spans in its encoding, and the decoded
output is queued as a new layer until no new layers appear. Layers are deduplicated by source span and content
hash. This stops recursion on self-containing archives and avoids reprocessing layers that two decoders can
reach in either order.
"""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import zstandard

Span = tuple[int, int]
# Maps a span of decoded bytes to the span that encodes it.
SpanMapper = Callable[[int, int], Span]
# A decoder takes a layer's bytes and the maximum number of bytes it needs to produce per encoded span.
Decoder = Callable[[bytes, int], Iterator[tuple[bytes, SpanMapper]]]

_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
_UNICODE_OBFUSCATION = re.compile(
    rb"""
      \\(?: u[0-9A-Fa-f]{4} | u\{[0-9A-Fa-f]{1,5}\} | U000[0-9A-Fa-f]{5} | x[0-9A-Fa-f]{2} | ["'/\\nrt] )
    | &(?: \#[0-9]{1,6} | \#[xX][0-9A-Fa-f]{1,5} | amp | apos | colon | equals | plus | quot | sol );
    | \xef(?: \xbc[\x81-\xbf] | \xbd[\x80-\x9e] )                       # full-width ASCII
    | \xe2(?: \x80[\x8b-\x8d] | \x81\xa0 ) | \xef\xbb\xbf | \xc2\xad    # invisible characters
    | \x00(?= [\s\x21-\x7e] (?:\x00|\Z) )                               # the gaps of ASCII in UTF-16
    """,
    re.VERBOSE,
)
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# At least 12 bytes in standard or URL-safe base64. A line of 60 or more characters may wrap onto the next.
_BASE64_RUN = re.compile(rb"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+")
_PLAIN_WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+")
_LINE_BREAK = re.compile(rb"\r?\n")
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams, and the fixed header of a deflated ZIP member.
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd|PK\x03\x04.{4}\x08\x00.{20}",
    re.DOTALL,
)
_MAX_WINDOW_BYTES = 128 * 1024**2
_INPUT_CHUNK_BYTES = 512


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded bytes, the `encodings` removed to get them (outermost first), and a span mapper for each.

    An `unread` layer exceeded the decoding budget and has empty `data`.
    """

    data: bytes
    place: Span
    encodings: tuple[str, ...] = ()
    way_back: tuple[SpanMapper, ...] = ()
    unread: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Map a non-empty span of this layer to the span of the original bytes that encodes it."""
        for span_mapper in self.way_back:
            start, end = span_mapper(start, end)
        return start, end


def decode_layers(
    data: bytes, budget: int, decoders: dict[str, Decoder] | None = None
) -> Iterator[DecodedLayer]:
    """Yield `data` and every layer nested within it, breadth-first.

    Each layer consumes its size times its depth from `budget`, so neither a decompression bomb nor unbounded
    nesting can exhaust a task's resources. A layer that exceeds the budget is yielded as `unread`, never dropped,
    and halves the remaining budget to account for the work spent decoding it.
    """
    worklist = deque([DecodedLayer(data, (0, len(data)))])
    seen = set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        depth = len(layer.encodings) + 1
        for encoding, decoder in (decoders or DECODERS).items():
            for content, span_mapper in decoder(layer.data, budget // depth + 1):
                source_span = layer.origin(*span_mapper(0, len(content)))
                encodings = (*layer.encodings, encoding)
                dedup_key = source_span, blake2b(content, digest_size=16).digest()
                if dedup_key in seen:
                    continue
                seen.add(dedup_key)
                if len(content) * depth > budget:
                    budget //= 2
                    yield DecodedLayer(b"", source_span, encodings, unread=True)
                    continue
                budget -= len(content) * depth
                worklist.append(
                    DecodedLayer(
                        content, source_span, encodings, (span_mapper, *layer.way_back)
                    )
                )


def _replace_escapes(
    data: bytes, span: Span, pattern: re.Pattern, unescape: Callable[[bytes], bytes]
) -> tuple[bytes, SpanMapper]:
    """Return the unescaped `span` and its span mapper. Any part of a replacement maps to its whole escape sequence."""
    result = bytearray()
    output_starts = array("I")
    source_starts = array("I")
    escape_lengths = array("B")

    def append_segment(
        segment: bytes, source_start: int, escape_length: int = 0
    ) -> None:
        if segment:
            output_starts.append(len(result))
            source_starts.append(source_start)
            escape_lengths.append(escape_length)
            result.extend(segment)

    position, stop = span
    for match in pattern.finditer(data, position, stop):
        append_segment(data[position : match.start()], position)
        append_segment(unescape(match[0]), match.start(), len(match[0]))
        position = match.end()
    append_segment(data[position:stop], position)

    def find_source_span(offset: int) -> Span:
        index = bisect_right(output_starts, offset) - 1
        if escape_lengths[index]:
            return source_starts[index], source_starts[index] + escape_lengths[index]
        source_offset = source_starts[index] + offset - output_starts[index]
        return source_offset, source_offset + 1

    return bytes(result), lambda start, end: (
        find_source_span(start)[0],
        find_source_span(end - 1)[1],
    )


def _make_escape_decoder(
    pattern: re.Pattern, unescape: Callable[[bytes], bytes]
) -> Decoder:
    """Build a decoder that unescapes whole lines, so that a secret stays in the same layer as its key name."""

    def decode(data: bytes, _limit: int) -> Iterator[tuple[bytes, SpanMapper]]:
        for line_span in _find_matching_line_spans(pattern, data):
            content, span_mapper = _replace_escapes(data, line_span, pattern, unescape)
            if content:
                yield content, span_mapper

    return decode


def _find_matching_line_spans(pattern: re.Pattern, data: bytes) -> list[Span]:
    """Return the spans of the lines in which a match starts, merging consecutive lines."""
    spans, end = [], 0
    while match := pattern.search(data, end):
        start = data.rfind(b"\n", 0, match.start()) + 1
        if spans and start == end:
            start, _ = spans.pop()
        end = data.find(b"\n", match.end()) + 1 or len(data)
        spans.append((start, end))
    return spans


def _deobfuscate_unicode(disguise: bytes) -> bytes:
    if disguise.startswith(b"\\x"):
        return binascii.a2b_hex(disguise[2:])
    if disguise.startswith((b"\\u", b"\\U")):
        return chr(int(disguise[2:].strip(b"{}"), 16)).encode(errors="replace")
    if disguise.startswith(b"\\"):
        return _CONTROL_ESCAPES.get(disguise[1:], disguise[1:])
    if disguise.startswith(b"&"):
        return html.unescape(disguise.decode()).encode()
    return (
        unicodedata.normalize("NFKC", disguise.decode())
        .encode("ascii", "ignore")
        .strip(b"\x00")
    )


def _decode_base64(data: bytes, _limit: int) -> Iterator[tuple[bytes, SpanMapper]]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or a name."""

    def map_span(
        unwrapped_mapper: SpanMapper, offset: int, start: int, end: int
    ) -> Span:
        return unwrapped_mapper(offset + 4 * start // 3, offset + (4 * end + 2) // 3)

    for match in _BASE64_RUN.finditer(data):
        if _PLAIN_WORD.fullmatch(match[0]):
            continue
        unwrapped, unwrapped_mapper = _replace_escapes(
            data, match.span(), _LINE_BREAK, lambda _: b""
        )
        for offset in range(4):
            encoded = unwrapped[offset:].translate(_URLSAFE_TO_STANDARD_BASE64)
            decodable = encoded[:-1] if len(encoded) % 4 == 1 else encoded
            yield binascii.a2b_base64(decodable + b"=="), partial(
                map_span, unwrapped_mapper, offset
            )


class _ZstandardDecompressor:
    """Adapts Zstandard to the stdlib decompressor interface. It has no output limit, so input is fed in small chunks."""

    _BITE_BYTES = 8

    def __init__(self):
        self._stream = zstandard.ZstdDecompressor(
            max_window_size=_MAX_WINDOW_BYTES
        ).decompressobj(write_size=8192)
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, limit: int) -> bytes:
        content, consumed = bytearray(), 0
        while consumed < len(chunk) and len(content) < limit and not self.eof:
            content += self._stream.decompress(
                chunk[consumed : consumed + self._BITE_BYTES]
            )
            consumed, self.eof = consumed + self._BITE_BYTES, self._stream.eof
        self.unused_data = self._stream.unused_data + chunk[consumed:]
        return bytes(content[:limit])


_raw_deflate_decompressor = partial(zlib.decompressobj, -zlib.MAX_WBITS)
_DECOMPRESSOR_BY_FIRST_BYTE = {
    b"\x1f": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    b"\x78": zlib.decompressobj,
    b"B": bz2.BZ2Decompressor,
    b"\xfd": partial(lzma.LZMADecompressor, memlimit=_MAX_WINDOW_BYTES),
    b"\x28": _ZstandardDecompressor,
    b"P": _raw_deflate_decompressor,
}


def _decode_compressed(data: bytes, limit: int) -> Iterator[tuple[bytes, SpanMapper]]:
    """Decompress streams and ZIP members, even if truncated. Every output byte maps to its whole source stream.

    Raw deflate, as used in single sign-on URLs, has no header, so it is accepted only if it spans the whole layer.
    """
    content, end = _decompress(
        raw_deflate := _raw_deflate_decompressor(), data, 0, limit
    )
    if content and end == len(data) and (raw_deflate.eof or len(content) == limit):
        yield content, lambda _start, _end: (0, len(data))
    position = 0
    while header := _COMPRESSION_MAGIC.search(data, position):
        start, first_byte = header.start(), header[0][:1]
        if first_byte == b"P":
            # The ZIP header ends with the lengths of the file name and extra field, which precede the content.
            start = header.end() + sum(struct.unpack("<HH", header[0][-4:]))
        content, end = _decompress(
            _DECOMPRESSOR_BY_FIRST_BYTE[first_byte](), data, start, limit
        )
        if content:
            yield content, lambda _start, _end, stream_span=(
                header.start(),
                end,
            ): stream_span
        position = max(end, header.end()) if end > start else header.end()


def _decompress(decompressor, data: bytes, start: int, limit: int) -> tuple[bytes, int]:
    """Return a stream's content up to any corruption, and its end offset (`len(data)` if `limit` is reached)."""
    content, end = bytearray(), start
    while end < len(data) and not decompressor.eof:
        chunk = data[end : end + _INPUT_CHUNK_BYTES]
        try:
            content += decompressor.decompress(chunk, limit - len(content))
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        end = (
            len(data)
            if len(content) == limit
            else end + len(chunk) - len(decompressor.unused_data)
        )
    return bytes(content), end


DECODERS: dict[str, Decoder] = {
    "url": _make_escape_decoder(
        _PERCENT_ESCAPE, lambda escape: binascii.a2b_hex(escape[1:])
    ),
    "unicode": _make_escape_decoder(_UNICODE_OBFUSCATION, _deobfuscate_unicode),
    "base64": _decode_base64,
    "compressed": _decode_compressed,
}
