"""Detection and masking of plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.llm.execution import Columns, map_batches, with_text_columns
from panelrisk.llm.transducers import TRANSDUCERS, Transducer, normalise

_EMAIL_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PII_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)


class PiiSpan(NamedTuple):
    """A PII match over code points ``[start, end)``. ``disguised`` is true if it was found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Scanning backwards from each "@" takes linear time. A single regex for the whole address would not.
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        local_part = _EMAIL_LOCAL_PART_RE.match(
            text[search_start : domain.start()][::-1]
        )
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        search_start = domain.end() if local_part else domain.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IPV4_RE.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD_RE.finditer(text):
        digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE_RE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def find_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[PiiSpan]:
    """Return all PII spans in a text, ordered by kind and then position. De-obfuscation only ever adds spans."""
    normalised = normalise(text, transducers)
    spans = []
    for kind, detect in DETECTORS.items():
        plain_spans = [PiiSpan(kind, start, end, False) for start, end in detect(text)]
        obfuscated_spans = []
        for normalised_span in (
            detect(normalised.text) if normalised.text != text else ()
        ):
            start, end = normalised.source_span(*normalised_span)
            n_before = bisect_right(plain_spans, start, key=lambda span: span.start)
            if not n_before or plain_spans[n_before - 1].end < end:
                obfuscated_spans.append(PiiSpan(kind, start, end, True))
        spans += sorted(plain_spans + obfuscated_spans)
    return spans


def mask_spans(text: str, spans: Sequence[PiiSpan]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add a ``pii_spans`` column with a :class:`PiiSpan` for each PII match in the full ``text``.

    A null or empty text has no spans. All rows and columns are preserved, except that an existing ``pii_spans``
    column is replaced.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return [[find_spans(text, transducers) for text in texts.to_pylist()]]

    return with_text_columns(docs, detect_batch, _PII_SPANS_SCHEMA)


def mask_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Replace PII in ``text`` with tags. Null texts stay null, and all rows and other columns are preserved."""

    def mask_batch(batch: pa.RecordBatch) -> Columns:
        masked_texts = [
            text and mask_spans(text, find_spans(text, transducers))
            for text in batch["text"].to_pylist()
        ]
        return [
            masked_texts if name == "text" else batch[name]
            for name in batch.column_names
        ]

    return map_batches(docs, mask_batch, docs.schema)
