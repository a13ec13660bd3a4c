"""Detect personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A trained tagger adds what they miss, such as `ann at example dot
com` or a phone number without its country code. Each row is scanned independently, with no shuffle.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from matinee.llm.arrays import iter_batch_slices
from matinee.llm.frames import add_derived_columns, sample_texts
from matinee.llm.spans import SPANS_TYPE, redact
from matinee.llm.tagger import Span, SpanTagger

# Standard formats. (*SKIP) does not change the matches; it avoids retrying a long run at every offset.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

_NUMBER_PATTERN = regex.compile(r"[0-9]+")
_OBFUSCATED_EMAIL_PATTERN = regex.compile(
    r"\w\s?(?:@|[\s\[(]at[\s\])]).*\w\s?(?:\.|[\s\[(]dot[\s\])]\s?)\w"
)
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_DETECTION_ARROW_TYPE = pa.struct([*_SPAN_ARROW_TYPE, ("is_learned", pa.bool_())])
_DETECTIONS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, is_learned: boolean>>"
)
_SLICE_BYTES = 2 << 20
_EXCERPT_CHARS = 80


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a `personal_data` column of spans (kind, start, end, is_learned), sorted by kind and then start.

    Every valid regex match is included. Matches are leftmost and non-overlapping within each kind,
    and substrings of an invalid match are not retried. A tagger span is added if it is valid and
    overlaps no valid regex match. A null text has no spans.
    """
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }

    def detect_spans(texts: pa.Array) -> pa.Array:
        detections = [
            sorted(
                _reconcile_spans(text or "", tagger_spans),
                key=lambda span: (kind_order[span[0]], span[1]),
            )
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES)
            for text, tagger_spans in zip(
                texts[batch_slice].to_pylist(), tagger.tag(texts[batch_slice])
            )
        ]
        return pa.array(detections, pa.list_(_DETECTION_ARROW_TYPE))

    # Mark the UDF nondeterministic, or Spark would run it once for a filter on the spans and again for the column.
    spans = arrow_udf(detect_spans, _DETECTIONS_SCHEMA).asNondeterministic()("text")
    return add_derived_columns(
        docs,
        [col("text")],
        lambda rows: rows.select("row", spans.alias("personal_data")),
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Run `find_personal_data` and replace every span in `text` with its kind. A null text stays null."""
    return find_personal_data(docs, tagger).withColumn(
        "text", redact(col("text"), col("personal_data"))
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans of all regex matches that pass validation."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Check whether a value is valid for its kind, regardless of formatting. Unknown kinds always pass."""
    numbers = _NUMBER_PATTERN.findall(value)
    digits = "".join(numbers)
    if kind == "email":
        return "@" in value or bool(_OBFUSCATED_EMAIL_PATTERN.search(value))
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in numbers
        )
    if kind in ("card", "phone") and any(map(str.isalpha, value)):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def build_training_excerpts(docs: DataFrame, max_docs: int = 10_000) -> DataFrame:
    """Build tagger training rows (text, spans) from at most `max_docs` texts of an unlabelled corpus.

    Excerpts are weakly labelled by the regexes. To help the tagger generalize beyond them, matches are
    augmented with alternative formats and with negative examples that substitute a non-PII number or phrase.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"text": e, "spans": s}
                for text in batch["text"]
                for e, s in _generate_excerpts(text.as_py())
            ]
            yield pa.RecordBatch.from_pylist(
                rows,
                pa.schema(
                    [("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
                ),
            )

    return sample_texts(docs, max_docs).mapInArrow(
        label_batches, f"text string, spans {SPANS_TYPE}"
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _reconcile_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
    starts = [span[1] for span in pattern_spans]
    max_ends = [0, *accumulate((span[2] for span in pattern_spans), max)]
    learned_spans = [
        (kind, start, end, True)
        for kind, start, end in tagger_spans
        if max_ends[bisect_left(starts, end)] <= start
        and is_valid(kind, text[start:end])
    ]
    return [(*span, False) for span in pattern_spans] + learned_spans


def _generate_excerpts(text: str) -> Iterator[tuple[str, list[Span]]]:
    rng = random.Random(text)
    spans = find_pattern_spans(text)

    def build_excerpt(
        start: int, end: int, value: str, kind: str | None
    ) -> tuple[str, list[Span]]:
        context_chars = max(_EXCERPT_CHARS - len(value), 0)
        prefix = text[max(start - rng.randint(0, context_chars), 0) : start]
        suffix = text[end : end + context_chars - len(prefix)]
        offset = len(prefix) + len(value)
        labels = find_pattern_spans(prefix) + [
            (k, s + offset, e + offset) for k, s, e in find_pattern_spans(suffix)
        ]
        return prefix + value + suffix, labels + (
            [(kind, len(prefix), offset)] if kind else []
        )

    for kind, start, end in rng.sample(spans, min(len(spans), 4)):
        for _ in range(4):
            yield build_excerpt(
                start,
                end,
                rng.choice(_generate_obfuscations(kind, text[start:end])),
                kind,
            )
        yield build_excerpt(start, end, text[start:end], kind)
        for _ in range(2):
            yield build_excerpt(start, end, _generate_negative_example(rng), None)
    if not spans and rng.random() < 0.2:
        number_match = _NUMBER_PATTERN.search(text)
        position = number_match.start() if number_match else rng.randint(0, len(text))
        yield build_excerpt(position, position, "", None)


def _generate_obfuscations(kind: str, value: str) -> list[str]:
    """Return obfuscated or reformatted variants of a value that the regexes may miss."""
    if kind == "email":
        replacements = [
            (" at ", " dot "),
            ("[at]", "[dot]"),
            (" [at] ", "."),
            ("(at)", "."),
            (" @ ", "."),
        ]
        local_part, domain = value.split("@")
        return [local_part + at + domain.replace(".", dot) for at, dot in replacements]
    if kind == "ip":
        return [value.replace(".", dot) for dot in ("[.]", "(.)", " dot ")]
    digits = "".join(_NUMBER_PATTERN.findall(value))
    if kind == "card":
        return [
            sep.join(digits[i : i + 4] for i in range(0, len(digits), 4))
            for sep in (" ", "-", ".", "/")
        ]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    return [
        f"({area}) {exchange}-{line}",
        *[sep.join((area, exchange, line)) for sep in "-. "],
    ]


def _generate_negative_example(rng: random.Random) -> str:
    a, b, c = (rng.randint(1, 28) for _ in range(3))
    year = rng.randint(1900, 2100)
    amount = rng.randint(0, 10 ** rng.randint(2, 10))
    examples = [
        f"{year}",
        f"{year}-{a:02}-{b:02}",
        f"{year}-{a:02}-{b:02} {c:02}:{a:02}",
        f"{a}/{b}/{year}",
    ]
    examples += [
        f"{amount:,}",
        f"${amount:,}.{c:02}",
        f"{a}.{b}.{c}",
        f"v{a}.{b}",
        f"at {a}:{b:02}",
        f"({year})",
        "at",
    ]
    return rng.choice(examples)
