"""Personal data (PII) detection using validated regex matches and a skip-chain CRF for context-dependent entities."""

import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from loanloom.llm.arrays import slice_by_text_bytes
from loanloom.llm.mentions import inject_mentions
from loanloom.llm.skip_chain import Span, Tagger
from loanloom.llm.staging import map_batches, spread, uniform
from loanloom.runtime import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimization: if matching fails at the start of a run of digits, it also fails inside it.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SPAN_SCHEMA = "kind: string, start: long, end: long"


def find_personal_data(
    documents: DataFrame, tagger: Tagger, confidence: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text.

    A span has ``kind``, ``start``, ``end`` and ``by_pattern``. Offsets are in code points, and ``end`` is exclusive.
    Pattern spans come first, ordered by kind as in ``PATTERN_KINDS`` and then by start. Tagger spans follow, ordered
    by kind and start, excluding any that overlap a pattern span.

    Rows are processed independently, including duplicates and rows with a null ID. A null text is treated as empty.
    Other columns are ignored, and empty input returns no rows. Even a very long text is tagged as a single graph,
    which needs about 30 times the text's size in memory.
    """
    detect_fn = partial(
        _find_span_batches,
        documents.sparkSession.sparkContext.broadcast(tagger),
        confidence,
    )
    schema = f"doc_id long, spans array<struct<{_SPAN_SCHEMA}, by_pattern: boolean>>"
    return map_batches(
        spread(documents.select(col("doc_id").cast("long"), "text")), detect_fn, schema
    )


def train_tagger(annotated: DataFrame, max_characters: int = 2_000_000) -> Tagger:
    """Fit the CRF on rows of ``text`` and ``spans``, sampled by hash to at most about ``max_characters`` in total.

    Null texts are skipped, null spans are treated as empty, and duplicate rows count once. A tagger trained without
    any spans tags nothing.
    """
    examples = annotated.filter(col("text").isNotNull()).select("text", "spans")
    sample_fraction = max_characters / (
        examples.agg(F.sum(length("text"))).first()[0] or 1
    )
    sampled_rows = (
        examples.filter(uniform(xxhash64("text")) < sample_fraction)
        .distinct()
        .collect()
    )
    sampled_rows.sort(key=lambda row: row.text)
    spans = [
        [Span(span["kind"], span["start"], span["end"]) for span in row.spans or ()]
        for row in sampled_rows
    ]
    return Tagger.fit([row.text for row in sampled_rows], spans)


def generate_synthetic_examples(
    documents: DataFrame, count: int = 3000, max_documents: int = 600
) -> DataFrame:
    """Generate training rows for an unannotated corpus by injecting synthetic entities into excerpts of its texts.

    About ``count`` excerpts are taken from at most ``max_documents`` documents, so that the tagger learns the
    corpus's non-entity vocabulary.
    """
    texts = documents.filter(col("text").isNotNull()).select(
        xxhash64("doc_id", "text").alias("draw"), "text"
    )
    sampled_hashes = [
        row.draw
        for row in texts.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    ]
    sampled_texts = texts.filter(col("draw").isin(sampled_hashes)).distinct()
    generate_fn = partial(
        _generate_example_batches, count // max(len(sampled_hashes), 1) or 1
    )
    return materialize(
        map_batches(
            sampled_texts,
            generate_fn,
            f"text string, spans array<struct<{_SPAN_SCHEMA}>>",
        )
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = (
        Span(kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_emails(text), *numeric_spans]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind in brackets. A span that overlaps an earlier one is merged into it."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each ``@``.

    This takes linear time, whereas a left-to-right search would backtrack over every word.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _combine_spans(text: str, tagged: list[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    if pattern_spans and tagged:
        covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        tagged = [span for span in tagged if not covered[span.start : span.end].any()]
    return [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in sorted(tagged)),
    ]


def _find_span_batches(
    tagger: Broadcast, confidence: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({**_SPAN_FIELDS, "by_pattern": pa.bool_()}))
    for batch in slice_by_text_bytes(batches):
        spans = map(
            _combine_spans,
            batch["text"].fill_null("").to_pylist(),
            tagger.value.tag(batch["text"], confidence),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(list(spans), spans_type)}
        )


def _generate_example_batches(
    per_document: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
    )
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        rng, words = random.Random(row["draw"]), row["text"].split(" ")
        texts, spans = zip(*(inject_mentions(words, rng) for _ in range(per_document)))
        yield pa.record_batch([texts, spans], schema)
