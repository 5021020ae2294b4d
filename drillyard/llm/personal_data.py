"""Personal data in texts: fixed patterns, and a tagger for what they miss.

Emails, IP addresses, card and phone numbers that follow the patterns are always
found. They also label the examples that train a character-level LSTM with CRF
transitions, which adds spans that read alike but break a pattern, such as a phone
number without its plus sign. All these kinds hold a digit or an @, so the tagger
reads the stretches around those: in overlapping windows, whose emissions are
averaged before one decoding of the whole stretch.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import sample_of, stored
from drillyard.llm.tagger import Tagger

KINDS = ["email", "ip", "card", "phone"]
NAME = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a run of digits that fails from its start also fails from within
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
WINDOW, STRIDE, AROUND = 48, 24, 20
EXAMPLES = 3000
SHORTEST = 7  # characters of a span that only the tagger finds

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, every second one doubled."""
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order."""
    if not MARK.search(text):
        return []
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and NAME.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, 0, found.end()))
            free = found.end()
        at = text.find("@", max(free, at + 1))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text that hold a digit or an @ between white space, with some
    characters around them, merged where they touch."""
    found: list[list[int]] = []
    for m in WORD.finditer(text):
        if not MARK.search(m[0]):
            continue
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def character_codes(text: str) -> np.ndarray:
    """ASCII characters by themselves with all digits alike, others as one class."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes < 128, codes, 127)
    return np.where((codes >= 48) & (codes <= 57), 48, codes)


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a stretch and where they start; 0 fills up."""
    starts = np.arange(0, max(1, len(codes) - WINDOW + STRIDE), STRIDE)
    padded = np.concatenate([codes, np.zeros(WINDOW + STRIDE, np.int64)])
    return padded[starts[:, None] + np.arange(WINDOW)], starts


def tags_of(text_start: int, size: int, spans: list[Span]) -> np.ndarray:
    """0 outside, then for each kind one tag for its first character and one for the rest."""
    tags = np.zeros(size, np.int64)
    for start, kind, end in spans:
        if text_start <= start and end <= text_start + size and not tags[start - text_start:end - text_start].any():
            tags[start - text_start:end - text_start] = 2 + 2 * kind
            tags[start - text_start] = 1 + 2 * kind
    return tags


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            spans = pattern_spans(text or "")
            starts = [span[0] for span in spans]
            for start, end in stretches(text or ""):
                codes = character_codes(text[start:end])
                tags = tags_of(start, end - start, spans[bisect_left(starts, start):bisect_left(starts, end)])
                rows += [(c.tolist(), t.tolist()) for c, t in zip(windows(codes)[0], windows(tags)[0], strict=True)]
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n in (0, 1)], ["codes", "tags"])


def fit_tagger(documents: DataFrame, examples: int = EXAMPLES) -> Tagger | None:
    """Train on at most ``examples`` distinct windows, half of them with spans."""
    rows = stored(documents.select(F.col("text").cast("string"))
                  .where(F.col("text").rlike("[0-9@]")).mapInArrow(_examples, "codes array<long>, tags array<long>")
                  .withColumn("tagged", F.array_max("tags") > 0).distinct(), "tagged-windows")
    chosen = [r for tagged in (True, False) for r in sample_of(rows.where(F.col("tagged") == tagged), examples // 2)]
    if not any(r.tagged for r in chosen):
        return None
    tagger = Tagger(128, 1 + 2 * len(KINDS))
    tagger.fit(np.array([r.codes for r in chosen]), np.array([r.tags for r in chosen]))
    return tagger


def beside(added: list[Span], spans: list[Span]) -> list[Span]:
    """Those of the ``added`` spans that touch none of the sorted ``spans``."""
    starts, reach = [s[0] for s in spans], [0, *accumulate((s[2] for s in spans), max)]
    return [s for s in added if reach[bisect_left(starts, s[2])] <= s[0]]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger reads in each text."""
    places = [(n, *part) for n, text in enumerate(texts) for part in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for at in range(0, len(places), 2000):
        some = places[at:at + 2000]
        cut = [windows(character_codes(texts[n][a:b])) for n, a, b in some]
        rows = np.concatenate([w for w, _ in cut])
        emitted = np.concatenate([tagger.emissions(rows[n:n + 4000]) for n in range(0, len(rows), 4000)])
        done = 0
        for (n, a, b), (rows, starts) in zip(some, cut, strict=True):
            total, seen = np.zeros((starts[-1] + WINDOW, emitted.shape[2])), np.zeros((starts[-1] + WINDOW, 1))
            for start, own in zip(starts, emitted[done:done + len(rows)], strict=True):
                total[start:start + WINDOW] += own
                seen[start:start + WINDOW] += 1
            done += len(rows)
            tags = [*tagger.decode((total / seen)[:b - a]), 0]
            start = None
            for place, tag in enumerate(tags):
                if start is not None and tag != tags[start] + 1:
                    found[n].append((a + start, (tags[start] - 1) // 2, a + place))
                    start = None
                if tag % 2 == 1:
                    start = place
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Each document's spans as kind:start:end in characters, by start: those of the
    patterns, and all with what the tagger adds beside them, if it has seven characters
    or more.

    Null and empty texts have none. Repeated rows are kept. Only doc_id and text are
    read; an empty table gives no rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            fixed = [pattern_spans(t) for t in texts]
            more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
            every = [spans + beside([s for s in added if s[2] - s[0] >= SHORTEST], spans)
                     for spans, added in zip(fixed, more, strict=True)]
            counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in fixed], pa.int64()) for kind in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(map(_listed, fixed), pa.string()), pa.array(map(_listed, every), pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    fields = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id long, {fields}, base string, spans string")


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in the documents below ``tables``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return find_personal_data(documents, fit_tagger(documents)).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
