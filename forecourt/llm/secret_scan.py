"""Find credentials in texts: known shapes, and random-looking strings by entropy.

Three shapes are searched as they are: values assigned to names such as
``password`` or ``api_key``, access key ids, and long hexadecimal runs.

Beyond those, every run of at least ``WINDOW`` key characters is a candidate.  A
window slides over it, and the counts of its characters change by one in and
one out, which gives the Shannon entropy at each step without a recount.  What
counts as random depends on the characters in the window: hexadecimal digits
alone carry at most 4 bits, letters and digits more.  The span reaches from the
first to the last window above its class's limit.  Known shapes and long
repeats of one character are cut out of a run first, and each remaining part is
searched, so a key joined to an id or a ruler is still found.  Runs and parts
that an allow-list pattern describes, such as file names and UUIDs, are left out.

NULL and empty texts have no spans.  Repeated rows get equal results, and extra
columns stay.  Offsets count code points, the end exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import words as W

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
REPEAT = re.compile(r"(.)\1{5,}")  # rulers, placeholders and padding
JOINTS = "=/+_-"
# Characters of the window, and for each class the least entropy in bits.
WINDOW = 20
LIMITS = {"hexadecimal": 3.0, "letters": 4.2, "letters and digits": 3.7, "key symbols": 3.9}
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[A-Za-z]+([_/-][A-Za-z]+)+",  # names and paths made of words
    r"[0-9_=/+-]+",  # numbers, dates and lines
)
KINDS = ("assign", "access", "hex", "entropy")


def _class(counts: Counter[str]) -> str:
    """The smallest class that holds the characters of a window."""
    letters = digits = others = wide = 0
    for c in counts:
        if c.isdigit():
            digits = 1
        elif c.isalpha():
            letters = 1
            wide |= c not in "abcdefABCDEF"
        else:
            others = 1
    if others:
        return "key symbols"
    if not wide:
        return "hexadecimal"
    return "letters and digits" if digits else "letters"


def random_span(run: str, window: int = WINDOW, limits: dict[str, float] = LIMITS) -> tuple[int, int] | None:
    """The part of ``run`` covered by windows whose entropy reaches their class's limit."""
    counts = Counter(run[:window])
    # The entropy is log2(window) less the mean of n log2(n) over the characters.
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    total = sum(weight[n] for n in counts.values())
    first = last = None
    for start in range(len(run) - window + 1):
        if start:
            gone, new = run[start - 1], run[start + window - 1]
            total += weight[counts[gone] - 1] - weight[counts[gone]]
            counts[gone] -= 1
            if not counts[gone]:
                del counts[gone]
            total += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
        entropy = math.log2(window) - total / window
        if entropy >= min(limits.values()) and entropy >= limits[_class(counts)]:
            first, last = start if first is None else first, start + window
    return None if first is None else (first, last)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all known shapes, sorted; ``kind`` is a place in ``KINDS``."""
    spans = []
    folded = text.lower()
    if any(name in folded for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def remaining(text: str, start: int, end: int, known: Sequence[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a run, long enough for a window, between known shapes and long repeats."""
    cuts = [(a, b) for a, _, b in known if a < end and start < b]
    cuts += [m.span() for m in REPEAT.finditer(text, start, end)]
    for low, high in [*sorted(cuts), (end, end)]:
        if low - start >= WINDOW:
            yield start, low
        start = max(start, high)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The columns of ``docs`` beside the text as struct ``doc``, with its ``spans``.

    Spans are structs ``(start, end, kind)`` in the order of their start.
    """
    pattern = "|".join(f"(?:{x})" for x in allowed)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(pattern)
        for batch in batches:
            for low, high in W.chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                found = []
                for text in part.column("text").to_pylist():
                    known = known_spans(text) if text else []
                    spans = list(known)
                    for run in CANDIDATE.finditer(text or ""):
                        if harmless.fullmatch(run[0]):
                            continue
                        for start, end in remaining(text, *run.span(), known):
                            rest = text[start:end]
                            if not harmless.fullmatch(rest.strip(JOINTS)) and (span := random_span(rest)):
                                spans.append((start + span[0], 3, start + span[1]))
                    found.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in sorted(spans)])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(found, kind)], ["doc", "spans"])

    others = [c for c in docs.columns if c != text_col]
    record = docs.select(F.struct(*[docs[c] for c in others]).alias("doc"), docs[text_col].alias("text"))
    kinds = docs.select(*others).schema.simpleString()
    return record.mapInArrow(scan, f"doc {kinds}, spans array<struct<start:long,end:long,kind:string>>")
