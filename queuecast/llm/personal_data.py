"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the base spans. A semi-Markov conditional random field
adds spans that they miss (numbers without a country prefix, addresses written
with spaces or brackets around the at sign): features of a whole candidate
segment score it for each kind, and dynamic programming over segments of
bounded length chooses boundaries and kinds jointly. Its weights are learned
from generated example lines. Added spans never overlap a base span.

Null texts count as empty. Null or repeated ids and repeated rows keep their
own rows; other columns are not read, or are kept as they are when redacting.
"""

from __future__ import annotations

import hashlib
import random
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queuecast.plans.common import load

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, str]  # start, end (exclusive), kind

# A stretch in which digits and number punctuation follow one another; every IP
# address, card number and phone number lies in one, a phone's plus before it.
_NUMBERS = re.compile(r"[0-9][0-9 ().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

MAX_ATOMS = 64  # longest candidate segment, in atoms
REACH = 24  # characters around a number or at sign that are searched with it, if no word goes on there
LONGEST_NAME, LONGEST_DOMAIN = 64, 255  # of an e-mail address
MIN_DIGITS = 7  # fewer digits are never a number of interest
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """The strict patterns' matches, by start and then in the order of ``KINDS``."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    for stretch in _NUMBERS.finditer(text):
        start, end = stretch.span()
        if end - start < 7:
            if start and text[start - 1] != "+" or end - start < 3:
                continue
        if text.count(".", start, end) >= 3:
            found += [(*m.span(), "ip") for m in _IP.finditer(text, start, end)
                      if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        if end - start >= 14:
            for m in _CARD.finditer(text, start, end):
                digits = _digits(m[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((*m.span(), "card"))
        if start and text[start - 1] == "+":
            number = stretch[0].rstrip(" ().-")
            if len(number) >= 3 and 10 <= len(_digits(number)) <= 15:
                found.append((start - 1, start + len(number), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


_CUES = [re.compile(p, re.IGNORECASE) for p in (
    r"(?:tel|phone|call|fax|mobile|ring|cell)\W*$", r"(?:card|visa|pay|credit|debit)\W*$",
    r"(?:ip|host|server|address)\W*$", r"(?:mail|contact|write to)\W*$",
    r"(?:order|invoice|id|version|isbn|no|ref|part|date)\W*$")]
_AT = re.compile(r"[\w.%+-]+ ?[(\[]?@[)\]]? ?[\w-]+(?: ?\. ?[\w-]+)*")
_GOES_ON = re.compile(r"[\w-]|\.[\w-]")  # after a domain that isn't complete
_YEARS = re.compile(r"(?:(?:19|20)[0-9]{2}[ ().-]*)+")
_GROUPED = re.compile(r"[+(]?[0-9]+(?:[ ().-]{1,2}[0-9]+)*")
N_FEATURES = 28
IS_ADDRESS, HAS_CHECK_DIGIT = 1, 9  # features that every e-mail address and every card number has


def segment_features(text: str, start: int, end: int) -> np.ndarray | None:
    """Features of the whole segment and its surroundings; None if it cannot be personal data."""
    segment = text[start:end]
    digits = _digits(segment)
    is_address = bool(_AT.fullmatch(segment))
    if is_address and ("." not in segment.partition("@")[2] or _GOES_ON.match(text, end)):
        return None
    if not is_address and (len(digits) < MIN_DIGITS or not _GROUPED.fullmatch(segment) or _YEARS.fullmatch(segment)):
        return None
    before, after = text[max(0, start - 16):start], text[end:end + 1]
    groups = re.findall(r"[0-9]+", segment)
    parts = segment.split(".")
    longest = max(map(len, groups), default=0)
    values = np.zeros(N_FEATURES)
    values[:23] = [
        1, is_address, is_address and "." in segment.partition("@")[2], " " in segment,
        len(digits) < 9, 9 <= len(digits) <= 12, len(digits) == 13, 14 <= len(digits) <= 19, len(digits) > 19,
        len(digits) >= 13 and luhn(digits), segment[0] == "+", "(" in segment,
        len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts),
        len(groups) == 1, 2 <= len(groups) <= 5, len(groups) > 5, longest == 4 and len(groups) >= 3,
        longest > 8, min(map(len, groups), default=0) == 1, "-" in segment, segment[0] == "0",
        before[-1:].isalnum() or before[-1:] in tuple("+-.,/#") and not is_address,
        after.isalnum() or after in tuple("-/%")]
    values[23:] = [bool(cue.search(before)) for cue in _CUES]
    return values


def best_segments(text: str, start: int, end: int, weights: np.ndarray) -> list[tuple[Span, np.ndarray]]:
    """The highest-scoring segmentation of text[start:end], with each entity's features."""
    cuts = [start, *(m.end() for m in _ATOM.finditer(text, start, end))]
    best: list[tuple[float, int, int, np.ndarray | None]] = [(0.0, 0, -1, None)]
    for j in range(1, len(cuts)):
        choice = (best[j - 1][0], j - 1, -1, None)
        if not text[cuts[j] - 1].isspace():
            for i in range(max(0, j - MAX_ATOMS), j):
                if text[cuts[i]].isspace():
                    continue
                values = segment_features(text, cuts[i], cuts[j])
                if values is not None:
                    scores = weights @ values
                    scores[KINDS.index("email")] += 0 if values[IS_ADDRESS] else -np.inf
                    scores[KINDS.index("card")] += 0 if values[HAS_CHECK_DIGIT] else -np.inf
                    kind = int(scores.argmax())
                    if best[i][0] + scores[kind] > choice[0]:
                        choice = (best[i][0] + float(scores[kind]), i, kind, values)
        best.append(choice)
    found, j = [], len(best) - 1
    while j > 0:
        _, i, kind, values = best[j]
        if kind >= 0:
            found.append(((cuts[i], cuts[j], KINDS[kind]), values))
        j = i
    return found[::-1]


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up line with labelled personal data, or with numbers that are none."""
    def n(k):
        return "".join(rng.choice("0123456789") for _ in range(k))

    def word():
        return "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 8)))

    def card():
        digits = rng.choice("3456") + n(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        gap = rng.choice(["", " ", "-", "."])
        return gap.join(digits[i:i + 4] for i in range(0, 16, 4))
    lead = {"email": ["mail ", "contact ", "write to ", ""], "ip": ["ip ", "host ", "server ", ""],
            "card": ["card ", "visa: ", "pay with ", ""], "phone": ["tel ", "phone: ", "call ", "fax ", ""],
            "": ["order ", "id ", "invoice no ", "version ", "ref ", "part ", "date ", "", "isbn "]}
    kind = rng.choice([*KINDS, "", ""])
    value = {
        "email": lambda: rng.choice([f"{word()}@{word()}.com", f"{word()}.{word()} @ {word()}.org",
                                     f"{word()}[@]{word()}.net", f"{word()} (@) {word()}.de"]),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice([f"+{n(2)} {n(3)} {n(7)}", f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}",
                                     f"0{n(3)} {n(3)} {n(4)}", f"+{n(11)}", f"0{n(2)}.{n(4)}.{n(4)}"]),
        "": lambda: rng.choice([f"20{n(2)}-{n(2)}-{n(2)}", f"{n(8)}", f"{n(10)}", f"{n(16)}", f"{n(2)}.{n(2)}.{n(4)}",
                                f"{n(1)} {n(2)} {n(3)} {n(1)} {n(2)}", f"978-{n(1)}-{n(4)}-{n(4)}-{n(1)}", f"{n(24)}",
                                f"{n(3)}.{n(3)}.{n(3)}", f"{word()} @ {n(2)}"]),
    }[kind]()
    front = f"{word()} {rng.choice(lead[kind])}"
    return (f"{front}{value} {word()}", [(len(front), len(front) + len(value), kind)] if kind else [])


@lru_cache(maxsize=1)
def learned_weights(examples: int = 4_000, seed: int = 11) -> np.ndarray:
    """Averaged weights of a max-margin fit: each wrong segmentation moves them towards the right one."""
    rng = random.Random(seed)
    weights, total = np.zeros((len(KINDS), N_FEATURES)), np.zeros((len(KINDS), N_FEATURES))
    for _ in range(examples):
        text, truth = _example(rng)
        found = best_segments(text, 0, len(text), weights)
        if [span for span, _ in found] != truth:
            for (_, _, kind), values in found:
                weights[KINDS.index(kind)] -= values
            for start, end, kind in truth:
                values = segment_features(text, start, end)
                if values is not None:
                    weights[KINDS.index(kind)] += values
        total += weights
    return total / examples


def _free_parts(anchors: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The parts of each anchor outside the taken spans, and the free text around each; both lists are in order."""
    first, before = 0, 0
    for start, end in anchors:
        while first < len(taken) and taken[first][1] <= start:
            before = max(before, taken[first][1])
            first += 1
        after, free = first, max(start, before)
        while after < len(taken) and taken[after][0] < end:
            if free < taken[after][0]:
                yield free, taken[after][0], before if free == start else free, taken[after][0]
            free = max(free, taken[after][1])
            after += 1
        if free < end:
            yield free, end, before if free == start else free, taken[after][0] if after < len(taken) else sys.maxsize


def _search_range(text: str, start: int, end: int, low: int, high: int) -> tuple[int, int]:
    """The text around an anchor to search, within low and high, without cutting an address short."""
    begin, stop = max(low, start - REACH), min(len(text), high, end + REACH)
    while begin > max(low, start - REACH - LONGEST_NAME) and text[begin - 1] in _LOCAL:
        begin -= 1
    while stop < min(len(text), high, end + REACH + LONGEST_DOMAIN) and text[stop] in _LOCAL:
        stop += 1
    return begin, stop


def added_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """Spans found by the random field that overlap none of the base spans."""
    anchors = [m.span() for m in _NUMBERS.finditer(text) if m.end() - m.start() >= MIN_DIGITS]
    at = text.find("@")
    while at >= 0:
        anchors.append((at, at + 1))
        at = text.find("@", at + 1)
    found: list[Span] = []
    done = 0
    # Search the free text around each anchor, or around what base spans leave of it.
    for start, end, low, high in _free_parts(sorted(anchors), sorted((start, end) for start, end, _ in base)):
        if start < done or text[start] != "@" and end - start < MIN_DIGITS:
            continue
        spans = [span for span, _ in best_segments(text, *_search_range(text, start, end, max(done, low), high), weights)]
        found += spans
        done = max([done, *(span[1] for span in spans)])
    return found


def personal_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans in order."""
    base = base_spans(text)
    every = base + added_spans(text, base, weights)
    return base, sorted(every, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


_FOUND = pa.schema([*((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()),
                    ("spans", pa.string())])


def documents_with_spans(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): base counts and digest, and all spans as kind:start:end."""
    weights = learned_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, every = personal_spans(text.as_py() or "", weights)
                kinds = [span[2] for span in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(),
                             _listed(every)))
            if rows:
                yield pa.record_batch([batch.column(0), *(pa.array(values, field.type) for values, field
                                                          in zip(zip(*rows), _FOUND, strict=True))],
                                      names=["doc_id", *_FOUND.names])
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with personal data replaced in ``text`` (and ``n_chars`` set to match)."""
    weights = learned_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if text is None else redact(text, personal_spans(text, weights)[1])
                     for text in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts],
                                              columns["n_chars"].type)
            yield pa.record_batch(list(columns.values()), names=list(columns))
    return documents.mapInArrow(run, documents.schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return documents_with_spans(load(spark, sf_dir, "documents", "doc_id", "text"))
