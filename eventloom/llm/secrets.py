"""Finding credentials in texts: known forms, and strings that look random.

A random string shows in its Shannon entropy. A window of fixed length slides over each
candidate string; the counts of its characters change by one in and one out, so the
entropy of every window costs one step. How much entropy is suspicious depends on the
character class: random hex digits carry less than random base64.
"""

import math
import re
from hashlib import sha256

from pyspark.sql import DataFrame

from eventloom.llm.texts import id_and_text, map_rows

KINDS = ("assign", "access", "hex", "entropy")

_ANY_CASE = "(?i:password|passwd|secret|token|api_?key)"
ASSIGNMENT = re.compile(rf"""({_ANY_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")
# Least entropy, in bits a character, of a suspicious window, by character class.
CLASSES = (
    (re.compile(r"[0-9A-F]+|[0-9a-f]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r".+"), 3.9),
)
# Letters that read as words: of one case, or with capitals only where a word starts. Random letters mix cases.
_WORDS = r"(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)"
# Strings of high entropy that are no secrets.
ALLOWED = re.compile(
    rf"{_WORDS}"  # letters alone: a long word
    r"|[0-9]+"  # digits alone: an order or account number
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # a UUID
    rf"|(?:{_WORDS}[-_/=+])+{_WORDS}"  # words joined by signs: a path, a slug, an identifier
    rf"|(?:[-_/]?(?:(?=[A-Za-z]){_WORDS}|[0-9]+)[-_/])+(?:(?=[A-Za-z]){_WORDS}|[0-9]+)"  # the same with numbers between signs
)

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def most_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits a character, of any window of ``text``."""
    counts, total, most = {}, 0.0, 0.0
    term = _TERM if window == WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += term[n + 1] - term[n]
        if i >= window:
            n = counts[gone := text[i - window]]
            counts[gone] = n - 1
            total += term[n - 1] - term[n]
        if i >= window - 1:
            most = max(most, math.log2(window) - total / window)
    return most


def looks_random(text: str) -> bool:
    if ALLOWED.fullmatch(text):
        return False
    least = next(bits for form, bits in CLASSES if form.fullmatch(text))
    return most_entropy(text) >= least


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every finding, in that order."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX_DIGITS.finditer(text)]
    spans += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text) if looks_random(m[0])]
    return sorted(spans)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the findings in its whole text: counts by known form and all spans.

    ``n_assign``, ``n_access`` and ``n_hex`` count assignments to a name like "password",
    access key ids and long runs of hex digits; ``base_sha256`` is the digest of their spans
    and ``spans`` lists them with the random-looking strings, as ``kind:start:end`` in code
    points. The allow-list holds only for the latter. A null or empty text has no findings;
    repeated rows and null ids are scanned like any other.
    """

    def rows(given):
        for doc_id, text in given:
            spans = secret_spans(text)
            base = [s for s in spans if s[1] < 3]
            counts = [sum(s[1] == kind for s in base) for kind in range(3)]
            yield doc_id, *counts, sha256(joined(base).encode()).hexdigest(), joined(spans)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_rows(id_and_text(docs, id_col, text_col), rows, schema, lambda row: len(row[5]))
