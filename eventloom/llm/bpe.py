"""Byte-level BPE through the tokenizers library, each distinct piece of text encoded once.

A byte-level tokenizer first splits a text into pieces (a word with the space before it, a
run of digits, of signs or of white space) and merges bytes only within a piece. Pieces
repeat far more often than texts, so a worker keeps the ids of the pieces that it has
seen and asks the library only about new ones. Strings of special tokens are ordinary text.
"""

import base64
import json
import re
from array import array

import regex
from pyspark.sql import SparkSession
from tokenizers import models

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same split for texts within Latin-1, where re is several times faster.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", " \t\n\x0b\x0c\r\x85\xa0"
LATIN_SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
# A space that does not simply lead a word.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
# Entries in a worker's memory, at about 250 bytes each; later ones are encoded every time.
KEPT_PIECES = 250_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others take the characters from
    code point 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


_TO_CHARACTER = dict(enumerate(byte_characters()))
_TO_BYTE = {c: b for b, c in _TO_CHARACTER.items()}


def to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTER)


def to_bytes(token: str) -> bytes:
    return bytes(_TO_BYTE[c] for c in token)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer file (a few MB), from the machine that starts the job or any store Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
    with open(path, "rb") as file:
        return file.read()


def is_json(data: bytes) -> bool:
    """Whether a tokenizer file is a tokenizers JSON rather than a .tiktoken rank file."""
    return data.lstrip()[:1] == b"{"


def token_bytes(data: bytes) -> list[bytes]:
    """The bytes of each id of either kind of tokenizer file; unused ids have none."""
    if is_json(data):
        parsed = json.loads(data)
        special = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        tokens = {i: to_bytes(t) for t, i in parsed["model"]["vocab"].items() if i not in special} | special
    else:
        tokens = {i: t for t, i in _ranks(data).items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, data.splitlines())}


def model_from_json(data: bytes) -> models.BPE:
    """The BPE model of a tokenizers JSON file."""
    own = json.loads(data)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in own["merges"]]
    # Encoder keeps pieces itself; a second cache would only cost time.
    return models.BPE(vocab=own["vocab"], merges=merges, ignore_merges=own.get("ignore_merges", False), cache_capacity=0)


def model_from_ranks(data: bytes) -> models.BPE:
    """A BPE model that merges as the ranks of a .tiktoken file say.

    A rank file allows every pair of tokens whose joined bytes are a token, lowest rank
    first, and takes a piece that is itself a token whole.
    """
    ranks = _ranks(data)
    merges = [
        (to_characters(token[:cut]), to_characters(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocab = {to_characters(t): i for t, i in ranks.items()}
    return models.BPE(vocab=vocab, merges=merges, ignore_merges=True, cache_capacity=0)


def _pieces_of(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


class Encoder:
    """Encodes texts into ids, given as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, model: models.BPE, kept: int = KEPT_PIECES):
        self._pieces = _Kept(lambda piece: self._merge(piece), kept)
        self._words = _Kept(lambda word: self._word(" " + word), kept)
        self._model = model

    def encode(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self._split(text)
        # Every space leads a word here, and a piece never reaches across such a space.
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self._words.__getitem__, rest))

    def _word(self, text: str) -> bytes:
        # Most words are a single piece, which is then kept with the word alone.
        return self._merge(text) if len(_pieces_of(text)) == 1 else self._split(text)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _pieces_of(text)))

    def _merge(self, piece: str) -> bytes:
        ids = array("I", [t.id for t in self._model.tokenize(to_characters(piece.encode()))])
        return ids.tobytes()


class _Kept(dict):
    """A dict that computes what it lacks and keeps the first ``most`` short entries."""

    def __init__(self, compute, most: int):
        self._compute, self._most = compute, most

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(self) < self._most and len(key) <= 64:
            self[key] = value
        return value
