"""Encoding documents to token ids and decoding ids back to text."""

from array import array
from functools import lru_cache

from pyspark.sql import DataFrame

from eventloom.llm import bpe
from eventloom.llm.texts import id_and_text, map_rows


@lru_cache(maxsize=1)
def token_table(tokenizer: bytes) -> list[bytes]:
    """The bytes of each id, kept from task to task."""
    return bpe.token_bytes(tokenizer)


@lru_cache(maxsize=1)
def encoder_of(tokenizer: bytes) -> bpe.Encoder:
    """A worker's encoder, kept from task to task with the pieces that it knows."""
    return bpe.Encoder(bpe.model_from_json(tokenizer) if bpe.is_json(tokenizer) else bpe.model_from_ranks(tokenizer))


def encode_documents(
    docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False
) -> DataFrame:
    """``doc_id``, ``ids`` and, on request, ``char_starts`` of every document's whole text.

    ``tokenizer`` is the content of a tokenizers JSON or a .tiktoken rank file. ``ids`` are
    little-endian unsigned 32-bit integers. ``char_starts`` holds, for each token, the
    index of the character that its first byte belongs to: the tokens of a character that
    is split between them all carry that character's index. A null or empty text has no
    ids; repeated rows and null doc_ids are encoded like any other row.
    """

    def rows(given):
        encoder, table = encoder_of(tokenizer), token_table(tokenizer) if offsets else []
        for doc_id, text in given:
            ids = encoder.encode(text)
            yield (doc_id, ids, char_starts(ids, table)) if offsets else (doc_id, ids)

    schema = "doc_id long, ids binary" + ", char_starts array<int>" * offsets
    return map_rows(id_and_text(docs, id_col, text_col), rows, schema, lambda r: len(r[1]) * (1 + offsets))


def decode_documents(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and their ``decoded`` bytes (UTF-8) for rows of encode_documents.

    The bytes of all tokens are joined, so characters split between tokens come back whole.
    Ids outside the vocabulary and null ids decode to nothing.
    """

    def rows(given):
        table = token_table(tokenizer)
        for doc_id, ids in given:
            yield doc_id, ids, decode(ids or b"", table)

    return map_rows(encoded.select("doc_id", "ids"), rows, "doc_id long, ids binary, decoded binary", lambda r: 3 * len(r[2]))


def round_trip(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of those ids, for every document's whole text.

    The same as decode_documents over encode_documents, but each task needs one Python worker
    instead of two and the ids cross to Python once.
    """

    def rows(given):
        encoder, table = encoder_of(tokenizer), token_table(tokenizer)
        for doc_id, text in given:
            ids = encoder.encode(text)
            yield doc_id, ids, decode(ids, table)

    schema = "doc_id long, ids binary, decoded binary"
    return map_rows(id_and_text(docs, id_col, text_col), rows, schema, lambda r: len(r[1]) + len(r[2]))


def id_list(ids: bytes) -> list[int]:
    return array("I", ids).tolist()


def decode(ids: bytes, table: list[bytes]) -> bytes:
    try:
        return b"".join(map(table.__getitem__, id_list(ids)))
    except IndexError:
        return b"".join(table[i] for i in id_list(ids) if i < len(table))


def char_starts(ids: bytes, table: list[bytes]) -> list[int]:
    """For each id the index of the character that holds its first byte."""
    starts, seen = [], 0
    for i in id_list(ids):
        token = table[i]
        inside = token[:1] and token[0] & 0xC0 == 0x80
        starts.append(seen - 1 if inside else seen)
        seen += sum(b & 0xC0 != 0x80 for b in token)
    return starts
