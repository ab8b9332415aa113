"""Conversations as packed token sequences in which shared beginnings appear once.

Many conversations start with the same turns. Sorted by their turns they are the depth-first
walk of a prefix tree: each one adds the turns after those it shares with the one before.
A pack holds the added tokens one after the other. Its rows say which earlier stretches of
the pack their tokens attend to (the shared turns) and at which position they continue, so
a model sees each conversation as if it stood alone.

Every partition of the sorted conversations is a pack of its own. Turns shared across the
border of two packs are written in both, as attention can't reach into another pack.
"""

import re

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.encode import decode, encoder_of, token_table
from eventloom.llm.texts import map_rows

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What this template or other common ones read as control strings, from the last opening bracket on.
# It holds no such bracket itself, so escaping one control string never hides another.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_OPEN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])(\\*)\\" + _CONTROL)
LEARNED_ROLE = "assistant"

_PACK = (
    "pack int, start long, end long, position long, attends array<struct<start:long,end:long>>,"
    " ids binary, learned array<struct<start:long,end:long>>, same binary"
)


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, so that none is left."""
    return _OPEN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text in order), ``path`` (a hash of each) and ``same``.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and texts are
    empty. Repeated rows are turns of their own; rows without a conv_id are one conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct(F.col("turn"), text("role").alias("role"), text("text").alias("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    said = whole.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return said.withColumns(
        {
            "path": F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])),
            "same": F.unhex(F.sha2(F.to_json("turns"), 256)),
        }
    )


def pack_conversations(whole: DataFrame, tokenizer: bytes) -> DataFrame:
    """Packs of the distinct conversations of ``whole_conversations``, one row per added stretch.

    ``start`` and ``end`` place the row's ``ids`` in its pack, ``position`` is the position of the
    first one in its conversation and ``attends`` lists the stretches before it that belong
    to the conversation. ``learned`` are the tokens, counted from the row's first, that a
    model is trained to say: texts of the assistant. ``same`` names the conversation.
    """

    def packed(given):
        encoder, pack, written = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        path = []  # of the conversation before: (turn, start, end)
        for turns, same in given:
            turns = [(t["role"], t["text"]) for t in turns]
            shared = 0
            while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                shared += 1
            del path[shared:]
            attends = []
            for _, start, end in path:
                if attends and attends[-1]["end"] == start:
                    attends[-1]["end"] = end
                else:
                    attends.append({"start": start, "end": end})
            start, ids, learned = written, [], []
            for role, text in turns[shared:]:
                parts = [encoder.encode(x) for x in (TURN + escape(role) + TEXT, escape(text), END)]
                before, own = written - start + len(parts[0]) // 4, sum(map(len, parts)) // 4
                if role == LEARNED_ROLE:
                    learned.append({"start": before, "end": before + len(parts[1]) // 4})
                path.append(((role, text), written, written + own))
                ids += parts
                written += own
            position = sum(a["end"] - a["start"] for a in attends)
            yield pack, start, written, position, attends, b"".join(ids), learned, same

    # Equal conversations are one; the most frequent first turn is spread by what follows it.
    distinct = whole.dropDuplicates(["same"]).repartitionByRange("path", "same").sortWithinPartitions("path", "same")
    return map_rows(distinct.select("turns", "same"), packed, _PACK, lambda row: len(row[5]))


def unpack_conversations(packs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``same``, ``turns``, ``learned`` (the text to be learned) and ``formatted`` per packed conversation."""

    def unpacked(given):
        table, pack, held = token_table(tokenizer), None, []
        for own_pack, start, attends, ids, learned, same in given:
            held = held if own_pack == pack else []
            pack = own_pack
            # What the row attends to is the beginning of the conversation before it.
            reach = attends[-1]["end"] if attends else 0
            kept = []
            for at, stretch, marks in held:
                if at < reach and any(a["start"] <= at < a["end"] for a in attends):
                    end = next(a["end"] for a in attends if a["start"] <= at < a["end"]) - at
                    kept.append((at, stretch[: 4 * end], [m for m in marks if m[1] <= end]))
            held = [*kept, (start, ids, [(m["start"], m["end"]) for m in learned])]
            formatted = decode(b"".join(s for _, s, _ in held), table).decode()
            said = [unescape(decode(s[4 * a : 4 * b], table).decode()) for _, s, marks in held for a, b in marks]
            turns = []
            for turn in formatted.split(TURN)[1:]:
                role, text = turn.removesuffix(END).split(TEXT)
                turns.append({"role": unescape(role), "text": unescape(text)})
            yield same, turns, "".join(said), formatted

    ordered = packs.repartition("pack").sortWithinPartitions("pack", "start")
    return map_rows(
        ordered.select("pack", "start", "attends", "ids", "learned", "same"),
        unpacked,
        "same binary, turns array<struct<role:string,text:string>>, learned string, formatted string",
        lambda row: 3 * len(row[3]),
    )


def conversation_digests(turns: DataFrame, path: str, tokenizer: bytes) -> DataFrame:
    """Writes the packs of all conversations to ``path`` and reports what they hold, read back.

    Per conversation: number of turns, a digest of all of them, length and digest of the text
    to be learned and length of the formatted text, in characters.
    """
    whole = whole_conversations(turns)
    pack_conversations(whole, tokenizer).write.parquet(path)
    read = unpack_conversations(turns.sparkSession.read.parquet(path), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = read.select(
        "same",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return whole.select("conv_id", "same").join(found, "same").drop("same")
