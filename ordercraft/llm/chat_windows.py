"""Formats conversations as training texts of limited length with a loss mask.

A conversation is cut into windows at turn boundaries, chosen from running sums of the
turns' tokens.  Every window begins with the conversation's system turn and a limited
stretch of the turns before it, as context; only new assistant turns count for the loss,
so each is a target exactly once.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control strings
inside a text get a ``~`` after their first character (one more if they have some), which
:func:`unescape` takes back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.packing import word_encoder
from ordercraft.session import stage_table

CONTROL = r"/?(?:s>|INST\]|SYS\])"
_RAW = re.compile(rf"([<\[])(?=~*{CONTROL})")
_ESCAPED = re.compile(rf"([<\[])~(?=~*{CONTROL})")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)

#: Tokens that marking a turn takes, about.
TURN_TOKENS = 6
#: Running sums are made in blocks of this many turn numbers.
BLOCK_TURNS = 512

WINDOWS = "conv_id bigint, window bigint, text string, loss_starts array<int>, loss_ends array<int>, n_repeated int"


def escape(text: str) -> str:
    return _RAW.sub(r"\1~", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> str:
    """One turn; characters of a role other than plain ASCII are written as escapes."""
    return f"<s>{escape(role.encode('unicode_escape').decode())}\n{escape(text)}</s>"


def read_turns(window: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape(role).encode().decode("unicode_escape"), unescape(text)) for role, text in _TURN.findall(window)]


def turn_tokens(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``tokens``, the number of token ids of each turn's text and its marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            n = [len(encoder.encode([text])[0]) // 4 + TURN_TOKENS for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())], names=[*batch.schema.names, "tokens"])

    fields = ", ".join(f"{c} {kind}" for c, kind in turns.dtypes)
    return turns.mapInArrow(count, f"{fields}, tokens bigint")


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``start``, the tokens of all earlier turns of the conversation: summed inside
    blocks of turn numbers, plus the sums of the earlier blocks, so that no task has to
    order a whole long conversation."""
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 40)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("n"))
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return turns.join(blocks, ["conv_id", "block"]).withColumn("start", F.col("start") + F.col("earlier")).drop("block", "earlier")


def chat_windows(conversations: DataFrame, tokenizer_file: str, window_tokens: int = 1024, history_tokens: int = 256) -> DataFrame:
    """One row per window: conv_id, window, text, loss_starts, loss_ends, n_repeated.

    ``conversations`` has conv_id, turn, role and text.  Turns are in the order of their
    numbers (null first), then role and text; null roles and texts count as empty.  The
    loss spans are character positions in ``text``; the first ``n_repeated`` turns of a
    window are context from earlier windows.  A window exceeds ``window_tokens`` only
    when its conversation has a turn that leaves no room for others.  No turn is cut or
    dropped; an empty table gives an empty result."""
    turns = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = _placed(turn_tokens(turns, tokenizer_file))
    turns = stage_table(turns, "turns")
    system = F.when(F.col("role") == "system", F.struct("start", "tokens"))
    sizes = turns.groupBy("conv_id").agg(F.max("tokens").alias("longest"), F.min(system).alias("system"))
    room = window_tokens - history_tokens - F.coalesce("system.tokens", F.lit(0))
    sizes = sizes.select("conv_id", F.greatest(room - F.col("longest"), F.lit(history_tokens)).alias("step"), F.col("system.start").alias("system_start"))
    turns = turns.join(sizes, "conv_id").withColumn("window", F.floor(F.col("start") / F.col("step")))

    def member(window: Column, order: int) -> list[Column]:
        return ["conv_id", window.alias("window"), F.struct(F.lit(order).alias("part"), "start", "role", "text").alias("turn")]

    is_system = F.col("start").eqNullSafe(F.col("system_start"))
    new = turns.select(*member(F.col("window"), 2))
    later = F.col("window") + 1
    history = turns.where(~is_system & (later * F.col("step") - F.col("start") <= history_tokens)).select(*member(later, 1))
    opened = turns.select("conv_id", F.col("window").alias("opened")).distinct()
    again = turns.where(is_system).join(opened, "conv_id").where(F.col("opened") > F.col("window")).select(*member(F.col("opened"), 0))
    parts = new.unionAll(history).unionAll(again).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = parts.where(F.exists("turns", lambda t: t["part"] == 2))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column(2).to_pylist():
                text, size, starts, ends = [], 0, [], []
                for turn in turns:
                    text.append(write_turn(turn["role"], turn["text"]))
                    size += len(text[-1])
                    if turn["part"] == 2 and turn["role"] == "assistant":
                        starts.append(size - len("</s>") - len(escape(turn["text"])))
                        ends.append(size - len("</s>"))
                out.append(("".join(text), starts, ends, sum(t["part"] < 2 for t in turns)))
            kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()]
            arrays = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=[c.split()[0] for c in WINDOWS.split(", ")])

    return parts.mapInArrow(write, WINDOWS)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows say of each conversation, read back from their text: conv_id,
    n_turns, turns_sha256 (role, line break, text, line break per turn), loss_chars and
    loss_sha256 (all text under the loss mask) and formatted_chars.

    Windows stream through in order, so a long conversation is never held as a whole."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, chars, size = None, 0, 0, 0
        turns = loss = hashlib.sha256()
        started = False
        for batch in batches:
            out = []
            for conv_id, text, starts, ends, repeated in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4, 5))):
                if not started or conv_id != current:
                    if started:
                        out.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                    started, current, n, chars, size = True, conv_id, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(text)[repeated:]:
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for low, high in zip(starts, ends):
                    target = unescape(text[low:high])
                    chars += len(target)
                    loss.update(target.encode("utf-8", "surrogatepass"))
                size += len(text)
            yield _digest_batch(out)
        if started:
            yield _digest_batch([(current, n, turns.hexdigest(), chars, loss.hexdigest(), size)])

    def _digest_batch(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, schema)
