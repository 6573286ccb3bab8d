"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces are dealt
into random groups, and each group is packed by itself with first-fit decreasing: the
longest piece first, into the first open sequence that has room.  A tournament tree
over the room left in each sequence finds that one in logarithmic time."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.tables import text_of
from ordercraft.session import stage_table

#: Pieces per group; enough that sequences fill up, few enough for one task.
GROUP_PIECES = 10_000
#: Encoded words that a worker remembers, twice: in use and used before.
CACHED_WORDS = 250_000

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer: a dictionary from parts of text to
    their ids, worked out when a part is first asked for.

    The tokenizer never joins characters across a single space or line break between two
    visible ones, so a text can be encoded in parts cut there, and most parts have been
    met before.  A new part is cut further, as the tokenizer itself cuts it before
    merging.  Texts that contain an added token, such as ``<|endoftext|>``, go through the
    tokenizer as a whole.  ``encode`` gives the ids as little-endian 32-bit numbers."""

    #: How byte-level BPE cuts text: contractions, words, numbers, signs, white space.
    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    #: White space next to white space, where parts would not stand by themselves.
    WIDE = re.compile(r"\A\s|\s\s|\s\Z")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level BPE writes bytes as characters: visible Latin-1 ones as themselves,
        # the others in order from code 256.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in visible]
        self.chars = {b: 256 + n for n, b in enumerate(others)}
        self.space = chr(self.chars[32])
        self.before: dict[str, bytes] = {}

    def _merged(self, written: str) -> bytes:
        return self._packed([t.id for t in self.model.tokenize(written)])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        ids = self.get(word) or self.before.get(word)
        if ids is None:
            ids = self._merged(word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.chars))
        self[word] = ids
        return ids

    def __missing__(self, part: str) -> bytes:
        ids = self.before.get(part)
        if ids is None:
            if part.isascii() and part[1:].isalpha() and part[0] == " ":
                ids = self._merged(self.space + part[1:])
            elif part[-1:] in (".", ",") and part[-2:-1].isalpha():
                ids = self[part[:-1]] + self._word(part[-1])
            else:
                ids = b"".join(map(self._word, self.WORDS.findall(part)))
        self[part] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        whole = []
        for text in texts:
            if any(token in text for token in self.added):
                whole.append(self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids))
            elif "\0" in text or self.WIDE.search(text):
                whole.append(b"".join(map(self._word, self.WORDS.findall(text))))
            else:
                parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
                whole.append(b"".join(map(self.__getitem__, parts)))
        return whole


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder; its words stay known from one task to the next."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each ended by ``end_id``, cut into pieces of at most
    ``sequence_tokens``: doc_id, start, length, ids_crc32, doc_tokens.

    ids_crc32 is the checksum of the ids as little-endian 32-bit numbers;
    ``with_ids`` adds them as the column ``ids``.  A null or empty text is one piece
    with the end id only."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 64):
                part = batch.slice(low, 64)
                out: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * sequence_tokens):
                        piece = ids[at : at + 4 * sequence_tokens]
                        out.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                columns = list(zip(*out))
                arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text")).mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``lengths`` must not increase."""
    size = 1 << max(0, len(lengths) - 1).bit_length()
    most = [room] * (2 * size)  # room left in the best sequence below each node
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        node = 1
        while node < size:
            node *= 2
            if most[node] < length:
                node += 1
        sequence[k], offset[k] = node - size, room - most[node]
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return sequence, offset


def pack_pieces(pieces: DataFrame, sequence_tokens: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to a staged table of pieces.  Every sequence is filled
    without gaps from offset 0; reruns give the same plan."""
    groups = 1 + pieces.count() // group_pieces

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        return group.assign(sequence_id=(group["part"].to_numpy() << 32) + sequence, offset=offset).drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("part")
    schema = f"{PIECES}, sequence_id bigint, offset bigint"
    return pieces.select(*[c.split()[0] for c in PIECES.split(", ")], part).groupBy("part").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack: one row per piece with doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset.  Repeated rows are packed as often as they
    occur; an empty table gives an empty result."""
    pieces = stage_table(tokenized_pieces(docs, tokenizer_file, sequence_tokens, end_id, id_col, text_col), "token-pieces")
    return pack_pieces(pieces, sequence_tokens)
