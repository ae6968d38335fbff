"""Subword encoding that keeps track of where every piece came from.

A text is first normalised through the character map compiled into the
tokenizer model: at each position the longest source sequence in the map is
replaced, and every byte written records the source byte it stands for. The
normalised text is segmented into pieces, and their lengths, summed up, lead
back through that record to byte spans of the original text.

Defined results: a null text encodes like an empty one (only the begin and end
ids, if asked for), texts of any length are encoded whole, and equal texts have
equal ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.llm.texts import model_column

SPACE = "▁"  # how pieces write a space
AT_ONCE = 1 << 20  # bytes of text that are encoded at the same time


def read_message(data: bytes) -> dict[int, object]:
    """Fields of a protocol-buffer message by number: integers, or bytes; the last value wins."""
    out, at = {}, 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            out[tag >> 3] = varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            out[tag >> 3], at = data[at:at + size], at + size
    return out


class Normalizer:
    """Longest-prefix replacement with alignment, as the model's normaliser settings ask for."""

    def __init__(self, spec: bytes):
        fields = read_message(spec)
        # numbers of the settings: 2 character map, 3 add a first space, 4 remove extra spaces
        chars, self.first_space, self.squeeze = fields.get(2, b""), fields.get(3, 1), fields.get(4, 1)
        size = int.from_bytes(chars[:4], "little") if chars else 0
        self.trie = np.frombuffer(chars[4:4 + size], "<u4").tolist()
        self.targets = chars[4 + size:]

    def _longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """What replaces the longest known source sequence at a position, and where that ends.

        The map is a double-array trie. A unit holds its label in the low byte,
        a flag at bit 8 if a value hangs below, and from bit 10 on the distance
        to its children, in steps of 256 where bit 9 is set.
        """
        def children(node: int) -> int:
            return (self.trie[node] >> 10) << ((self.trie[node] & 512) >> 6)

        node, found = children(0), None
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.trie) or self.trie[node] & 0x800000FF != data[end]:
                break
            has_value = self.trie[node] & 256
            node ^= children(node)
            if has_value:
                value = self.trie[node] & 0x7FFFFFFF
                found = self.targets[value:self.targets.index(0, value)], end + 1
        return found

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them (and their end) the source byte offset."""
        data = text.encode("utf-8", "replace")
        if self.trie:
            out, source, at = bytearray(), [], 0
            while at < len(data):
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new, end = self._longest(data, at) or (data[at:at + width], at + width)
                out += new
                source += [at] * len(new)
                at = end
            data, source = bytes(out), np.array([*source, len(data)])
        else:
            source = np.arange(len(data) + 1)
        if self.squeeze:
            seen = np.frombuffer(data, np.uint8) == 32
            keep = ~(seen & np.concatenate([[True], seen[:-1]])) if len(seen) else seen
            if keep.any() and seen[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            end = source[np.flatnonzero(keep)[-1] + 1] if keep.any() else source[-1]
            data, source = np.frombuffer(data, np.uint8)[keep].tobytes(), np.append(source[:-1][keep], end)
        if self.first_space and data:
            data, source = b" " + data, np.append(source[:1], source)
        return data, source


class PieceCodec:
    """Encodes texts to ids with source spans, and decodes ids, for one tokenizer model."""

    def __init__(self, model: bytes):
        self.model = model
        self._load()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.model = model
        self._load()

    def _load(self) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        spec = read_message(self.model)[3]
        self.normalize = Normalizer(spec)
        # The same model without a normaliser of its own: a later setting overrides an earlier one.
        plain = spec + b"\x12\x00\x18\x00\x20\x00"
        size = bytes([len(plain) & 127 | 128, len(plain) >> 7 & 127 | 128, len(plain) >> 14 & 127 | 128, len(plain) >> 21])
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=self.model + b"\x1a" + size + plain)
        count = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(count)]
        self.widths = np.array([
            -1 if self.library.is_unknown(i) else 0 if self.library.is_control(i) else
            1 if self.library.is_byte(i) else len(names[i].replace(SPACE, " ").encode()) for i in range(count)])

    def encode_one(self, text: str | None, ends: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and, for each, where its source bytes begin and end."""
        normal, source = self.normalize(text or "")
        plain = normal.decode("utf-8", "replace")
        ids = np.array(self.segmenter.encode(plain, add_bos=ends, add_eos=ends), np.int32)
        widths = self.widths[ids]
        if (widths < 0).any():  # unknown pieces are as wide as what they stand for
            names = self.segmenter.encode(plain, out_type=str)
            inner = slice(1, -1) if ends else slice(None)
            own = np.array([len(n.replace(SPACE, " ").encode()) for n in names])
            widths[inner] = np.where(widths[inner] < 0, own, widths[inner])
        stops = np.cumsum(widths)
        if SPACE.encode() in normal:  # written-out space signs are three bytes wide, their pieces count one
            sign = SPACE.encode()
            kept = np.ones(len(source), bool)
            for m in re.finditer(sign, normal):
                kept[m.start() + 1:m.end()] = False
            source = source[kept]
        return ids, source[stops - widths], source[stops]

    def encode(self, texts: list[str | None]) -> pa.StructArray:
        """Ids and source bytes of every text as one struct of lists of 32-bit integers."""
        columns = list(zip(*map(self.encode_one, texts)))
        offsets = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c).astype(np.int32))) for c in columns],
            names=["ids", "starts", "stops"])

    def decode_one(self, ids) -> str:
        return self.library.decode([int(i) for i in ids])

    def decode(self, ids: list) -> tuple[list[str | None]]:
        return ([None if i is None else self.decode_one(i) for i in ids],)


def load_codec(path: str | None = None) -> PieceCodec:
    """The codec of a model file; by default the 32k model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceCodec(f.read())


def encode(df: DataFrame, codec: PieceCodec, text: str = "text", to: str = "pieces") -> DataFrame:
    """Add a struct column: ``ids`` with begin and end ids, and the source bytes ``starts`` to ``stops``.

    The three lists take several times the memory of their text, so rows are
    encoded and handed on a few at a time. An existing column ``to`` is replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(codec)
    columns = df.columns
    kept, place = [c for c in columns if c != to], columns.index(text)
    schema = StructType([*df.select(*kept).schema, *StructType.fromDDL(
        f"`{to}` struct<ids: array<int>, starts: array<int>, stops: array<int>>")])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[place]), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(first, last - first)
                if len(part):
                    yield pa.RecordBatch.from_arrays(
                        [*[part[i] for i, c in enumerate(columns) if c != to], held.value.encode(part[place].to_pylist())],
                        names=[*kept, to])

    return df.mapInArrow(encoded, schema)


def decode(df: DataFrame, codec: PieceCodec, ids: str = "ids", to: str = "text") -> DataFrame:
    """Add the text that an id column stands for; null ids give a null text."""
    back = model_column(df.sparkSession, codec, "decode", "text string")
    return df.withColumn(to, back(F.col(ids))["text"])
