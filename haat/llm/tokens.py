"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Text is cut where the tokenizer's own split rule cuts it, so equal pieces have equal
tokens and are remembered.  A piece that fits in the merge list's lookahead is merged at
once.  A longer piece, such as a line of a million dashes, runs through a transducer: for
each position it keeps the last token of the encoding up to there.  A later token can start
no further back than the longest token is long, so everything that all positions within
that distance agree on is final and is emitted.  Memory stays constant."""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split rule of byte-level vocabularies, with white space spelled out.
SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Remembered pieces per worker; beyond that the memory starts anew.
REMEMBERED = 400_000


def byte_characters() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: printable Latin-1 bytes as
    themselves, the others from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes text to the ids of a byte-level BPE vocabulary and back."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a tokenizers file."""
        model = json.loads(definition)
        byte_of = byte_characters()
        spelled = lambda token: bytes(byte_of[c] for c in token)
        vocabulary = {spelled(t): i for t, i in model["model"]["vocab"].items()}
        self.bytes_of = {i: t for t, i in vocabulary.items()}
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = map(spelled, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges.setdefault((vocabulary[left], vocabulary[right]), (rank, vocabulary[left + right]))
        #: Later text can change no token that ends so many bytes before the end of what was read.
        self.lookahead = max(map(len, vocabulary))
        self.ids = {t: i for t, i in vocabulary.items() if self.merge(t) == [i]}
        self.prefixes = {t[:n] for t in self.ids for n in range(1, len(t) + 1)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens") or []}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.is_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.single_space = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
        self.odd_space = regex.compile(rf"[{SPACE}] | [{SPACE}]|^ | $")
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges in the order of their ranks, leftmost first."""
        ids, merges = [self.byte_ids[b] for b in piece], self.merges
        none = (len(merges), -1)
        found = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            ids[at:at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = merges.get((ids[at - 1], ids[at]), none)
            if at < len(found):
                found[at] = merges.get((ids[at], ids[at + 1]), none)
        return ids

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when they stand side by side."""
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            self.fits[pair] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return self.fits[pair]

    def stream(self, piece: bytes) -> Iterator[int]:
        """Tokens of a long piece, each as soon as no later byte can change it."""
        last: dict[int, tuple[int, int]] = {0: (0, -1)}  # position: where its last token starts, and which it is
        done = 0
        for at in range(len(piece)):
            if at in last:
                end = at + 1
                while piece[at:end] in self.prefixes and end <= len(piece):
                    token = self.ids.get(piece[at:end])
                    if token is not None and (at == 0 or self._adjacent(last[at][1], token)):
                        last[end] = (at, token)
                    end += 1
            if at - done >= 4 * self.lookahead:
                yield from (out := self._agreed(last, range(at + 1, at + 1 + self.lookahead), done))[1]
                done = out[0]
                for old in [p for p in last if p < done]:
                    del last[old]
        yield from self._path(last, len(piece), done)

    @staticmethod
    def _path(last: dict, end: int, start: int) -> list[int]:
        tokens = []
        while end > start:
            end, token = last[end]
            tokens.append(token)
        return tokens[::-1]

    def _agreed(self, last: dict, open_ends: range, done: int) -> tuple[int, list[int]]:
        """The last position that the encodings of all open ends pass through."""
        front = {p for p in open_ends if p in last}
        while len(front) > 1:
            latest = max(front)
            front.remove(latest)
            front.add(max(last[latest][0], done))
        meet = front.pop()
        return meet, self._path(last, meet, done)

    def _encode_part(self, part: str) -> bytes:
        out = []
        for piece in self.split.findall(part):
            raw = piece.encode()
            out.extend(self.merge(raw) if len(raw) <= self.lookahead else self.stream(raw))
        return b"".join(i.to_bytes(4, "little") for i in out)

    def _recall(self, part: str) -> bytes:
        if part in self.known:
            return self.known[part]
        packed = self._encode_part(part)
        if len(part) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for found in self.is_special.finditer(text):
            out += [self._encode_plain(text[at:found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self._encode_plain(text[at:] if at else text)])

    def _encode_plain(self, text: str) -> bytes:
        """A single space between other characters always begins a piece."""
        if not text:
            return b""
        parts = (self.single_space.split(text) if self.odd_space.search(text) else text.split(" "))
        known, recall = self.known.get, self._recall
        return recall(parts[0]) + b"".join([known(p) or recall(p) for p in [" " + p for p in parts[1:]]])

    def decode(self, packed: bytes) -> str:
        """Text of the ids: bytes go through an incremental UTF-8 decoder, which holds an
        unfinished character back and turns broken ones into U+FFFD."""
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        ids = memoryview(packed).cast("I")
        for at in range(0, len(ids), 65536):
            out.append(machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[at:at + 65536].tolist()))))
        return "".join(out) + machine.decode(b"", True)


_CODECS: dict[str, BytePairCodec] = {}


def codec_of(definition: str) -> BytePairCodec:
    """The worker's codec for a definition, with what it remembers from earlier tasks."""
    if definition not in _CODECS:
        _CODECS.clear()
        _CODECS[definition] = BytePairCodec(definition)
    return _CODECS[definition]


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Tokens of whole documents (``doc_id``, ``text``) and the text they decode to.

    ``definition``: JSON text of a tokenizers file with byte-level BPE.  Returns one row for
    each row of ``docs``: ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit
    integers, the usual form of token files) and ``decoded``.  A null or empty text has no
    tokens and decodes to an empty text.  Special tokens inside a text become their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds the texts held as Python strings
                part = batch.slice(at, 256)
                packed = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(packed, pa.binary()),
                     pa.array(map(codec.decode, packed), pa.string())], names=["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, token_ids binary, decoded string")
