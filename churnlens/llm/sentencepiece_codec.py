"""SentencePiece encoding and decoding with the ``tokenizers`` library as backend.

The model file is read directly: pieces with scores and types, and the
normaliser's settings.  From these an equal BPE or unigram tokenizer is built,
byte fallback included.  No piece has a word marker behind another character,
so a text splits at its markers and every distinct word is encoded once per
worker, in multithreaded batches.  Each newly met word is also encoded by the
``sentencepiece`` library itself; where both differ, its ids are used and the
difference is counted.
"""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from churnlens.llm.worker import slices, worker_cache

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Words remembered by a worker; longer ones are forgotten after each chunk, which bounds the memory.
MEMO_WORDS, MEMO_CHARS = 400_000, 48
# Bytes of text encoded at once.
CHUNK_BYTES = 2_000_000


@dataclass
class Model:
    pieces: list[tuple[str, float, int]]
    kind: int = 1
    charsmap: bytes = b""
    dummy_prefix: bool = True
    strip_spaces: bool = True
    data: bytes = b""


def _fields(data: bytes):
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> Model:
    """Read the parts of a SentencePiece model that encoding needs."""
    model = Model([], data=data)
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            model.kind = dict(_fields(value)).get(3, 1)
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.strip_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    if model.kind not in (1, 2):
        raise ValueError("only unigram and BPE models are supported")
    if any(kind == USER_DEFINED or re.search(f"[^{MARK}]{MARK}", piece) for piece, _, kind in model.pieces):
        raise ValueError("pieces that span words are not supported")
    return model


def build_tokenizer(model: Model):
    """The equal tokenizer for single words that already carry their markers."""
    from tokenizers import Tokenizer, models

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    fallback = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == 1:
        # Only normal pieces may match text; the others keep their ids with a hopeless score.
        scores = [(piece, score if kind == NORMAL else -1e9) for piece, score, kind in model.pieces]
        return Tokenizer(models.Unigram(scores, unk_id=unknown, byte_fallback=fallback))
    usable = {piece for piece, _, kind in model.pieces if kind == NORMAL}
    merges = sorted((-model.pieces[ids[p]][1], ids[p[:k]], ids[p[k:]], p[:k], p[k:])
                    for p in usable for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable)
    return Tokenizer(models.BPE(vocab=ids, merges=[m[3:] for m in merges], byte_fallback=fallback, fuse_unk=True,
                                unk_token=model.pieces[unknown][0]))


class Codec:
    """Encodes and decodes texts with one model; remembers words."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        self.model = parse_model(data)
        self.backend = build_tokenizer(self.model)
        self.original = SentencePieceProcessor(model_proto=data)
        self.normal = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        # Words are compared without a second marker in front.
        self.original_marks = self.model.dummy_prefix
        self.words: dict[str, bytes] = {}
        self.differing = 0
        self.surface = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else
                        " ⁇ ".encode() if kind == UNKNOWN else p.replace(MARK, " ").encode()
                        for p, _, kind in self.model.pieces]

    def split(self, text: str) -> list[str]:
        if self.normal:
            text = self.normal.normalize_str(text)
        if self.model.strip_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        return re.findall(r" *[^ ]+| +", " " + text if self.model.dummy_prefix else text)

    def _learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > MEMO_WORDS:
            self.words.clear()
        found = self.backend.encode_batch_fast([w.replace(" ", MARK) for w in words], add_special_tokens=False)
        # The original puts a marker before each text, so a word with one space in front loses it.
        plain = [w[1:] if self.original_marks and w[0] == " " else None for w in words]
        check = iter(self.original.encode([p for p in plain if p], num_threads=1))
        for word, rest, one in zip(words, plain, found):
            ids = one.ids
            if rest and (right := next(check)) != ids:
                self.differing += 1
                ids = right
            self.words[word] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        split = [self.split(t) if t else [] for t in texts]
        missing = list(set().union(*split) - self.words.keys()) if split else []
        kept = self.words
        if missing:
            if len(kept) + len(missing) > MEMO_WORDS:
                missing = list(set().union(*split))
            self._learn(missing)
        get = self.words.__getitem__
        encoded = [b"".join(map(get, words)) for words in split]
        for word in missing:
            if len(word) > MEMO_CHARS:
                del self.words[word]
        return encoded

    def decode(self, ids) -> str:
        """Text of ids; bytes that do not form UTF-8 become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def _codec(data: bytes) -> Codec:
    cache = worker_cache()
    if cache.get("sentencepiece_model") != data:
        cache["sentencepiece_model"], cache["sentencepiece_codec"] = data, Codec(data)
    return cache["sentencepiece_codec"]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and check that decoding returns it.

    Returns ``doc_id``, ``ids`` (array of int), ``n_tokens``, ``round_trip``
    (decoded text equals the original) and ``n_differing``, the words met since
    the previous chunk of texts whose ids had to be corrected, given at the
    chunk's first row.  A null text gives null ids, 0 tokens and a null
    ``round_trip``; an empty one an empty array.  Other columns are ignored.
    ``model_file`` is read on the driver and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    parse_model(data)

    def run(batches):
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        codec = _codec(data)
        for batch in batches:
            for a, b in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), CHUNK_BYTES):
                texts = batch.column(1)[a:b].to_pylist()
                before = codec.differing
                encoded = codec.encode(texts)
                sizes = [len(e) // 4 for e in encoded]
                flat = np.frombuffer(b"".join(encoded), np.int32)
                same, at = [], 0
                for text, n in zip(texts, sizes):
                    same.append(None if text is None else codec.decode(flat[at:at + n].tolist()) == text)
                    at += n
                empty = pa.array([t is None for t in texts])
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat), mask=empty)
                yield pa.record_batch([
                    batch.column(0)[a:b], ids, pa.array(sizes, pa.int64()), pa.array(same, pa.bool_()),
                    pa.array([codec.differing - before] + [0] * (b - a - 1), pa.int64())],
                    ["doc_id", "ids", "n_tokens", "round_trip", "n_differing"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, round_trip boolean, n_differing long")
