"""Token files: the token ids of many documents as one compressed wavelet matrix per file.

A file answers three questions without being decoded: which tokens stand at some
positions, how often a token occurs before a position, and where it occurs.  Its
bit-planes are cut into blocks that are compressed one by one, so a question
unpacks only the blocks it touches.  Layout, numbers in little-endian order:

* 8 bytes ``TOKWAVE1``, then the length of the header in 8 bytes
* the header in JSON: number of tokens, place of the file among all, and where each section lies
* sections, all compressed: document ids, whether they are known, where each
  document ends, each plane's block ends and ones before each block, and the blocks

Documents are brought into the order of their ids by Spark, and its text writer
stores the files, so a task that is lost or repeated leaves no partial file behind.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.wavelet import BitPlane, WaveletMatrix, join_planes, split_planes
from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

MAGIC = b"TOKWAVE1"
FILE_TOKENS = 4_000_000
BLOCK_BITS = 1 << 16
# Words whose ids a Python worker remembers, in all its tasks.
_REMEMBERED = 1_000_000
_TEXTS_AT_ONCE, _PART_CHARACTERS = 2048, 8_000_000
# Unicode's white space, and letters that every library takes for letters.
_SPACE, _LETTER = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481"
# Pieces that a byte-level tokenizer never looks across: words with the space before them, what follows a word's letters, and white space.
_PIECE = re.compile(rf" ?[{_LETTER}]+(?=[{_SPACE}.,;:!?]|\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# Byte 255, which no UTF-8 text holds, marks cuts: before spaces, between a word and the sign after it, and around a line end before a word.
_CUTS = ((b"([A-Za-z])([.,;:!?])", b"\\1\xff\\2"), (b"\n([A-Za-z])", b"\xff\n\xff\\1"))
# White space on both sides of a space may belong together, so such texts are cut into pieces instead.
_AMID_SPACE = rf"[{_SPACE}] (?:[{_SPACE}]|\z)"
_WORD = re.compile(rf" ?[{_LETTER}]+")
_WORD_GAP = re.compile(rf"(?<=[{_LETTER}])(?= [{_LETTER}])")


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that begin with a word."""
    start = 0
    while gap := len(text) - start > _PART_CHARACTERS and _WORD_GAP.search(text, start + _PART_CHARACTERS):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class Encoder:
    """Texts to token ids with a tokenizer of the ``tokenizers`` library, given as JSON.

    Strings that name special tokens are ordinary text.  A byte-level tokenizer
    splits texts into words before anything else, so each word is encoded once
    and remembered.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        config = json.loads(tokenizer)
        split = config["pre_tokenizer"] or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and config["normalizer"] is None
        if self.by_word:
            self.model = self.tokenizer.model
            # How the tokenizer spells the bytes of letters and of the space for its model.
            spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0x482)) if c == " " or _WORD.fullmatch(c)}
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if not self.by_word:
            return list(self._encode(texts))
        if sum(map(len, texts)) <= _PART_CHARACTERS:
            return self._encode_words(texts)
        if len(texts) == 1:
            return [b"".join(self._encode_words([part])[0] for part in _parts(texts[0]))]
        half = len(texts) // 2
        return self(texts[:half]) + self(texts[half:])

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        whole = pa.array([text.encode() for text in texts], pa.binary())
        marked = pc.replace_substring(whole, b" ", b"\xff ")
        for pattern, cut in _CUTS:
            marked = pc.replace_substring_regex(marked, pattern, cut)
        words = pc.split_pattern(marked, b"\xff")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        _, ends, joined = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(coded.indices).buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        encoded = [joined[a:b].to_pybytes() for a, b in pairwise(bounds)]
        for at in np.flatnonzero(pc.match_substring_regex(whole.cast(pa.string()), _AMID_SPACE)):
            pieces = _PIECE.findall(texts[at])
            self._learn(pieces)
            encoded[at] = b"".join(map(self.known.__getitem__, pieces))
        return encoded

    def _learn(self, words: list[str]) -> None:
        """Make the ids of ``words`` known."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            new = set(words)
        mixed = {word: _PIECE.findall(word) for word in new if not _WORD.fullmatch(word)}
        pieces = set(chain.from_iterable(mixed.values())).difference(self.known, new.difference(mixed))
        others = [piece for piece in pieces if not _WORD.fullmatch(piece)]
        self.known.update(zip(others, self._encode(others)))
        for word in chain(new.difference(mixed), pieces.difference(others)):  # the tokenizer would hand it to its model whole
            ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, parts in mixed.items():
            self.known[word] = b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
    return Encoder(tokenizer)


def pack(tokens: np.ndarray, doc_ids: list[int | None], ends: np.ndarray, place: tuple[int, int]) -> bytes:
    """The bytes of one token file; ``ends`` is where each document's tokens end."""
    body, sections = [], {}

    def add(name: str, data: bytes, packed: bool = False) -> None:
        data = data if packed else zlib.compress(data, 1)
        sections[name] = [sum(map(len, body)), len(data)]
        body.append(data)

    add("ids", np.array([i or 0 for i in doc_ids], "<i8").tobytes())
    add("known", np.array([i is not None for i in doc_ids], np.uint8).tobytes())
    add("ends", ends.astype("<i8").tobytes())
    n_bits = int(tokens.max()).bit_length() if len(tokens) else 0
    for number, bits in enumerate(split_planes(tokens.astype(np.uint16) if n_bits <= 16 else tokens, n_bits)):
        cut = [bits[at : at + BLOCK_BITS] for at in range(0, len(bits), BLOCK_BITS)]
        blocks = [zlib.compress(np.packbits(block, bitorder="little").tobytes(), 1) for block in cut]
        add(f"ends{number}", np.cumsum(list(map(len, blocks))).astype("<i8").tobytes())
        add(f"ones{number}", np.cumsum([0, *map(np.count_nonzero, cut)]).astype("<i8").tobytes())
        add(f"plane{number}", b"".join(blocks), packed=True)
    header = json.dumps({"tokens": len(tokens), "place": list(place), "planes": n_bits, "sections": sections}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *body])


class _StoredPlane:
    """A bit-plane whose blocks are unpacked when a question touches them."""

    def __init__(self, blocks: memoryview, ends: np.ndarray, before: np.ndarray, n: int):
        self.blocks, self.ends, self.before, self.n = blocks, ends, before, n
        self.plane = lru_cache(maxsize=8)(lambda number: BitPlane(self.bits(number)))

    def bits(self, number: int) -> np.ndarray:
        start = int(self.ends[number - 1]) if number else 0
        packed = np.frombuffer(zlib.decompress(self.blocks[start : int(self.ends[number])]), np.uint8)
        return np.unpackbits(packed, count=min(BLOCK_BITS, self.n - number * BLOCK_BITS), bitorder="little")

    def ones(self, at):
        at = np.asarray(at)
        number, inside = at // BLOCK_BITS, at % BLOCK_BITS
        ones = self.before[number]
        for block in np.unique(number[inside > 0]):
            ones = ones + np.where((number == block) & (inside > 0), self.plane(int(block)).ones(np.where(number == block, inside, 0)), 0)
        return ones


class TokenFile:
    """A token file held as bytes or mapped into memory."""

    def __init__(self, data):
        data = memoryview(data)
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        start = 16 + int.from_bytes(data[8:16], "little")
        self.header = json.loads(bytes(data[16:start]))
        section = lambda name: data[start + self.header["sections"][name][0] :][: self.header["sections"][name][1]]
        numbers = lambda name, dtype="<i8": np.frombuffer(zlib.decompress(section(name)), dtype)
        self.doc_ids = [int(i) if known else None for i, known in zip(numbers("ids"), numbers("known", np.uint8))]
        self.ends = numbers("ends")
        self.n = self.header["tokens"]
        self.planes = [_StoredPlane(section(f"plane{i}"), numbers(f"ends{i}"), numbers(f"ones{i}"), self.n) for i in range(self.header["planes"])]

    @property
    def matrix(self) -> WaveletMatrix:
        """For single questions: ``values(at)``, ``rank(token, at)`` and ``find(token)``."""
        return WaveletMatrix(self.planes, self.n)

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        planes = [np.concatenate([p.bits(i) for i in range(len(p.ends))]).view(bool) for p in self.planes]
        return join_planes(planes, np.uint16 if len(planes) <= 16 else np.uint32) if planes else np.zeros(self.n, np.uint16)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Encode every text and write token files into the new folder ``path``, in ascending order of id.

    ``tokenizer_path`` names a JSON file of the ``tokenizers`` library.  Every
    document ends with ``end_id``; null texts count as empty.  A file is closed
    once it holds ``file_tokens``, so a document always lies in one file.  Rows
    without an id come first; rows that repeat an id follow each other.
    """
    python_workers_import_logtally(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, task, part = _encoder(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        ids, held, size = [], [], 0

        def file() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(held), "<u4"), ids, np.cumsum(list(map(len, held))) // 4, (task, part))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

        for batch in (whole.slice(at, _TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), _TEXTS_AT_ONCE)):
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder(batch.column(1).to_pylist())):
                ids.append(doc_id)
                held.append(tokens + end)
                size += len(tokens) // 4 + 1
                if size >= file_tokens:
                    yield file()
                    ids, held, size, part = [], [], 0, part + 1
        if ids:
            yield file()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie", "text").select("id", "text")
    ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files in ``path``: (id, start, n_tokens, ids_crc32).

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is the
    checksum of its tokens as little-endian 32-bit numbers.
    """
    python_workers_import_logtally(spark)
    names = ["task", "part", id_col, "begin", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column(0)):
            file = TokenFile(content.as_buffer())
            tokens, begins = file.tokens(), np.concatenate(([0], file.ends[:-1]))
            sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(begins, file.ends)]
            task, part = (np.full(len(begins), n) for n in file.header["place"])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (task, part, file.doc_ids, begins, file.ends - begins, sums))], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = saved(files.mapInArrow(read, ", ".join(f"{name} long" for name in names)), "documents-of-files")
    in_order = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = found.groupBy("task", "part").agg(F.sum("n_tokens").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    return found.join(starts, ["task", "part"]).select(id_col, (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
