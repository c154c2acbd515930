"""Token ids of a corpus in flat binary files.

Every partition of the ordered corpus writes three files: ``.ids``, the token
ids as little-endian unsigned integers (16 bits where the vocabulary allows);
``.ends``, the 64-bit offset of each document's end within the partition; and
``.docs``, the 64-bit document ids. The manifest, a small table, names the
files of the attempts that succeeded and holds each partition's base, the
number of ids before it. Adding the base gives offsets in the whole corpus.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.tables import saved
from storylens.llm.words import SPACES, buffers, slices, span_hashes

#: Text that is tokenized together; repeated pieces in it are encoded once.
ENCODE_BYTES = 4 << 20
PIECE_BASE = 0xA0761D6478BD642F
KNOWN_PIECES = 2 << 20
NO_ID = -2**63          # stands for a null id in the files

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

_loaded: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, piece by piece.

    Such a tokenizer never joins a character and the white space after it, nor
    a letter and the punctuation after it, so a text can be cut there and each
    different piece is encoded only once. White space is cut off only after a
    plain character: next to control characters or
    what may be white space outside ASCII, the text stays in one piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.markers = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.forget()

    def forget(self) -> None:
        """Let go of the pieces encoded so far."""
        self.keys = np.empty(0, np.uint64)
        self.starts, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.dtype)

    def plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and where each text's ids end."""
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(offsets) - 1, np.int64)
        gap = SPACES[data]
        shut = data <= 32                                   # no cut after these
        shut[1:] |= (data[:-1] == 0xC2)
        shut[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = (gap[1:] & ~shut[:-1]) | (LETTERS[data[:-1]] & MARKS[data[1:]])
        for i in self.marked(data, offsets):                # these texts stay whole
            cut[offsets[i]:offsets[i + 1]] = False
            shut[offsets[i + 1] - 1] = True
        head = np.zeros(len(data) + 1, dtype=bool)
        head[offsets] = True
        cut |= head[:-1]
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)]
        keys = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, PIECE_BASE)
        found, first, place = np.unique(keys, return_index=True, return_inverse=True)
        at = self.known(found)
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self.keys) > KNOWN_PIECES:
                self.forget()
                new = np.arange(len(found))
            self.learn(found[new], data, starts[first[new]], ends[first[new]], gap, shut)
            at = self.known(found)
        at = at[place]
        size = self.sizes[at]
        total = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets[1:])]

    def marked(self, data: np.ndarray, offsets: np.ndarray) -> set[int]:
        """The texts that hold a special token of the tokenizer, such as an end mark."""
        raw, found = data.tobytes(), set()
        for marker in self.markers:
            at = raw.find(marker)
            while at >= 0:
                i = int(np.searchsorted(offsets, at, side="right")) - 1
                found.add(i)
                at = raw.find(marker, int(offsets[i + 1]))
        return found

    def known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gap: np.ndarray, shut: np.ndarray) -> None:
        # pieces that start with white space and end in a plain character read
        # the same in a row as alone, so they are encoded as one long text
        joint = gap[starts] & ~shut[ends - 1]
        size = ends - starts
        counts = np.zeros(len(keys), np.int64)
        run = np.flatnonzero(joint)
        parts = []
        for some in np.array_split(run, max(1, size[run].sum() // (64 << 10))):
            if len(some):
                total = np.r_[0, np.cumsum(size[some])]
                text = data[np.repeat(starts[some] - total[:-1], size[some]) + np.arange(total[-1])].tobytes().decode()
                ids = np.array(self.plain([text])[0], dtype=np.int64)
                edges = np.searchsorted(np.cumsum(self.lengths[ids]), total, side="right")
                counts[some] = np.diff(np.r_[edges[:-1], len(ids)])
                parts.append(ids.astype(self.dtype))
        alone = np.flatnonzero(~joint)
        for ids, i in zip(self.plain([data[starts[i]:ends[i]].tobytes().decode() for i in alone]), alone):
            counts[i] = len(ids)
            parts.append(np.array(ids, dtype=self.dtype))
        order = np.r_[run, alone]
        begins = np.empty(len(keys), np.int64)
        begins[order] = len(self.ids) + np.r_[0, np.cumsum(counts[order])][:-1]
        all_keys = np.r_[self.keys, keys]
        sort = np.argsort(all_keys)
        self.keys = all_keys[sort]
        self.starts, self.sizes = np.r_[self.starts, begins][sort], np.r_[self.sizes, counts][sort]
        self.ids = np.concatenate([self.ids, *parts])


def encoder(path: str) -> PieceEncoder:
    if path not in _loaded:
        _loaded[path] = PieceEncoder(path)
    return _loaded[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level tokenizer file that the
    executors can read; ``end_id`` closes each document (None: nothing does).
    ``folder`` is a new, shared folder that pyarrow can write. Returns the
    manifest: ``part, name, dtype, n_docs, n_ids, base``, one row per
    partition that has documents.

    Null and empty texts are documents without tokens of their own. Rows
    without an id come first, rows that share an id are ordered by text, and
    each is a document. A task that is tried again writes under a new name;
    the manifest names the files of one attempt only.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        coder = encoder(tokenizer)
        n_docs = n_ids = 0

        def all_batches():
            yield first
            yield from batches

        with (store.open_output_stream(f"{path}/{name}.ids") as ids_out, store.open_output_stream(f"{path}/{name}.ends") as ends_out,
              store.open_output_stream(f"{path}/{name}.docs") as docs_out):
            for some in slices(all_batches(), size=ENCODE_BYTES):
                ids, ends = coder.encode(*buffers(some.column("text")))
                if end_id is not None:
                    ids = np.insert(ids, ends, end_id)
                    ends = ends + np.arange(1, len(ends) + 1)
                ids_out.write(ids.astype(coder.dtype).tobytes())
                ends_out.write((ends + n_ids).astype("<i8").tobytes())
                names = some.column("doc_id").fill_null(NO_ID).to_numpy()
                docs_out.write(names.astype("<i8").tobytes())
                n_docs, n_ids = n_docs + len(ends), n_ids + len(ids)
        coder.forget()                                      # the worker lives on
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "dtype": coder.dtype.str, "n_docs": n_docs, "n_ids": n_ids}])

    parts = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part long, name string, dtype string, n_docs long, n_ids long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)     # one row per partition
    return saved(saved(parts, "token-parts").withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "token-manifest")


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped in a mounted folder, else read."""
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends, docs = (mapped(store, f"{path}/{row['name']}.{kind}", dtype) for kind, dtype in (
                    ("ids", row["dtype"]), ("ends", "<i8"), ("docs", "<i8")))
                starts = np.r_[0, ends[:-1]]
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(docs), mask=np.array(docs) == NO_ID), pa.array(starts + row["base"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.repartition(max(1, manifest.count()), "part")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
