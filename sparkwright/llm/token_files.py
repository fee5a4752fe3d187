"""Token-id corpora as wavelet-matrix shards: encode, write in document order, read back."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkwright.llm.symbols import text_chunks
from sparkwright.llm.wavelet import WaveletMatrix
from sparkwright.llm.words import WordCodes

END_ID = 2
SHARD_SCHEMA = ("part int, shard int, doc_ids array<long>, counts array<int>, n_tokens long, levels int, "
                "planes binary")
_LOADED: dict[int, ByteLevelEncoder] = {}

#: Bytes after which a space certainly starts a new pre-token: no white space, nor the first
#: byte of a white-space character beyond ASCII.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:] = True
_SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class ByteLevelEncoder:
    """Whole-text ids of a byte-level BPE tokenizer file, each distinct word encoded once.

    A byte-level tokenizer never joins a word with the space that starts the next one, so
    texts are cut before such spaces and the library encodes the distinct pieces only.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        if spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level tokenizers without normalisation or prefix space are supported")
        added = {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
        if any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens with spaces are not supported")
        #: Bytes that each id stands for.
        self.width = np.zeros(max([*spec["model"]["vocab"].values(), *added]) + 1, dtype=np.int64)
        for token, i in spec["model"]["vocab"].items():
            self.width[i] = len(token)
        for i, n in added.items():
            self.width[i] = n
        self.levels = (len(self.width) - 1).bit_length()
        if self.levels > 16:
            raise ValueError("vocabularies of more than 65,536 ids are not supported")
        self.words = WordCodes(self._library)

    def _library(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces: many that start with a space go to the library as one text."""
        n = len(starts)
        if not n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        after = data[np.minimum(starts + 1, len(data) - 1)]
        joins = (data[starts] == 0x20) & (ends > starts + 1) & _SOLID[after]
        size = np.cumsum(ends - starts)
        group = np.cumsum(~joins | np.append(True, size[1:] // 8192 != size[:-1] // 8192))
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist()
        raw = data.tobytes()
        pieces = [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        texts = [b"".join(pieces[a:b]).decode() for a, b in zip(first, [*first[1:], n], strict=True)]
        ids = np.concatenate([np.array(e.ids, dtype=np.int64)
                              for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        begins = np.cumsum(self.width[ids]) - self.width[ids]
        bounds = np.searchsorted(begins, np.append(size - (ends - starts), size[-1]))
        return ids, np.diff(bounds)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (and the end)."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data):
            cut[: len(data) - 1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
            last = starts[1:] - 1  # a space that ends a text starts nothing
            cut[last[last >= 0]] = False
            cut[starts[:-1][np.diff(starts) > 0]] = True
        first = np.flatnonzero(cut)
        ids, counts = self.words.codes(data, first, np.append(first[1:], len(data))) if len(first) else (
            np.zeros(0, dtype=np.uint16), np.zeros(0, dtype=np.int64))
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(first, starts)]


def load_encoder(definition: str) -> ByteLevelEncoder:
    """The encoder for this tokenizer definition, built once per Python process."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = ByteLevelEncoder(definition)
    return _LOADED[key]


def write_token_shards(docs: DataFrame, tokenizer_path: str, path: str, shard_tokens: int = 2_000_000,
                       end_id: int = END_ID) -> None:
    """Encode every whole ``text`` and write the ids under ``path`` in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``; a null or empty text has that id alone.
    Rows of one ``doc_id`` follow each other in text order, a null ``doc_id`` comes first.
    The output is Parquet with one row per shard of about ``shard_tokens`` ids (a longer
    document has a shard to itself): the documents' ids and token counts and the bit planes
    of a :class:`WaveletMatrix`. Shards are ordered by ``part`` and ``shard``. An empty table
    gives no shard. Other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = load_encoder(definition.value)
        part, shard = TaskContext.get().partitionId(), 0
        ids, counts, doc_ids, total = [], [], [], 0

        def flush():
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.levels)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                pa.array([pa.concat_arrays(doc_ids)], pa.list_(pa.int64())),
                pa.array([np.concatenate(counts)], pa.list_(pa.int32())), pa.array([matrix.n], pa.int64()),
                pa.array([matrix.levels], pa.int32()), pa.array([matrix.tobytes()], pa.binary())],
                ["part", "shard", "doc_ids", "counts", "n_tokens", "levels", "planes"])

        for rows, data, starts in text_chunks(batches, most=2 << 20):
            own, at = encoder.encode(data, starts)
            own = np.insert(own, at[1:], end_id)
            if total and total + len(own) > shard_tokens:
                yield flush()
                shard, ids, counts, doc_ids, total = shard + 1, [], [], [], 0
            ids.append(own)
            counts.append(np.diff(at) + 1)
            doc_ids.append(rows.column("doc_id"))
            total += len(own)
        if ids:
            yield flush()

    # Ranges of ids only: Spark sends a sample of the range columns to the driver.
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shards under ``path`` hold of each document, computed from the stored ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row] for name in batch.schema.names}
                n, counts = get["n_tokens"].as_py(), get["counts"].values.to_numpy()
                ids = WaveletMatrix(n, get["levels"].as_py(), get["planes"].as_buffer()).tokens().astype("<u4")
                ends = np.cumsum(counts.astype(np.int64))
                crc = [zlib.crc32(ids[e - c : e]) for e, c in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(ends), get["part"].as_py(), dtype=np.int32)),
                    "shard": pa.array(np.full(len(ends), get["shard"].as_py(), dtype=np.int32)),
                    "doc_id": get["doc_ids"].values, "inside": pa.array(ends - counts),
                    "n_tokens": pa.array(counts.astype(np.int64)), "ids_crc32": pa.array(crc, pa.int64())})

    documents = shards.mapInArrow(
        run, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # One small row per shard of millions of ids: the running total fits one task.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
