"""Token ids of a corpus in flat binary files that can be memory-mapped.

A folder holds, for each shard of documents in ascending doc_id order:

- ``NAME.tokens``: the ids of all its documents on end, little-endian, 16 or 32 bits each;
- ``NAME.offsets``: a 64-bit unsigned offset, in ids, for each document, and one for the end;
- ``NAME.keys``: the documents' ids as an Arrow file;

and ``manifest.json``, which lists the shards in order with the number of documents and ids
before each. Those bases are prefix sums over the shards, so no task waits for another.
"""

from __future__ import annotations

import gc
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.pieces import piece_lists
from repopulse.sources.fs import read_text, write_text

# Ids handed to Spark at once when files are read.
READ_IDS = 4_000_000
# Pieces whose ids an encoder keeps before it starts anew.
REMEMBERED = 800_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, memory-mapping local files."""
    if re.match(r"file:/+|/", folder):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


class _Encoder:
    """Ids of texts by the ``tokenizers`` library, as bytes; a piece met again is not encoded again."""

    def __init__(self, spec: str, dtype: str):
        # A task has one core, and the library would start threads for all of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(spec)["added_tokens"]) or "(?!)")
        self.dtype = dtype
        self.pieces: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(encoding.ids, self.dtype).tobytes() for encoding in found)

    def _joined(self, pieces: list[str]) -> bytes:
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = list(set(pieces).difference(self.pieces))
        self.pieces.update(zip(new, self._ids(new)))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        # The library cuts a text at special strings first, which moves the boundaries around them.
        if self.special.search(text):
            return next(self._ids([text]))
        return b"".join(map(self._joined, piece_lists(text)))


@lru_cache(2)
def _encoder(spec: str, dtype: str) -> _Encoder:
    built = _Encoder(spec, dtype)
    # The garbage collector needn't go through what stays for good.
    gc.freeze()
    return built


def _write_shards(folder: str, spec: str, dtype: str, end: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        encoder, part = _encoder(spec, dtype), TaskContext.get().partitionId()
        # A name of its own for each attempt: only files of finished tasks reach the manifest.
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        width, offsets, keys = np.dtype(dtype).itemsize, [0], []
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    out.write(ids)
                    out.write(end)
                    offsets.append(offsets[-1] + len(ids) // width + 1)
                keys.append(batch.column("doc_id"))
        if not keys:
            return
        with store.open_output_stream(f"{path}/{name}.offsets") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        table = pa.table({"doc_id": pa.chunked_array(keys)})
        with store.open_output_stream(f"{path}/{name}.keys") as out, pa.ipc.new_file(out, table.schema) as file:
            file.write_table(table)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "documents": [len(offsets) - 1], "tokens": [offsets[-1]]})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode whole texts without added special tokens, end each with ``end_id``, and write them to a new folder.

    ``docs`` has doc_id and text; a null text is an empty one. Rows are ordered by doc_id,
    nulls first; rows that share an id stand together in any order. ``tokenizer`` is the path of
    a tokenizers file that the driver reads; ``folder`` is a URI or path all executors share.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    known = json.loads(spec)
    most = max([end_id, *known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])])
    dtype = "<u2" if most < 1 << 16 else "<u4"
    store, path = _store(folder)
    store.create_dir(path)
    # The row number parts rows that share an id, so that many of them need not fit in one task.
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    write = _write_shards(folder, spec, dtype, np.array([end_id], dtype).tobytes())
    # One row for each task that had documents.
    shards = sorted(ordered.mapInArrow(write, "part long, name string, documents long, tokens long").collect())
    totals = [list(accumulate((s[k] for s in shards), initial=0)) for k in ("documents", "tokens")]
    listed = [{"name": s["name"], "documents": s["documents"], "tokens": s["tokens"], "first_document": d, "first_token": t} for s, d, t in zip(shards, *totals)]
    write_text(docs.sparkSession, f"{folder}/manifest.json", json.dumps({"dtype": dtype, "end_id": end_id, "key_type": docs.schema["doc_id"].dataType.simpleString(), "shards": listed}))


def _read_shards(folder: str, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for name, base in ((s["name"], s["first_token"]) for batch in batches for s in batch.to_pylist()):
            with store.open_input_file(f"{path}/{name}.tokens") as file, store.open_input_file(f"{path}/{name}.offsets") as index, store.open_input_file(f"{path}/{name}.keys") as ids:
                tokens, offsets = np.frombuffer(file.read_buffer(), dtype), np.frombuffer(index.read_buffer(), "<u8").astype(np.int64)
                keys = pa.ipc.open_file(ids).read_all().column("doc_id").combine_chunks()
                at = 0
                while at < len(keys):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                    found = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1])]
                    yield pa.RecordBatch.from_arrays([keys[at:to], pa.array(base + offsets[at:to]), pa.array(found, pa.binary())], names=["doc_id", "start", "ids"])
                    at = to

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) for each document: the ids before it in the folder, and its own as 32-bit little-endian integers."""
    manifest = json.loads(read_text(spark, f"{folder}/manifest.json"))
    shards = [(s["name"], s["first_token"]) for s in manifest["shards"]]
    listed = spark.createDataFrame(shards, "name string, first_token long").repartition(max(1, len(shards)))
    return listed.mapInArrow(_read_shards(folder, manifest["dtype"]), f"doc_id {manifest['key_type']}, start long, ids binary")
