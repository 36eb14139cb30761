"""Token files for training: flat unsigned integers, with 64-bit document offsets beside them.

``write_token_files`` writes, for each range of document ids, three raw little-endian files:

* ``.tokens`` — the ids of all documents in a row, 16 or 32 bits each by vocabulary size;
* ``.offsets`` — one 64-bit count more than documents: where each begins, and the end;
* ``.docs`` — the documents' 64-bit ids (the smallest 64-bit number stands for null).

A file's place in the whole corpus is its ``base``, the number of ids in earlier files,
which comes from a prefix sum over one count per file. A reader maps the files into memory
and finds document ``i`` at ``tokens[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.storage import stored
from ironledger.llm.tokens import encoder, portions, read_definition

NO_ID = -(1 << 63)
READ_TOKENS = 1 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or of a local path."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs (doc_id, text)`` in ascending ``doc_id`` order into files under ``folder``.

    Returns one row per file: ``file`` (path without ending), ``width`` (bytes of an id),
    ``n_docs``, ``n_tokens`` and ``base``. ``end_id`` follows each document; a null or empty
    text is that id alone; repeated rows are written as often as they occur, and an empty
    table writes no file. A task that is run again writes files of another name, and only
    the successful attempt's are listed. ``folder`` must be reachable from every executor.
    """
    definition = read_definition(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        enc, where, name = encoder(definition), open_folder(folder), f"part-{uuid.uuid4().hex}"
        store, path = where[0], f"{where[1]}/{name}"
        end, lengths, ids = np.array([end_id], enc.dtype).tobytes(), [], []
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(where[1], recursive=True)
                out = store.open_output_stream(f"{path}.tokens")
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            for _, texts in portions(batch.column("text")):
                packed = enc.encode(texts)
                lengths.append(np.array([len(x) // enc.dtype.itemsize + 1 for x in packed], np.uint64))
                out.write(b"".join([y for x in packed for y in (x, end)]))
        if out is not None:
            out.close()
            offsets = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.concatenate(lengths), dtype=np.uint64)])
            for ending, values in (("offsets", offsets.astype("<u8")), ("docs", np.concatenate(ids))):
                with store.open_output_stream(f"{path}.{ending}") as f:
                    f.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "file": [f"{folder.rstrip('/')}/{name}"],
                "width": [enc.dtype.itemsize], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]})

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    written = stored(ordered.mapInArrow(write, "part long, file string, width long, n_docs long, n_tokens long"))
    files = sorted(written.collect())
    bases = accumulate([0] + [f.n_tokens for f in files])
    return docs.sparkSession.createDataFrame(
        [(f.file, f.width, f.n_docs, f.n_tokens, base) for f, base in zip(files, bases, strict=False)],
        "file string, width long, n_docs long, n_tokens long, base long")


def _mapped(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """A file for reads at any place: mapped into memory where the disk is mounted."""
    local = isinstance(store, fs.LocalFileSystem)
    return pa.memory_map(path) if local else store.open_input_file(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus, ``ids_crc32`` is the
    checksum of its ids as 32-bit little-endian integers.
    """
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_folder(row["file"])
                offsets = np.frombuffer(_mapped(store, f"{path}.offsets").read(), "<u8").astype(np.int64)
                ids = np.frombuffer(_mapped(store, f"{path}.docs").read(), "<i8")
                tokens, width, first = _mapped(store, f"{path}.tokens"), row["width"], 0
                while first < len(ids):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, "right")) - 1)
                    held = np.frombuffer(tokens.read_at(int(offsets[last] - offsets[first]) * width,
                                                        int(offsets[first]) * width), f"<u{width}").astype("<u4")
                    cuts = (offsets[first:last + 1] - offsets[first]).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[first:last], mask=ids[first:last] == NO_ID),
                        pa.array(offsets[first:last] + row["base"]),
                        pa.array(np.diff(offsets[first:last + 1])),
                        pa.array([zlib.crc32(held[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    first = last

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.repartition(parts)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
