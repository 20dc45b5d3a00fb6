"""Sharded WARC archives: written in id order with records repeated by content stored once.

Shards are ranges of ids with about equal payload, so the same input always gives the same files.
A task writes its shards record by record, starts a new file when the compressed size is reached,
and gives a file its final name only when it is whole.  The manifest is written last; readers open
only the files it lists, so a lost task or a broken run leaves nothing half-read.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import pin

MAX_SHARDS = 16_384                            # beyond it, shards grow instead
MANIFEST = pa.schema([("file", pa.string()), *((name, pa.int64()) for name in ("records", "bytes", "first_id", "last_id"))])
RECORD_URI = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, fields: dict, block: bytes) -> bytes:
    head = {"WARC-Type": kind, **fields, "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def page_record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One page as a gzip member: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda x: f"<{RECORD_URI}{'' if x is None else x}>"
    fields = {"WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
              "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type": "application/http;msgtype=response"}
    if refers_to is None:
        return _record("response", fields, http + payload)
    return _record("revisit", fields | {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(refers_to)}, http)


def _writer(folder: str, file_bytes: int, date: str):
    def run(stream):
        files, root = fs.FileSystem.from_uri(folder)
        shard, note, out = None, None, None

        def close():
            handle, temporary, name, records, size, first, last = out
            handle.close()
            if files.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                files.move(temporary, f"{root}/{name}")
            else:                              # another attempt wrote the same bytes before
                files.delete_file(temporary)
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size, "first_id": first, "last_id": last}], schema=MANIFEST)

        for batch in stream:
            for row in batch.to_pylist():
                if row["html"] is None:        # a revisit, announced just before its page
                    note = row
                    continue
                if out and (row["shard"] != shard or out[4] >= file_bytes):
                    yield close()
                    number = number + 1 if row["shard"] == shard else 0
                    out = None
                elif not out:
                    number = 0
                shard = row["shard"]
                payload = row["html"].encode()
                same = note and note["id"] == row["id"] and note["digest"] == row["digest"]
                data = page_record(row["id"], row["url"], payload, note["refers_to"] if same else None, date)
                if not out:
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out = [files.open_output_stream(temporary, compression=None), temporary, name, 0, 0, row["id"], None]
                    info = _record("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": date, "WARC-Filename": name,
                                                "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    out[0].write(info)
                    out[4] += len(info)
                out[0].write(data)
                out[3] += 1
                out[4] += len(data)
                out[6] = row["id"]
        if out:
            yield close()
    return run


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The smallest id of each shard.  A shard ends where the payload of all smaller ids passes a multiple
    of ``shard_bytes``, however the ids are spaced."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share = max(shard_bytes, math.ceil(total / MAX_SHARDS))
    placed = pin(sizes.where("id is not null").repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("own")).select(                     # a row per partition
        "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    smaller = Window.partitionBy("part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(smaller), F.lit(0))
    shards = placed.join(F.broadcast(parts), "part").select("id", F.floor(before / share).alias("shard"))
    return sorted(start for _, start in shards.groupBy("shard").agg(F.min("id")).collect()) or [0]


def _last_at_or_before(starts: list[int], value: Column) -> Column:
    """Index of the last of the sorted ``starts`` that isn't above ``value``; 0 for null.  It looks through
    every k-th start first and then through k of them, k being about the root of their number."""
    k = math.isqrt(len(starts)) + 1
    passed = lambda values: F.size(F.filter(values, lambda start: start <= value))
    block = F.greatest(passed(F.lit(np.array(starts[::k]))) - 1, F.lit(0)) * k
    return F.greatest(block + passed(F.slice(F.lit(np.array(starts)), block + 1, k)) - 1, F.lit(0))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  shard_bytes: int = 32 << 20, file_bytes: int = 256 << 20, min_revisit_bytes: int = 100,
                  date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` (shared storage) and return the manifest.

    Of equal payloads of ``min_revisit_bytes`` or more, the one with the smallest id is a response
    and the others revisit it.  ``shard_bytes``: payload per range of ids; ``file_bytes``: compressed
    size at which a file ends; ``date``: the records' date, the same in every run.

    Ids are integers.  A null payload is empty; a null url is left out; a row without id is always a
    response; rows that repeat an id are records of their own.  An empty table gives an archive
    without files.  Other columns are ignored.
    """
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("html"),
                        F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    narrow = pin(rows.select("id", "digest", "size"))
    first = pin(narrow.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    starts = _shard_starts(narrow.select("id", "size"), shard_bytes)
    shard = _last_at_or_before(starts, F.col("id")).alias("shard")
    revisits = narrow.join(first, "digest").where("id > refers_to").select(
        shard, "id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to")
    records = rows.select(shard, "id", "url", "html", "digest", F.lit(None).cast("bigint").alias("refers_to")).unionByName(revisits)
    written = records.repartitionById(len(starts), F.col("shard")).sortWithinPartitions(
        "shard", "id", "digest", F.col("html").isNotNull(), "url")
    (written.mapInArrow(_writer(folder, file_bytes, date), "file string, records bigint, bytes bigint, first_id bigint, last_id bigint")
     .write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _parse(stream):
    """Header fields and block of each record of an opened archive file."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline().decode().rstrip("\r\n")):
                key, _, value = line.partition(": ")
                fields[key] = value
            yield fields, stream.read(int(fields["Content-Length"]))


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of the files in the manifest: ``id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload``; a revisit has no payload of its own (null).

    Digests are computed again on reading; a record that doesn't match its own raises an error.
    """
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def number(uri: str | None):
        found = re.fullmatch(f"<{RECORD_URI}(-?\\d+)>", uri or "")
        return int(found[1]) if found else None

    def run(stream):
        files, root = fs.FileSystem.from_uri(folder)
        for batch in stream:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as unpacked:
                    for fields, block in _parse(unpacked):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        full = fields["WARC-Type"] == "response"
                        if full and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: {fields['WARC-Record-ID']} doesn't match its digest")
                        rows.append({"id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                                     "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
                                     "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]), "payload_digest": digest,
                                     "payload": payload if full and payloads else None})
                        held += len(payload) + 500
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        run, "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")
