"""Web archives: a deterministic sharded WARC writer and a reader for its files.

Records are sorted into ranges of their key whose bounds follow from the keys alone, so the
same pages always give the same files. Each task writes its range as separately compressed
records and starts a new file when the compressed size reaches a limit. Files are written
under temporary names that no two task attempts share. The manifest lists those of the
attempts that succeeded; they are then renamed, and a reader trusts the manifest alone.

Pages with the same payload are stored once: the page with the largest key holds it, and the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.session import broadcast_if_small, stored

SHARD_BYTES = 32 << 20
MAX_FILE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 1000
SAMPLE_PER_SHARD = 200
MAX_SAMPLED_KEYS = 1 << 20
# Beyond this many, shards grow instead and are written as several files each.
MAX_SHARDS = 10_000
MAX_BROADCAST_ROWS = 500_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


def _filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path within it, for a local path or any URI that Arrow can open."""
    if ":/" not in path:
        return pyarrow.fs.LocalFileSystem(), path
    # Hadoop's names for S3 are unknown to Arrow.
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key, copy: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}:{copy}').urn}>"


def _record(row, copy: int, date: str) -> bytes:
    """One gzip member holding a response or revisit record for a page."""
    payload = b"" if row.html is None else row.html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row.revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if row.revisit else "response",
        "WARC-Record-ID": _record_id(row.key, copy),
        "WARC-Date": date,
        "WARC-Target-URI": None if row.url is None else urllib.parse.quote(row.url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "WARC-Profile": _PROFILE if row.revisit else None,
        "WARC-Refers-To": _record_id(row.holder, 0) if row.revisit else None,
        "X-Page-Key": row.key,
        "X-Refers-To-Page-Key": row.holder if row.revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _bounds(keys: DataFrame, shards: int) -> np.ndarray:
    """Keys that part the rows into about equal ranges, from a sample of bounded size chosen by key hash."""
    share = min(SAMPLE_PER_SHARD * shards, MAX_SAMPLED_KEYS) / max(keys.count(), 1)
    sample = keys.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    found = np.sort(np.array([r[0] for r in sample.distinct().collect()], np.int64))
    return found[len(found) * np.arange(1, shards) // shards] if len(found) else found


def write_warc(
    pages: DataFrame,
    path: str,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archive every row of ``pages`` under ``path`` and return the manifest.

    ``key_col`` is a whole number. ``path`` is a new folder that all executors reach. A null
    payload is stored as an empty one, a null url or key as a missing header. Payloads of at
    least ``min_revisit_bytes`` are stored once. Rows with the same key and payload are all
    responses if that key is the payload's largest. No pages give an empty manifest.
    ``date`` is the capture time written to every record.
    """
    rows = pages.select(
        F.col(key_col).cast("long").alias("key"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    total = rows.agg(F.sum(size + 1000)).first()[0] or 0
    shards = min(-(-total // shard_bytes) or 1, MAX_SHARDS)
    holders = (
        rows.where(size >= min_revisit_bytes)
        .groupBy(F.sha1(F.encode("html", "UTF-8")).alias("digest"))
        .agg(F.max("key").alias("holder"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "holder")
    )
    holders = stored(holders, "payload-holders")
    digest = F.when(size >= min_revisit_bytes, F.sha1(F.encode("html", "UTF-8"))).otherwise(
        F.concat(F.lit("small "), F.xxhash64("key", "url"))
    )
    bounds = _bounds(rows.select("key").where("key is not null"), shards)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="right"))

    marked = (
        rows.withColumn("digest", digest)
        .join(broadcast_if_small(holders, MAX_BROADCAST_ROWS), "digest", "left")
        .withColumn("revisit", F.coalesce(F.col("holder") != F.coalesce("key", F.lit(-1)), F.lit(False)))
        .withColumn("shard", shard_of(F.coalesce("key", F.lit(0))))
        .drop("digest")
    )
    attempt_root = f"{path.rstrip('/')}/_temporary"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(attempt_root)
        folder = f"{root}/{uuid.uuid4().hex}"
        fs.create_dir(folder, recursive=True)
        out = name = last = None
        shard, part, records, length, copy = -1, 0, 0, 0, 0

        def closed() -> pd.DataFrame:
            out.close()
            return pd.DataFrame({"file": [name], "written": [f"{folder}/{name}"], "records": [records], "bytes": [length]})

        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None or row.shard != shard or length >= max_file_bytes:
                    if out is not None:
                        yield closed()
                    part = part + 1 if row.shard == shard else 0
                    shard, records, length = row.shard, 0, 0
                    name = f"pages-{shard:06d}-{part:04d}.warc.gz"
                    out = fs.open_output_stream(f"{folder}/{name}", compression=None)
                copy = copy + 1 if row.key == last else 0
                last = row.key
                data = _record(row, copy, date)
                out.write(data)
                records, length = records + 1, length + len(data)
        if out is not None:
            yield closed()

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(path.rstrip("/"))
        for batch in batches:
            for written, name in zip(batch["written"], batch["file"]):
                if fs.get_file_info(written).type != pyarrow.fs.FileType.NotFound:
                    fs.move(written, f"{root}/{name}")
            yield batch[["file", "records", "bytes"]]

    ordered = marked.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "key", "url", "html")
    # Keys travel as text, since pandas would turn a column of whole numbers and nulls into floats.
    ordered = ordered.withColumns({c: F.col(c).cast("string") for c in ("key", "holder")})
    written = stored(ordered.mapInPandas(write, "file string, written string, records long, bytes long"), "warc-files")
    manifest = written.repartition(max(1, shards // 64)).mapInPandas(commit, "file string, records long, bytes long")
    manifest.write.parquet(f"{path.rstrip('/')}/_manifest")
    return pages.sparkSession.read.parquet(f"{path.rstrip('/')}/_manifest")


def _members(stream) -> Iterator[bytes]:
    """Contents of a file's gzip members, one at a time."""
    data = stream.read(_CHUNK)
    while data:
        unzip, parts = zlib.decompressobj(31), []
        while not unzip.eof:
            if not data and not (data := stream.read(_CHUNK)):
                raise ValueError("an archive ends within a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data
        yield b"".join(parts)
        data = data or stream.read(_CHUNK)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    revisit = headers["WARC-Type"] == "revisit"
    if _sha1(block) != headers["WARC-Block-Digest"] or not revisit and _sha1(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"digest mismatch in record {headers['WARC-Record-ID']}")
    key, refers = (None if (v := headers.get(k)) is None else int(v) for k in ("X-Page-Key", "X-Refers-To-Page-Key"))
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    uri = headers.get("WARC-Target-URI")
    return key, uri, headers["WARC-Type"], length, digest, refers, None if revisit else payload


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the committed files under ``path``, with their digests checked.

    Gives the page's key, its url (control and non-ASCII characters percent-encoded),
    ``record_type``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload,
    the key that a revisit ``refers_to``, and the ``payload`` unless it is not asked for.
    """
    columns = ["page_key", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = "page_key long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(path.rstrip("/"))
        for name in (n for batch in batches for n in batch["file"]):
            rows, size = [], 0
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in _members(stream):
                    row = _parsed(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    size += len(record)
                    if size > 16 * _CHUNK:
                        yield _frame(rows, columns)
                        rows, size = [], 0
            yield _frame(rows, columns)

    files = spark.read.parquet(f"{path.rstrip('/')}/_manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, schema)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    values = dict(zip(columns, zip(*rows))) if rows else dict.fromkeys(columns, ())
    whole = {c: pd.array(values[c], dtype="Int64") for c in ("page_key", "refers_to")}
    return pd.DataFrame({c: whole.get(c, values[c]) for c in columns})

