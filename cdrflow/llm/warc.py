"""Web archives (WARC 1.1) compressed with Zstandard: writing pages and reading them back.

An archive starts with a skippable frame that holds the compression dictionary.
Each record follows as a frame of its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow.llm.batches import map_rows
from cdrflow.workspace import materialize, new_folder

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
# Pages are gathered until they reach this size, then written as one archive.
ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 32_768
MIN_SAMPLES = 32
LEVEL = 3
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
    "payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page ``refers_to`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:  # what may not stand in a header line is written as in a URL
        fields["WARC-Target-URI"] = re.sub(r"[%\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def encode_archive(records: list[bytes]) -> bytes:
    """The records as one archive; few or tiny ones go without a dictionary."""
    dictionary, head = None, b""
    if len(records) >= MIN_SAMPLES:
        try:
            step = max(1, len(records) // 500)
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16_384] for r in records[::step]])
            content = dictionary.as_bytes()
            head = struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
        except zstandard.ZstdError:  # the samples have too little in common
            dictionary = None
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    return head + b"".join(map(compressor.compress, records))


def decode_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time; anything but whole frames is an error."""
    data, dictionary = memoryview(archive), None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        if len(data) < 8 + size:
            raise ValueError("the archive ends inside its dictionary")
        content = bytes(data[8 : 8 + size])
        if content[:4] == struct.pack("<I", FRAME):  # a dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
        data = data[8 + size :]
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while len(data):
        frame = decompressor.decompressobj()
        parts, rest = [], data
        while rest and not frame.eof:
            parts.append(frame.decompress(rest[: 1 << 14]))
            rest = rest[1 << 14 :]
        if not frame.eof:
            raise ValueError("the archive ends inside a record")
        used = len(data) - len(rest) - len(frame.unused_data)
        yield b"".join(parts)
        data = data[used:]


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, mark, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not mark or not lines[0].startswith(first):
        raise ValueError(f"no {first.decode()} header line")
    pairs = (line.decode("utf-8", "surrogatepass").partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _check_digest(name: str, stated: str | None, content: bytes) -> None:
    """Compare content with a stated SHA-1; other kinds of digest are not checked."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() == "sha1" and value.upper() not in (payload_digest(content), hashlib.sha1(content).hexdigest().upper()):
        raise ValueError(f"record {name}: its content is not the stated one")


def decode_record(record: bytes) -> tuple:
    """A row of RECORDS, for a record of any type.

    The payload of an HTTP message is its body, that of any other record the
    whole block.  A revisit has none; its size and digest are those stated.
    Lengths and SHA-1 digests are checked.
    """
    head, rest = _headers(record, b"WARC/1.")
    name, kind = head["warc-record-id"], head["warc-type"]
    size = int(head["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {name}: its length is not the stated {size}")
    payload, http = rest[:size], {}
    _check_digest(name, head.get("warc-block-digest"), payload)
    if head.get("content-type", "").startswith("application/http"):
        http, payload = _headers(payload, b"" if kind == "request" else b"HTTP/")
    length, digest = len(payload), head.get("warc-payload-digest")
    if kind == "revisit":
        length = int(http.get("content-length", length))
    else:
        # A body sent in chunks or cut short by the crawler has no stated length to keep to.
        whole = "warc-truncated" not in head and "transfer-encoding" not in http
        if whole and kind == "response" and int(http.get("content-length", length)) != length:
            raise ValueError(f"record {name}: the payload's length is not the stated {http['content-length']}")
        _check_digest(name, digest, payload)
    digest = digest.partition(":")[2] if digest else payload_digest(payload)
    url = re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), head["warc-target-uri"]) if "warc-target-uri" in head else None
    return name, url, kind, head.get("warc-refers-to"), length, digest, payload if kind != "revisit" else None


def _payload() -> Column:
    return F.coalesce("html", F.lit(""))


def first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a smaller ``page_id`` has too.

    Payloads under ``min_bytes`` are always written in full.
    """
    digests = pages.where(F.octet_length(_payload()) >= min_bytes).select("page_id", F.sha2(_payload(), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("page_id > refers_to")
    return copies.groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page (``page_id, url, html``) into archives in a shared folder.

    Returns ``name, records``; the archives are written when that is run.  A
    payload that several pages have is written once, with the smallest
    ``page_id``; the others become revisits of it.  Null html counts as empty.
    Pages without ``page_id`` have no record; equal rows have one each.

    An archive's name is that of its task attempt, and only the names that the
    returned rows list are part of the result: what a lost or repeated task
    has left in the folder is never read.
    """
    known = pages.where("page_id IS NOT NULL").select("page_id", "url", "html")
    marked = known.join(first_copies(known, min_bytes), "page_id", "left")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        held, size, number = [], 0, 0

        def written() -> tuple:
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:05d}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(encode_archive(held))
            return name, len(held)

        store.create_dir(root, recursive=True)
        for page_id, url, html, refers_to in rows:
            held.append(encode_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to))
            size += len(held[-1])
            if size >= archive_bytes:
                yield written()
                held, size, number = [], 0, number + 1
        if held:
            yield written()

    return map_rows(marked.select("page_id", "url", "html", "refers_to"), run, "name string, records long")


def read_archives(spark: SparkSession, path: str, payloads: bool = True, only: DataFrame | None = None) -> DataFrame:
    """The records (RECORDS) of the archives in a folder; a damaged archive fails the read.

    ``only`` lists the file names (``name``) to read, as ``write_archives``
    returns them.  Without ``payloads`` that column is null.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (content,) in rows:
            for record in decode_archive(content):
                row = decode_record(record)
                yield row if payloads else (*row[:-1], None)

    files = spark.read.format("binaryFile").load(path)
    if only is not None:
        files = files.withColumn("name", F.substring_index("path", "/", -1)).join(only, "name", "left_semi")
    return map_rows(files.select("content"), run, RECORDS)


def archive_pages(pages: DataFrame, min_bytes: int = 0, payloads: bool = True) -> DataFrame:
    """Write the pages to archives under the checkpoint folder and read their records back.

    As ``read_archives``, but with the ``page_id`` of each record, and ``refers_to`` as one.  Pages can have any length.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    folder = folder if re.match(r"[a-z][a-z0-9+.-]*:", folder) else f"file://{folder}"
    written = materialize(write_archives(pages, folder, min_bytes), "warc-list")
    records = spark.createDataFrame([], RECORDS)
    if not written.isEmpty():
        records = read_archives(spark, folder, payloads, written)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return records.select(page("record_id").alias("page_id"), "*").withColumn("refers_to", page("refers_to"))
