"""Metadata and plain-text records derived from WARC response records.

For every response the builder writes a metadata record, and for textual ones a conversion
record with the readable text. Both name the response in WARC-Refers-To and each other in
WARC-Concurrent-To, and keep its address, date, digests, other WARC headers and HTTP headers, so
that a text can be traced to the bytes it came from. What would clash with a record's own headers
is named source-... or http-...: fields of the metadata record, headers of the conversion record.
New record ids follow from the response's id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callwise.llm.tokens import row_slices

RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("warc_type", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("target_uri", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())), T.StructField("block", T.BinaryType()),
])
#: Headers of a response that its derived records keep under their own names.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Identified-Payload-Type")
#: Headers of a response that its derived records state in another way, as WARC-Refers-To and by being derived.
RESTATED = ("WARC-Type", "WARC-Record-ID")

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head|title|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|main|aside|blockquote|pre|hr|dd|dt|dl|form|figure)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
SPACES = re.compile(r"[^\S\n]+")
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?")
CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a]")
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
PAGE_CHARSET = re.compile(rb"<meta\b[^>]*?charset=[\"']?\s*([\w.:-]+)", re.I)
LINES = re.compile(r" ?\n[ \n]*")


def sha1_digest(data: bytes) -> str:
    """A digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unchunked(data: bytes) -> bytes:
    """A body sent in chunks, put together. Archives that did so already keep the header, so other bodies stay."""
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0 and (size := CHUNK_SIZE.fullmatch(data, at, end)):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[end + 2 : end + 2 + length])
        at = end + length + 4
    return b"".join(parts) or data


def _inflated(data: bytes) -> bytes | None:
    """Data compressed by gzip or deflate, in one part or several; None if it is something else."""
    for window in (47, -15):  # with a header, and without one
        parts, rest = [], data
        try:
            while rest:
                part = zlib.decompressobj(window)
                parts.append(part.decompress(rest))
                rest = part.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return None if data else data


def _is_text(data: bytes) -> bool:
    return not CONTROL.search(data)


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes, str]:
    """Status line, headers in order, and payload of an HTTP response, with its encodings undone.

    The last value names the encoding that could not be undone; it is empty if all were, or if the payload
    is plain text, since some servers name an encoding that they did not apply.
    """
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(n.strip(), v.strip()) for n, colon, v in (line.partition(":") for line in lines) if colon]
    codings = lambda name: [c.strip().lower() for n, v in headers if n.lower() == name for c in v.split(",") if c.strip()]
    for coding in reversed(codings("content-encoding") + codings("transfer-encoding")):
        if coding == "chunked":
            payload = _unchunked(payload)
        elif coding != "identity":
            plain = _inflated(payload) if coding in ("gzip", "x-gzip", "deflate") else None
            if plain is None and not _is_text(payload):
                return status, headers, payload, coding
            payload = payload if plain is None else plain
    return status, headers, payload, ""


def readable_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    text = TAG.sub("", BREAK.sub("\n", SPACES.sub(" ", HIDDEN.sub(" ", page).replace("\n", " "))))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def _decoded(payload: bytes, content_type: str) -> str:
    """The payload as text, by its byte order mark, the charset in its header or the one that the page names."""
    for mark, charset in ((codecs.BOM_UTF8, "utf-8-sig"), (codecs.BOM_UTF16_LE, "utf-16"), (codecs.BOM_UTF16_BE, "utf-16")):
        if payload.startswith(mark):
            return payload.decode(charset, "replace")
    named = CHARSET.search(content_type)
    own = PAGE_CHARSET.search(payload)
    for charset in (named and named[1], own and own[1].decode("ascii")):
        try:
            if charset:
                return payload.decode(charset, "replace")
        except (LookupError, UnicodeError):
            pass  # not a charset that exists
    return payload.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes) -> Iterator[tuple[str, str, dict[str, str], bytes]]:
    """Yields (record id, type, headers, block) of the records derived from one response."""
    source = headers.get("WARC-Record-ID") or ""
    named = source or f"{headers.get('WARC-Target-URI')} {headers.get('WARC-Date')} {sha1_digest(block)}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{named} {kind}')}>" for kind in ("metadata", "conversion")}
    status, http, payload, unknown = split_http(block)
    content_type = next((v for n, v in http if n.lower() == "content-type"), "")
    is_page, is_text = (not unknown and found for found in ("html" in content_type.lower(), content_type.lower().startswith("text/")))
    page = _decoded(payload, content_type) if is_page or is_text else ""

    origin = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in http),
              *((f"source-{n.lower()}", v) for n, v in headers.items() if v is not None and n not in KEPT + RESTATED)]
    origin = [(n, " ".join(v.split())) for n, v in origin]

    def record(kind: str, media: str, data: bytes, other: str | None) -> tuple[str, str, dict[str, str], bytes]:
        own = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source,
               **{n: headers[n] for n in KEPT if headers.get(n) is not None},
               "WARC-Block-Digest": sha1_digest(data), "Content-Type": media, "Content-Length": str(len(data))}
        return ids[kind], kind, own | ({"WARC-Concurrent-To": ids[other]} if other else {}), data

    fields = origin + [("undecoded", unknown)] * bool(unknown)
    if is_page:
        title = TITLE.search(page)
        fields += [("title", html.unescape(title[1])) if title else ("title", ""),
                   *(("outlink", html.unescape("".join(m))) for m in LINK.findall(page))]
    lines = "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in fields)
    textual = is_page or is_text
    yield record("metadata", "application/warc-fields", lines.encode(), "conversion" if textual else None)
    if textual:
        text = readable_text(page) if is_page else page
        name, kind, own, data = record("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), "metadata")
        for n, v in origin:  # a header that the response repeats is one here, its values in order
            own[n] = f"{own[n]}, {v}" if n in own else v
        yield name, kind, own, data


def serialized(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC 1.1 file."""
    lines = "".join(f"{n}: {v}\r\n" for n, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response in ``records``.

    ``records`` has headers, a map with each record's WARC headers, and block, its bytes.
    Returns record_id, warc_type, refers_to, target_uri, headers and block. Records of other
    types give nothing. A response without block or HTTP headers gives a metadata record with
    what is known, and so does one in an encoding that is not known here, named there as undecoded. Repeated responses give repeated records; other columns are left out.
    """
    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 500):
            rows = []
            for headers, block in zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist()):
                known = dict(headers or ())
                if known.get("WARC-Type") == "response":
                    rows += [(i, kind, own["WARC-Refers-To"], known.get("WARC-Target-URI"), list(own.items()), data)
                             for i, kind, own, data in derive(known, block or b"")]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=RECORDS.names)

    types = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string()), pa.binary()]
    return records.select("headers", "block").mapInArrow(derived, RECORDS)
