"""Text of archived responses in the encodings that servers use. The pages are made up for the tests."""

from __future__ import annotations

import gzip
import zlib

import pytest

from callwise.llm.warc import derive, derived_records

PAGE = "<html><head><title>Tür</title></head><body><p>Größe 5 €</p></body></html>"


def chunked(data: bytes, size: int = 7) -> bytes:
    parts = [data[i : i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;name=value\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(data) + packer.flush()


def derived(payload: bytes, *http: str) -> dict[str, str]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http]).encode() + b"\r\n\r\n" + payload
    return {kind: data.decode() for _, kind, _, data in derive({"WARC-Record-ID": "<urn:uuid:1>"}, block)}


@pytest.mark.parametrize("payload, http", [
    (PAGE.encode(), []), (chunked(PAGE.encode()), ["Transfer-Encoding: chunked"]), (PAGE.encode(), ["Transfer-Encoding: chunked"]),
    (gzip.compress(PAGE.encode()), ["Content-Encoding: gzip"]), (gzip.compress(PAGE.encode()), ["Content-Encoding: x-gzip"]),
    (chunked(gzip.compress(PAGE.encode())), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
    (gzip.compress(PAGE[:30].encode()) + gzip.compress(PAGE[30:].encode()), ["Content-Encoding: gzip"]),
    (zlib.compress(PAGE.encode()), ["Content-Encoding: deflate"]), (raw_deflate(PAGE.encode()), ["Content-Encoding: deflate"]),
    (raw_deflate(gzip.compress(PAGE.encode())), ["Content-Encoding: gzip, deflate"]), (PAGE.encode(), ["Content-Encoding: br"]),
    (PAGE.encode("utf-16"), []), (PAGE.encode("utf-8-sig"), []),
])
def test_encodings(payload, http):
    assert derived(payload, "Content-Type: text/html", *http)["conversion"].splitlines()[-1] == "Größe 5 €"


@pytest.mark.parametrize("meta", ['<meta charset="cp1252">', '<META http-equiv="Content-Type" content="text/html; charset=windows-1252">'])
def test_charset_named_by_the_page(meta):
    assert "Größe 5 €" in derived((meta + PAGE).encode("cp1252"), "Content-Type: text/html")["conversion"]
    assert "Größe 5 €" in derived((meta + PAGE).encode(), "Content-Type: text/html; charset=utf-8")["conversion"]


def test_unknown_encoding_is_reported():
    found = derived(b"\x1b\x00\x01\x02\xff" * 9, "Content-Type: text/html", "Content-Encoding: br")
    assert set(found) == {"metadata"} and "undecoded: br" in found["metadata"]


def test_responses_without_id_get_ids_of_their_own(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n"
    records = spark.createDataFrame([({"WARC-Type": "response"}, bytearray(http + t)) for t in (b"a", b"b", b"", b"x" * 10**6)],
                                    "headers map<string,string>, block binary")
    rows = derived_records(records).collect()
    assert len(rows) == len({r.record_id for r in rows}) == 8
    assert derived_records(records.limit(0)).count() == 0
