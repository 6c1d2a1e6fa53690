"""Derived web-archive records: metadata and plain text of archived responses.

For every archived HTTP response two new records are made.  A metadata record
keeps the source's HTTP headers and what the page says about itself; a
conversion record holds the page as plain text.  Both point back to the response
they come from by id, address and date, and carry its digests, so derived files
can be used and checked without the original archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Patterns are applied from tag to tag, so that a page of unclosed tags is read once.
_HIDING = re.compile(r"(?i)<(!--|(?:script|style|noscript|template|head|svg)\b)")
_END = {"!--": re.compile("-->")} | {name: re.compile(rf"(?i)</{name}\s*>") for name in (
    "script", "style", "noscript", "template", "head", "svg")}
_TAG = re.compile(r"</?([a-zA-Z!?][^\s/>]*)[^>]*>")
# Tags that start a new line.
_BREAKS = set("p div br hr li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer main aside "
              "blockquote pre title figure form dt dd dl td th".split())
_GAPS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_LANG = re.compile(r"(?i)\blang\s*=\s*[\"']?([\w-]+)")
_HREF = re.compile(r"(?i)\bhref\s*=\s*")
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w-]+)")

RECORD = ("record_id string, warc_type string, refers_to string, target_uri string, "
          "source_date string, content_type string, block_digest string, payload_digest string, "
          "block binary, record binary")


def digest(data: bytes) -> str:
    """A labelled digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible(page: str) -> str:
    """The page without comments, scripts and other elements that are not shown."""
    kept, at, place, unclosed = [], 0, 0, set()
    while found := _HIDING.search(page, place):
        name, place = found[1].lower(), found.end()
        end = None if name in unclosed else _END[name].search(page, place)
        if end:
            kept.append(page[at:found.start()])
            at = place = end.end()
        else:
            unclosed.add(name)
    return " ".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block."""
    page = visible(page).replace("\n", " ")
    tags = page.rfind(">") + 1
    text = _TAG.sub(lambda tag: "\n" if tag[1].lower() in _BREAKS else "", page[:tags]) + page[tags:]
    return _LINES.sub("\n", _GAPS.sub(" ", html.unescape(text))).strip()


def page_facts(page: str) -> list[tuple[str, str]]:
    """Title, language and links that a page names."""
    title, language, links = None, None, []
    for tag in _TAG.finditer(page, 0, page.rfind(">") + 1):
        name = tag[1].lower()
        if name == "a" and (href := _HREF.search(page, tag.start(), tag.end())):
            if value := _VALUE.match(page, href.end()):
                links.append(("outlink", html.unescape("".join(value.groups("")))))
        elif name == "title" and title is None and tag[0][1] != "/":
            end = page.find("</", tag.end())
            title = page[tag.end():end] if end >= 0 else ""
        elif name == "html" and language is None and (found := _LANG.search(tag[0])):
            language = found[1]
    named = [("title", html.unescape(title))] if title is not None else []
    return named + ([("language", language)] if language else []) + links


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an archived HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        head, gap, body = block.partition(b"\n\n")
    if not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").splitlines()
    headers = [(name.strip(), value.strip()) for name, colon, value in
               (line.partition(":") for line in lines) if colon]
    return status, headers, body


def unchunked(body: bytes) -> bytes:
    """A chunked body joined; one that was archived joined already stays as it is."""
    parts, at = [], 0
    while found := _CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size
    return b"".join(parts) if parts and at >= len(body.rstrip()) else body


def inflated(body: bytes, bare: bool) -> bytes:
    """A gzip or deflate body unpacked, a cut one as far as it goes; any other stays as it is.

    With ``bare`` the compressed data may come without a header.
    """
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)[:1 + bare]:
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(window)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text in the encoding it names, UTF-8 by default."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def one_line(value: str) -> str:
    return " ".join(value.split())


def serialised(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A whole record: version line, named fields, block and closing lines."""
    head = "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    block = source["block"] or b""
    status, headers, body = split_response(block)
    by_name = {name.lower(): value for name, value in reversed(headers)}
    content_type = by_name.get("content-type", "")
    if "chunked" in by_name.get("transfer-encoding", "").lower():
        body = unchunked(body)
    payload = source["payload_digest"] or digest(body)
    for coding in reversed(by_name.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = inflated(body, coding.strip() == "deflate")
    page = decoded(body, content_type)
    is_page = "html" in content_type.lower() or not content_type and "<" in page
    about = [("source-status", status), *((f"source-header-{name}", value) for name, value in headers),
             ("source-block-digest", source["block_digest"] or digest(block)),
             ("source-payload-digest", payload)]
    if is_page:
        about += page_facts(page)
    metadata = "".join(f"{name}: {one_line(value)}\r\n" for name, value in about if value).encode()
    text = (plain_text(page) if is_page else page if content_type.startswith("text/") else "").encode()
    out = []
    for kind, mime, made in (("metadata", "application/warc-fields", metadata),
                             ("conversion", "text/plain; charset=utf-8", text)):
        # derived from the source's id: a repeated run gives the same records
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>"
        fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", source["date"]),
                  ("WARC-Target-URI", source["target_uri"]), ("WARC-Refers-To", source["record_id"]),
                  ("WARC-Refers-To-Target-URI", source["target_uri"]),
                  ("WARC-Refers-To-Date", source["date"]), ("WARC-Block-Digest", digest(made)),
                  ("Content-Type", mime), ("Content-Length", str(len(made)))]
        out.append({"record_id": name, "warc_type": kind, "refers_to": source["record_id"],
                    "target_uri": source["target_uri"], "source_date": source["date"],
                    "content_type": mime, "block_digest": digest(made), "payload_digest": payload,
                    "block": made, "record": serialised(fields, made)})
    return out


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for every response: its metadata and its plain text.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text), ``block``
    (the HTTP response as archived), ``block_digest`` and ``payload_digest``; null
    digests are computed.  ``record`` is the complete serialised record: written
    one after another they form a valid archive file.

    A null or empty block gives a metadata record with digests only and an
    empty conversion; a null id or address leaves its fields out; repeated
    responses give repeated records with equal ids.  No row is shuffled.
    """
    names = ["record_id", "target_uri", "date", "block", "block_digest", "payload_digest"]
    schema = pa.schema([(column.split()[0], pa.binary() if column.endswith("binary") else pa.string())
                        for column in RECORD.split(", ")])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = [record for source in batch.slice(at, 500).to_pylist() for record in derive(source)]
                yield pa.RecordBatch.from_pylist(made, schema=schema)

    return responses.select(*[F.col(name).cast("binary" if name == "block" else "string").alias(name)
                              for name in names]).mapInArrow(run, RECORD)
