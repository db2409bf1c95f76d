"""Derivatives of crawled pages: metadata and plain-text records linked to their responses.

The input is WARC response records.  For each, a ``metadata`` record holds what the response said
about itself, and a ``conversion`` record holds the page as plain text.  Both name the response they
refer to, and carry its date, address and payload digest, so that text can be traced to its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
DERIVED = ("refers_to string, type string, record_id string, target_uri string, date string, "
           "source_digest string, block_digest string, source_headers array<struct<name:string,value:string>>, "
           "problem string, record binary")

# What opens a part of a page that is not shown, and what closes it.
_UNSEEN = re.compile(r"(?i)<(!--|!|(?:script|style|noscript|template|svg|head|title)\b)")
_CLOSING = {"!--": re.compile("-->"), "!": re.compile(">")} | {
    name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template", "svg", "head", "title")}
_BREAKS = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|main|aside|"
                     r"blockquote|pre|hr|dl|dt|dd|form|figure)\b[^>]*>")
_TAGS = re.compile(r"</?[a-zA-Z][^>]*>")
_TITLE = re.compile(r"(?i)<title[^>]*>")
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")


def digest(data: bytes) -> str:
    """A digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields and what follows them.  Field order and repeated fields are kept."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return first, fields, rest


def write_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class UnreadableBody(ValueError):
    """A body that its own headers do not describe."""


def _unchunked(body: bytes) -> bytes:
    """A body that was sent in chunks, put together."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            raise UnreadableBody("chunks are cut off")
        length, at = int(size, 16), line + 2
        if not length:
            return b"".join(parts)
        if at + length > len(body):
            raise UnreadableBody("chunks are cut off")
        parts.append(body[at : at + length])
        at += length + 2


def _unpacked(body: bytes, coding: str) -> bytes:
    """A body with its content coding undone."""
    if coding in ("", "identity"):
        return body
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadableBody(f"content coding {coding} is not known")
    failed = None
    # Some servers send deflated data without its header.
    for window in (47,) if coding != "deflate" else (47, -15):
        try:
            reader = zlib.decompressobj(window)
            data = reader.decompress(body) + reader.flush()
            if reader.eof:
                return data
            failed = "compressed data is cut off"
        except zlib.error as err:
            failed = str(err)
    raise UnreadableBody(failed)


def _seen(page: str) -> str:
    """The page without comments, scripts and other parts that are not shown; unclosed ones stay."""
    kept, done, at, unclosed = [], 0, 0, set()
    while opening := _UNSEEN.search(page, at):
        at = opening.end()
        name = opening[1].lower()
        for kind in ("!--", "!") if name == "!--" else (name,):
            closing = None if kind in unclosed else _CLOSING[kind].search(page, at)
            if closing:
                kept += [page[done : opening.start()], " "]
                done = at = closing.end()
                break
            unclosed.add(kind)
    return "".join([*kept, page[done:]])


def page_text(page: str) -> str:
    """The text a reader sees: no markup, scripts or comments, one line per block, entities resolved."""
    seen = _seen(page)
    # No tag ends after the last bracket, so none is looked for there.
    end = seen.rfind(">") + 1
    seen = _TAGS.sub("", _BREAKS.sub("\n", seen[:end])) + seen[end:]
    lines = (" ".join(line.split()) for line in html.unescape(seen).split("\n"))
    return "\n".join(line for line in lines if line)


def _title(page: str) -> str | None:
    opening = _TITLE.search(page) if ">" in page else None
    closing = opening and re.compile("(?i)</title").search(page, opening.end())
    return " ".join(html.unescape(page[opening.end() : closing.start()]).split()) if closing else None


def _field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name), None)


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    version, fields, block = split_headers(record or b"")
    source = _field(fields, "warc-record-id")
    if not version.startswith("WARC/") or source is None:
        return [{"refers_to": source, "problem": "not a WARC record with an identifier"}]
    if (_field(fields, "warc-type") or "").lower() != "response":
        return []
    length = _field(fields, "content-length") or ""
    if not length.isdigit() or int(length) > len(block):
        return [{"refers_to": source, "problem": "cut off"}]
    status, answer, payload = split_headers(block[: int(length)])
    sent, coding = (_field(answer, "transfer-encoding") or "").lower(), (_field(answer, "content-encoding") or "").lower()
    expected, actual = _field(fields, "warc-payload-digest"), digest(payload)
    try:
        body = _unchunked(payload) if "chunked" in sent else payload
        # Some crawlers take the digest after the chunks are put together.
        if expected and expected.startswith("sha1:") and expected not in (actual, digest(body)):
            return [{"refers_to": source, "problem": "payload does not match its digest"}]
        payload = _unpacked(body, coding)
    except UnreadableBody as problem:
        return [{"refers_to": source, "problem": f"body cannot be read: {problem}"}]
    kind = _field(answer, "content-type") or ""
    media = kind.split(";")[0].strip().lower()
    charset = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("ascii", "replace"))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    is_page = media in ("", "text/html", "application/xhtml+xml")
    title = _title(page) if is_page else None
    about = [("status", status), *[(f"http-{name.lower()}", value) for name, value in answer]]
    if title:
        about.append(("title", title))
    shared = [(name, value) for name in ("WARC-Target-URI", "WARC-Date") if (value := _field(fields, name.lower()))]
    found, made = [], [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about).encode())]
    if is_page or media.startswith("text/"):
        made.append(("conversion", "text/plain; charset=utf-8", (page_text(page) if is_page else page).encode("utf-8", "replace")))
    for record_type, content_type, data in made:
        # The same response always gets the same derivatives, also when a task runs twice.
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record_type}')}>"
        own = [("WARC-Type", record_type), ("WARC-Record-ID", name), ("WARC-Refers-To", source), *shared,
               ("WARC-Source-Payload-Digest", actual), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type)]
        found.append({
            "refers_to": source, "type": record_type, "record_id": name, "target_uri": _field(fields, "warc-target-uri"),
            "date": _field(fields, "warc-date"), "source_digest": actual, "block_digest": digest(data),
            "source_headers": [{"name": n, "value": v} for n, v in fields], "record": write_record(own, data)})
    return found


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = pa.string()
    schema = pa.schema([(c, text) for c in ("refers_to", "type", "record_id", "target_uri", "date", "source_digest", "block_digest")]
                       + [("source_headers", pa.list_(pa.struct([("name", text), ("value", text)]))), ("problem", text),
                          ("record", pa.binary())])
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = [d for r in batch.column("record")[at : at + 500] for d in derive(r.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of crawled responses.

    Takes ``record`` (binary, one whole WARC record per row) and ignores other columns.  Bodies are taken out of their
    chunks and unpacked.  Returns two rows for each page or text, and the metadata alone for images and other media: ``refers_to``, ``type``, ``record_id``, ``target_uri``, ``date``, ``source_digest`` (of the
    response's payload), ``block_digest``, ``source_headers`` (the response's own, in order) and ``record``, the
    finished record to be written to a WARC file.  Records of other types give nothing.  What is null,
    cut off, cannot be unpacked or does not match its digest gives one row with a ``problem`` and no record.  A page without
    text gives an empty conversion record; repeated responses give repeated derivatives.
    """
    return responses.select(F.col("record").cast("binary").alias("record")).mapInArrow(_derived, DERIVED)
