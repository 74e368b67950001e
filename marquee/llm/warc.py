"""Derivatives of web archive response records: metadata and plain text.

Each WARC response record yields two records that refer to it: a ``metadata``
record with the source's WARC and HTTP headers, title and links as JSON, and a
``conversion`` record with the page's plain text.  Both carry the response's
id in ``WARC-Refers-To`` and its target and date; they name each other in
``WARC-Concurrent-To``.  Ids are derived from the response's id, or from its
bytes when it has none, so a rerun gives the same records.

Records are handled one by one inside Arrow batches, without a shuffle.
Records of other types yield nothing.  A response that cannot be taken apart
yields a metadata record whose JSON says why under ``error``; null counts as
such.  A body that is cut short or damaged gives the text that can be read, and
``incomplete`` in the JSON.  A response with an empty body gives an empty text.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = ("script", "style", "noscript", "template")
_CLOSERS = {name: re.compile(rf"</{name}\s*>", re.I) for name in _HIDDEN} | {"!--": re.compile("-->")}
#: Tags that start a new line of text.
_BREAKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav",
           "header", "footer", "title", "pre", "blockquote"}
_TAG_NAME = re.compile(r"<(!--|/?[a-zA-Z][a-zA-Z0-9]*|[/!?])")
_SPACE = re.compile(r"[ \t\r\f\v\xa0]+")
_HREF = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
#: Compressed bytes unpacked at a time.
_PIECE = 1 << 16

SCHEMA = ("refers_to string, record_id string, warc_type string, target_uri string, warc_date string, "
          "source_payload_digest string, block_digest string, record binary")


def digest(data: bytes) -> str:
    """Labelled SHA-1 as web archives write it."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _tidy(text: str) -> str:
    """Text with character references resolved, single spaces and no empty lines."""
    lines = (line.strip() for line in _SPACE.sub(" ", html.unescape(text)).split("\n"))
    return "\n".join(line for line in lines if line)


def read_page(markup: str) -> tuple[str, str | None, list[str]]:
    """Text (a line per block, without scripts, styles, comments and tags), title and links of a page.

    Reads the page once, whatever is left open in it: a closing mark that is
    missing once is not looked for again.
    """
    text: list[str] = []
    links: list[str] = []
    title_from = title = None
    missing: set[str] = set()
    at = 0
    while (tag := _TAG_NAME.search(markup, at)) is not None:
        text.append(markup[at:tag.start()])
        name = tag[1].lower()
        if name in _CLOSERS and name not in missing:
            if (closer := _CLOSERS[name].search(markup, tag.end())) is not None:
                at = closer.end()
                continue
            missing.add(name)
        end = -1 if ">" in missing else markup.find(">", tag.end())
        if end < 0:
            missing.add(">")
            text.append(markup[tag.start():tag.end()])
            at = tag.end()
            continue
        if name == "a":
            links += [html.unescape(url) for url in _HREF.findall(markup, tag.end(), end)[:1]]
        elif name == "/title" and title is None and title_from is not None:
            title = _tidy("".join(text[title_from:]))
        if name.lstrip("/") in _BREAKS:
            text.append("\n")
        if name == "title" and title_from is None:
            title_from = len(text)
        at = end + 1
    text.append(markup[at:])
    return _tidy("".join(text)), title, links


def plain_text(markup: str) -> str:
    """Text of a page (see ``read_page``)."""
    return read_page(markup)[0]


def unpack(data: bytes) -> tuple[bytes, bool]:
    """Decompressed gzip or deflate data, and whether it was whole; damaged data gives its readable part."""
    out: list[bytes] = []
    at, form = 0, zlib.MAX_WBITS | 32
    while at < len(data):
        member = zlib.decompressobj(form)
        try:
            while at < len(data) and not member.eof:
                out.append(member.decompress(data[at:at + _PIECE]))
                at = min(at + _PIECE, len(data)) - len(member.unused_data)
        except zlib.error:
            if out or form < 0:
                return b"".join(out), False
            form = -zlib.MAX_WBITS  # deflate without a header
            continue
        if not member.eof:
            return b"".join(out), False
    return b"".join(out), True


def join_chunks(data: bytes) -> tuple[bytes, bool]:
    """The body of a chunked response, and whether it was whole."""
    out: list[bytes] = []
    at = 0
    while (line_end := data.find(b"\r\n", at)) >= 0:
        size = data[at:line_end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            break
        if int(size, 16) == 0:
            return b"".join(out), True
        at = line_end + 2 + int(size, 16)
        out.append(data[line_end + 2:at])
        at += 2
    return b"".join(out), False


def parse_headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and header fields; folded lines continue the field before."""
    first, _, rest = block.decode("utf-8", "replace").partition("\r\n")
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", rest).split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first, fields


def build_record(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC/1.1 record with its length."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = parse_headers(head)
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = int(fields["Content-Length"]) if fields.get("Content-Length", "").isdigit() else len(rest)
    if length > len(rest):
        raise ValueError("the block is cut short")
    return fields, rest[:length]


def _body(headers: dict[str, str], payload: bytes) -> tuple[str, bool]:
    """The decoded body of a response, and whether all of it could be read."""
    fields = {k.lower(): v for k, v in headers.items()}
    whole = unpacked = True
    if fields.get("transfer-encoding", "").lower() == "chunked":
        payload, whole = join_chunks(payload)
    if re.search("gzip|deflate", fields.get("content-encoding", ""), re.I):
        payload, unpacked = unpack(payload)
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", fields.get("content-type", ""), re.I)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace"), whole and unpacked
    except LookupError:
        return payload.decode("utf-8", "replace"), whole and unpacked


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record."""
    fields: dict[str, str] = {}
    found: dict = {}
    text = None
    try:
        fields, block = split_record(record or b"")
        if fields.get("WARC-Type", "").lower() != "response":
            return []
        head, gap, payload = block.partition(b"\r\n\r\n")
        if not gap:
            raise ValueError("the block has no HTTP headers")
        status, headers = parse_headers(head)
        found = {"status": status, "headers": headers}
        markup, whole = _body(headers, payload)
        text, title, links = read_page(markup)
        found |= {"title": title, "links": links, **({} if whole else {"incomplete": True})}
    except ValueError as problem:
        found["error"] = str(problem)
    source = fields.get("WARC-Record-ID")
    name = source or hashlib.sha256(record or b"").hexdigest()
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{kind}')}>" for kind in ("metadata", "conversion")}
    envelope = json.dumps({"warc": fields, "http": found}, ensure_ascii=False)
    rows = []
    for kind, mime, content in (("metadata", "application/json", envelope), ("conversion", "text/plain", text)):
        if content is None:
            continue
        data = content.encode("utf-8", "replace")
        other = ids["conversion" if kind == "metadata" else "metadata"] if text is not None else None
        row = {"refers_to": source, "record_id": ids[kind], "warc_type": kind, "target_uri": fields.get("WARC-Target-URI"),
               "warc_date": fields.get("WARC-Date"), "source_payload_digest": fields.get("WARC-Payload-Digest"),
               "block_digest": digest(data)}
        row["record"] = build_record({
            "WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source, "WARC-Concurrent-To": other,
            "WARC-Target-URI": row["target_uri"], "WARC-Date": row["warc_date"], "WARC-Block-Digest": row["block_digest"],
            "Content-Type": mime}, data)
        rows.append(row)
    return rows


def build_derivatives(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of all response records in a binary column.

    Returns the columns of ``SCHEMA``; ``record`` is the whole WARC record,
    ready to be written out one after another.
    """
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (field.split() for field in SCHEMA.split(", "))])

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for record in batch.column(0):
                made = derive(record.as_py())
                rows += made
                size += sum(len(row["record"]) for row in made)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select(record_col).mapInArrow(convert, SCHEMA)
