"""Metadata and plain-text records derived from the response records of web archives.

For each response two WARC records are built: a conversion record with the
page's text, and a metadata record with the headers and digest of its source.
Both refer to the response by its record id, and their own ids follow from it,
so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "payload_digest", "http_response")
RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, "
    "content_type string, block_digest string, source_digest string, block string, record string"
)

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<head\b.*?(?:</head\s*>|(?=<body))", re.S | re.I)
BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>",
    re.I,
)
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
LINE_ENDS = re.compile(r"[ \t\r\f\v]*\n\s*")
SPACES = re.compile(r"[ \t\r\f\v]+")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)


def page_text(page: str) -> str:
    """The visible text of a page: one line for each block element, entities resolved."""
    text = html.unescape(TAGS.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return LINE_ENDS.sub("\n", SPACES.sub(" ", text)).strip()


def split_response(message: bytes) -> tuple[str, dict[str, str], str]:
    """Status line, headers by lower-case name, and body of a stored HTTP response."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = message.partition(b"\n\n")
    status, *lines = head.decode("latin-1").splitlines() or [""]
    headers = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    charset = CHARSET.search(headers.get("content-type", ""))
    try:
        return status, headers, body.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:  # a charset that nobody knows
        return status, headers, body.decode("utf-8", errors="replace")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_record(response: dict, warc_type: str, content_type: str, block: str) -> dict:
    """One WARC record that refers to `response`, as columns and as text to be written."""
    source = response["record_id"]
    own = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join([source or "", response["target_uri"] or "", response["date"] or "", warc_type]))
    data = block.encode("utf-8")
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<urn:uuid:{own}>",
        "WARC-Refers-To": source,
        "WARC-Target-URI": response["target_uri"],
        "WARC-Date": response["date"],
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    head = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields.items() if value is not None)
    return {
        "record_id": fields["WARC-Record-ID"],
        "warc_type": warc_type,
        "refers_to": source,
        "target_uri": response["target_uri"],
        "date": response["date"],
        "content_type": content_type,
        "block_digest": fields["WARC-Block-Digest"],
        "source_digest": response["payload_digest"],
        "block": block,
        "record": f"WARC/1.1\r\n{head}\r\n{block}",
    }


def derive(response: dict) -> list[dict]:
    status, headers, body = split_response(response["http_response"] or b"")
    title = TITLE.search(body)
    fields = {
        "source-digest": response["payload_digest"],
        "source-status": status,
        "title": html.unescape(title[1]) if title else None,
    } | {f"source-header-{name}": value for name, value in headers.items()}
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields.items() if value)
    return [
        derived_record(response, "metadata", "application/warc-fields", lines),
        derived_record(response, "conversion", "text/plain; charset=utf-8", page_text(body)),
    ]


def build_derivatives(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response record.

    `responses` has record_id, target_uri, date, payload_digest (strings as in
    the WARC headers) and http_response (binary: status line, headers, decoded
    body). A null response gives records with empty blocks, null header fields
    are left out, repeated responses give repeated records, other columns are
    ignored and an empty table gives no rows. Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(field.split()[0], pa.string()) for field in RECORD.split(", ")])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # pages can be large, and each is held several times
                rows = batch.slice(at, 500).to_pylist()
                yield pa.RecordBatch.from_pylist([record for row in rows for record in derive(row)], schema=schema)

    return responses.select(*RESPONSE_COLUMNS).mapInArrow(run, RECORD)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files: each record's text, ended by two line breaks as the format asks."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
