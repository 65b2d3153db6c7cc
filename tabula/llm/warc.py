"""Derived records of a web archive: metadata and plain-text conversions of stored responses."""

from __future__ import annotations

import codecs
import hashlib
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabula.llm.html_blocks import page_blocks, page_title

CRLF = "\r\n"
#: Header fields of a derived record, in the order they are written, with the column of each.
HEADER_FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "warc_date",
    "WARC-Target-URI": "target_uri",
    "WARC-Refers-To": "refers_to",
    "WARC-Block-Digest": "block_digest",
    "Content-Type": "content_type",
    "Content-Length": "content_length",
}

#: Digest fields of a response's own record, with the column of each.
SOURCE_DIGESTS = {"WARC-Payload-Digest": "payload_digest", "WARC-Block-Digest": "block_digest"}
CHUNK = re.compile(rb"([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
#: Compressed bytes decoded at a time; an error loses no more than these.
PIECE = 1 << 14


def join_chunks(body: bytes) -> bytes:
    """The content of a chunked body; what is not in chunks stays as it is."""
    parts, at = [], 0
    while found := CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts) + body[at:]


def inflate(body: bytes) -> bytes:
    """Decoded gzip or deflate data, up to the first error; a body stored already decoded stays as it is."""
    for window in (47, -15):  # with a gzip or zlib header, without one
        parts, rest, ended = [], body, False
        try:
            while rest:
                stream, at = zlib.decompressobj(window), 0
                while at < len(rest) and not stream.eof:
                    parts.append(stream.decompress(rest[at : at + PIECE]))
                    at += PIECE
                ended = ended or stream.eof
                rest = stream.unused_data + rest[at:]
        except zlib.error:
            pass
        # Plain text can pass for the start of data without a header, but not for all of it.
        if ended or window > 0 and any(parts):
            return b"".join(parts)
    return body


def decode_body(payload: bytes, headers: list[str]) -> bytes | None:
    """The payload without its transfer and content encodings; None if one of them is unknown here."""
    codings: list[str] = []
    for name in ("content-encoding:", "transfer-encoding:"):
        for h in headers:
            if h.lower().startswith(name):
                codings += [c.strip().lower() for c in h.partition(":")[2].split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            payload = join_chunks(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = inflate(payload)
        elif coding not in ("", "identity"):
            return None
    return payload


def convert(block: bytes | None) -> tuple[str, str | None]:
    """Metadata lines and plain text of one HTTP response.

    The metadata keep the status line, every header line in order, and the
    digest and length of the payload as stored, and a page's title. The text is
    that of the decoded payload, with the title first; it is None unless this is
    HTML or plain text in a known encoding. The character set is the one in Content-Type, else UTF-8;
    bytes invalid in it become replacement characters. A block without an
    empty line is all header.
    """
    head, _, payload = (block or b"").partition(b"\r\n\r\n")
    status, *headers = head.decode("latin-1").split(CRLF)
    kind = next((h.partition(":")[2].strip().lower() for h in headers if h.lower().startswith("content-type:")), "")
    fields = [f"http-status-line: {status}", *(f"http-header: {h}" for h in headers)]
    fields += [f"payload-digest: sha1:{hashlib.sha1(payload).hexdigest()}", f"payload-length: {len(payload)}"]

    text = None
    readable = kind.startswith(("text/html", "application/xhtml", "text/plain"))
    if readable and (body := decode_body(payload, headers)) is not None:
        charset = kind.partition("charset=")[2].partition(";")[0].strip(" \"'") or "utf-8"
        try:
            codecs.lookup(charset)
        except LookupError:
            charset = "utf-8"
        text = body.decode(charset, "replace")
        if not kind.startswith("text/plain"):
            title = page_title(text)
            text = "\n".join([*filter(None, [title]), *(b.text for b in page_blocks(text))])
            if title:
                fields.append(f"title: {title}")
    return CRLF.join(fields) + CRLF, text


@F.pandas_udf(StructType().add("metadata", "string").add("text", "string"))
def converted(blocks: pd.Series) -> pd.DataFrame:
    """Column form of :func:`convert`."""
    return pd.DataFrame([convert(b) for b in blocks], columns=["metadata", "text"], dtype=object)


def derived_id(kind: str, source_id: Column) -> Column:
    """A record id that depends only on the kind and the source record, so a rerun names records alike."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), source_id).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records for archived responses.

    ``responses`` has record_id, target_uri, warc_date and block, the stored
    HTTP message; payload_digest and block_digest, the digests in its own record,
    go into the metadata if present. Other columns are ignored. Every response gives a metadata
    record, and one with an HTML or plain-text payload also a conversion record
    with its text. Both name the response in refers_to, and the metadata name
    the conversion in their last line. Null fields stay null and are left out
    of written headers; a null block counts as empty. A response without an
    id gives records without ids. Repeated rows give repeated records.
    """
    digests = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(c), F.lit(CRLF)))
        for name, c in SOURCE_DIGESTS.items()
        if c in responses.columns
    ]
    source = responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", "warc_date", F.concat_ws("", *digests).alias("digests"),
        converted("block").alias("made"),
    )
    text_id = derived_id("conversion", F.col("refers_to"))
    link = F.when(F.col("made.text").isNull(), F.lit("")).otherwise(
        F.concat(F.lit("conversion: "), F.coalesce(text_id, F.lit("")), F.lit(CRLF))
    )

    def record(kind: str, record_id: Column, content_type: str, block: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("record_type"), record_id.alias("record_id"), F.lit(content_type).alias("content_type"),
            block.alias("block"),
        )

    records = F.array(
        record("metadata", derived_id("metadata", F.col("refers_to")), "application/warc-fields", F.concat("made.metadata", "digests", link)),
        record("conversion", text_id, "text/plain; charset=utf-8", F.col("made.text")),
    )
    return (
        source.select("refers_to", "target_uri", "warc_date", F.inline(records))
        .where(F.col("block").isNotNull())
        .select(
            "record_type", "record_id", "refers_to", "target_uri", "warc_date", "content_type",
            F.octet_length("block").cast("long").alias("content_length"),
            F.concat(F.lit("sha1:"), F.sha1(F.col("block").cast("binary"))).alias("block_digest"),
            "block",
        )
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition of ``records``."""
    fields = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit(CRLF)))
        for name, c in HEADER_FIELDS.items()
    ]
    text = F.concat(F.lit(f"WARC/1.1{CRLF}"), F.concat_ws("", *fields), F.lit(CRLF), F.col("block"))
    # Two line ends close a record, so they serve as the text writer's line separator.
    records.select(text).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
