"""Read, parse and serialize WARC records (ISO 28500)."""

import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.columns import or_false
from regulars.llm.expressions import let
from regulars.llm.rows import with_struct_fields

_LINE_END = "\r\n"
_HEADER_END = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20

# In this encoding, character offsets equal byte offsets.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files incrementally into a binary ``record`` column.

    Spark splits the files at every apparent record boundary. False splits inside a payload are
    detected using Content-Length and reassembled. Uncompressed files are read by multiple tasks,
    so a record with such a payload is returned incomplete if it spans an input split boundary.
    """
    fragments_df = spark.read.text(path, lineSep=_HEADER_END + _VERSION_PREFIX)
    return fragments_df.select(
        "_metadata.file_path", F.col("value").cast("binary")
    ).mapInArrow(_batch_records, "record binary")


def _batch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for record in _reassemble_records(batches):
        records.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"record": pa.array(records, pa.binary())})
            records, batch_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    header_end = _HEADER_END.encode()
    prefix = _VERSION_PREFIX.encode()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, file_rows in groupby(rows, key=itemgetter(0)):
        fragments = (
            fragment if fragment.startswith(prefix) else prefix + fragment
            for _, fragment in file_rows
        )
        pending: deque[bytes] = deque()
        while first := (pending.popleft() if pending else next(fragments, None)):
            parts = [first]
            missing_bytes = _count_missing_bytes(first)
            while missing_bytes > 0 and (
                fragment := pending.popleft() if pending else next(fragments, None)
            ):
                parts.append(fragment)
                missing_bytes -= len(header_end) + len(fragment)
            if missing_bytes in (0, -len(header_end)):
                yield header_end.join(parts)
            else:
                # The record is truncated, so requeue the following fragments as separate records.
                yield first
                pending.extendleft(reversed(parts[1:]))


def _count_missing_bytes(record: bytes) -> int:
    warc_header, _, block = record.partition(_HEADER_END.encode())
    length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
    return int(length_match[1]) - len(block) if length_match else 0


def header(name: Column | str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.alias("value"))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first parsed header matching the lowercase ``name``, or null."""
    return F.get(
        headers["value"], F.array_position(headers["name"], name).cast("int") - 1
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Replace the binary ``record`` column with its parsed WARC and HTTP response fields.

    Adds ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``,
    ``payload_digest``, ``status``, ``headers`` (in order, with lowercase names), ``payload`` (raw
    bytes as sent), and ``complete``, which is false if the block is short or marked as truncated.
    Unparseable fields are null, so a null or malformed record still produces a row.
    """
    raw = F.col("record")

    def parse_record(sections: Column) -> Column:
        block_start = F.length(sections[0]) + len(_HEADER_END)
        warc_header_text = _decode_utf8(sections[0])
        http_header_text = _decode_utf8(F.get(sections, 1))
        http_header_size = F.length(F.get(sections, 1)) + len(_HEADER_END)
        status = F.regexp_extract(
            F.get(sections, 1), r"^HTTP/[\d.]+ +(\d{3})", 1
        ).try_cast("int")

        def extract_fields(warc_headers: Column) -> Column:
            content_length = (
                header_value(warc_headers, "content-length")
                .try_cast("int")
                .cast("long")
            )
            payload_size = F.greatest(content_length - http_header_size, F.lit(0)).cast(
                "int"
            )
            has_full_block = F.length(raw) >= block_start + content_length
            fields = {
                "record_id": header_value(warc_headers, "warc-record-id"),
                "record_type": F.lower(header_value(warc_headers, "warc-type")),
                "url": F.btrim(
                    header_value(warc_headers, "warc-target-uri"), F.lit("<>")
                ),
                "captured_at": header_value(warc_headers, "warc-date").try_cast(
                    "timestamp"
                ),
                "profile": F.btrim(
                    header_value(warc_headers, "warc-profile"), F.lit("<>")
                ),
                "payload_digest": header_value(warc_headers, "warc-payload-digest"),
                "status": status,
                "headers": F.when(status.isNotNull(), _parse_headers(http_header_text)),
                "payload": F.when(
                    status.isNotNull(),
                    F.substring(raw, block_start + http_header_size + 1, payload_size),
                ),
                "complete": or_false(
                    has_full_block
                    & header_value(warc_headers, "warc-truncated").isNull()
                ),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return let(
            F.when(
                warc_header_text.startswith(_VERSION_PREFIX),
                _parse_headers(warc_header_text),
            ),
            extract_fields,
        )

    sections = F.split(
        F.substring_index(F.decode(raw, _SINGLE_BYTE_ENCODING), _HEADER_END, 2),
        _HEADER_END,
    )
    return with_struct_fields(records_df, let(sections, parse_record)).drop("record")


def _decode_utf8(header_text: Column) -> Column:
    return F.make_valid_utf8(
        F.encode(header_text, _SINGLE_BYTE_ENCODING).cast("string")
    )


def _parse_headers(header_text: Column) -> Column:
    """Parse headers into name/value structs, skipping the start line and joining folded lines."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        return header(
            F.lower(F.trim(name)),
            F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t")),
        )

    unfolded_lines = F.split(
        F.regexp_replace(header_text, r"\r\n[ \t]+", " "), _LINE_END
    )
    return F.transform(
        F.filter(unfolded_lines, lambda line, i: (i > 0) & line.contains(":")),
        parse_line,
    )


def format_record(
    warc_fields: Column, status: Column, http_headers: Column, payload: Column
) -> Column:
    """Serialize an HTTP response as a binary WARC record, omitting null fields and headers."""

    def format_headers(start_line: Column, headers: Column) -> Column:
        lines = F.transform(
            headers, lambda h: F.concat(h["name"], F.lit(": "), h["value"])
        )
        return F.concat(
            F.concat_ws(_LINE_END, start_line, lines), F.lit(_HEADER_END)
        ).cast("binary")

    def build_record(block: Column) -> Column:
        warc_headers = F.array_append(
            warc_fields, header("Content-Length", F.length(block).cast("string"))
        )
        return F.concat(
            format_headers(F.lit("WARC/1.1"), warc_headers),
            block,
            F.lit(_HEADER_END.encode()),
        )

    return let(
        F.concat(
            format_headers(F.format_string("HTTP/1.1 %d ", status), http_headers),
            payload,
        ),
        build_record,
    )
