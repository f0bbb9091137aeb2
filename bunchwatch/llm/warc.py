"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O uses Spark's built-in writer and reader, so any storage that Spark supports will work and task
retries leave no partial archives. On read, only segmented records are shuffled.
"""

import gzip
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunchwatch.llm import warc_records
from bunchwatch.llm.batches import SLICE_SIZE, with_arrow_columns
from bunchwatch.llm.shipping import ship_library
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.session import materialize_as_table
from bunchwatch.sources.files import FileSystem

_MAX_CONCURRENT_RENAMES = 32

_METADATA_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "date": "string",
    "refers_to_id": "string",
    "declared_digest": "string",
}
_RECORD_FIELDS = {
    **_METADATA_FIELDS,
    "is_http": "boolean",
    "origin_id": "string",
    "segment": "long",
    "total_length": "long",
    "content": "binary",
    "fault": "string",
}


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4 * 1024,
    archive_bytes: int = 64 * 1024 * 1024,
    min_dedup_bytes: int = 1000,
) -> None:
    """Write one record per row of ``pages_df (page_id, url, html)`` to a new ``output_dir``.

    The payload is the UTF-8 HTML (empty if null), stored as a chunked HTTP response. Blocks larger
    than ``segment_bytes`` are split into continuation records, which limits each ``.warc.gz`` file
    to roughly ``archive_bytes``. Identical payloads of at least ``min_dedup_bytes`` are
    deduplicated: the page with the largest ``page_id`` is stored and the others become revisit
    records. Pages without an id are always stored, and a missing URL defaults to ``about:blank``.
    Other columns are ignored.
    """
    ship_library()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    canonical_ids_df = materialize_as_table(
        pages_df.where(F.length("payload") >= min_dedup_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("stored_id"), F.min("page_id").alias("least_id"))
        .where("least_id < stored_id")
        .drop("least_id")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members_df = (
        pages_df.join(broadcast_if_small(canonical_ids_df), "sha1", "left")
        .selectExpr(
            "page_id",
            "url",
            "sha1",
            "if(page_id < stored_id, stored_id, NULL) AS refers_to",
            "if(page_id < stored_id, NULL, payload) AS payload",
        )
        .mapInArrow(
            partial(_build_gzip_members, date, segment_bytes, chunk_bytes),
            "member binary",
        )
    )
    # The text writer copies bytes verbatim; its line separator supplies each member's final byte.
    members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", max(archive_bytes // segment_bytes, 1)
    ).text(output_dir, compression="none", lineSep="\0")
    fs = FileSystem(pages_df.sparkSession, output_dir)
    part_files = fs.glob(output_dir, "part-*.txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                fs.rename, part_files, [f"{path[:-4]}.warc.gz" for path in part_files]
            )
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``refers_to_id``, ``declared_digest``, ``payload``, ``payload_digest`` and ``fault``. Segments
    may be spread across files in any order and are deduplicated. The payload is null for revisit
    records and for invalid records, whose ``fault`` is ``segments``, ``total_length``, ``framing``
    or ``digest``. A corrupt archive yields the records before the corruption, plus a row with
    ``fault`` set to ``archive`` and the file path in ``url``.

    Each task holds one archive, or all segments of one record, in memory.
    """
    ship_library()
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_FIELDS.items())
    )
    # Scanning the files twice is cheaper than shuffling or persisting every payload once.
    unsegmented_df, segments_df = (
        archives_df.mapInArrow(
            partial(_parse_archives, to_arrow_schema(schema), segmented), schema
        )
        for segmented in (False, True)
    )
    fault_sql = "coalesce(fault, if(payload_digest != declared_digest, 'digest', NULL))"
    return (
        unsegmented_df.select(
            *_METADATA_FIELDS, F.col("content").alias("payload"), "fault"
        )
        .unionByName(_reassemble_segments(segments_df))
        .withColumn("payload_digest", F.sha1("payload"))
        .selectExpr(
            *_METADATA_FIELDS,
            f"if({fault_sql} IS NULL, payload, NULL) AS payload",
            "payload_digest",
            f"{fault_sql} AS fault",
        )
    )


def list_pages(records_df: DataFrame) -> DataFrame:
    """Return page metadata for each response and revisit, resolving revisits to their payloads.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the referenced response's page id) and ``fault``, which is ``reference`` for a
    revisit whose response is missing or invalid. Duplicate records are dropped.
    """
    index_df = materialize_as_table(
        records_df.where("record_type IN ('response', 'revisit') OR fault IS NOT NULL")
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload", "url", "date", "declared_digest")
        .distinct()
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_df = index_df.where(~is_revisit)
    valid_responses_df = responses_df.where("fault IS NULL").selectExpr(
        "record_id AS refers_to_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = (
        index_df.where(is_revisit)
        .select("page_id", "record_type", "refers_to_id")
        .join(valid_responses_df, "refers_to_id", "left")
        .withColumn("fault", F.expr("if(payload_bytes IS NULL, 'reference', NULL)"))
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate segments in order per origin, validate count and length, and extract payloads."""
    is_first = F.col("segment") == 1
    # Casting to string preserves every byte and lets array_join concatenate the blocks in one step.
    segment_struct = F.struct("segment", F.col("content").cast("string").alias("block"))
    records_df = segments_df.groupBy("origin_id").agg(
        *(
            F.max(F.when(is_first, F.col(name))).alias(name)
            for name in [*_METADATA_FIELDS, "is_http"]
        ),
        F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_set(segment_struct)).alias("parts"),
    )
    validated_df = records_df.selectExpr(
        "origin_id AS record_id",
        *list(_METADATA_FIELDS)[1:],
        "struct(binary(array_join(parts.block, '')) AS block, is_http) AS payload",
        """CASE WHEN total_length IS NULL OR parts.segment != sequence(1L, size(parts))
                THEN 'segments'
                WHEN total_length != aggregate(parts.block, 0L, (n, part) -> n + octet_length(part))
                THEN 'total_length' END AS fault""",
    )

    def extract_payloads(blocks: pa.StructArray) -> list[list]:
        return [[_extract_payload(**block) for block in blocks.to_pylist()]]

    return with_arrow_columns(
        validated_df, extract_payloads, "payload binary", "payload"
    ).withColumn(
        "fault", F.expr("coalesce(fault, if(payload IS NULL, 'framing', NULL))")
    )


def _extract_payload(block: bytes, is_http: bool | None) -> bytes | None:
    return warc_records.extract_http_payload(block) if is_http else block


def _build_gzip_members(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one gzip member per record, omitting each member's trailing zero byte."""

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compresslevel=3, mtime=0)
        # The last byte is the high byte of the record length. An empty member always ends in zero.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        for page_batch in pa.table(batch).to_batches(max_chunksize=256):
            members = [
                compress_record(record)
                for page in page_batch.to_pylist()
                for record in warc_records.build_page_records(
                    page, date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _parse_archives(
    schema: pa.Schema, segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            for row in _read_archive_rows(path.as_py(), content.as_py(), segmented):
                rows.append(row)
                buffered_bytes += len(row.get("content") or b"") + 1024
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive_rows(path: str, content: bytes, segmented: bool) -> Iterator[dict]:
    """Yield segments with raw blocks if ``segmented``, else unsegmented records with payloads."""
    try:
        for headers, block in warc_records.read_records(content):
            if ("warc-segment-number" in headers) != segmented:
                continue
            row = _extract_metadata(headers)
            if segmented:
                row["content"] = block
            elif row["record_type"] != "revisit":
                row["content"] = _extract_payload(block, row["is_http"])
                row["fault"] = "framing" if row["content"] is None else None
            yield row
    except ValueError:
        if not segmented:
            yield {"url": path, "fault": "archive"}


def _extract_metadata(headers: dict[str, str]) -> dict:
    def parse_int_header(name: str) -> int | None:
        text = headers.get(name, "")
        is_int64 = text.removeprefix("-").isdecimal() and -(2**63) <= int(text) < 2**63
        return int(text) if is_int64 else None

    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": parse_int_header("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_id": headers.get("warc-refers-to"),
        "declared_digest": warc_records.sha1_hex(
            headers.get("warc-payload-digest", "")
        ),
        "is_http": headers.get("content-type", "")
        .lower()
        .startswith("application/http"),
        "origin_id": headers.get(
            "warc-segment-origin-id", headers.get("warc-record-id")
        ),
        "segment": parse_int_header("warc-segment-number"),
        "total_length": parse_int_header("warc-segment-total-length"),
    }
