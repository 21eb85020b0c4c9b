"""Web archives: write pages as WARC transactions, read records, and assemble them into one row per capture."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_vector
from foldwise.functions.columns import column
from foldwise.llm.storage import (
    MANIFEST,
    create,
    get_store_uri,
    new_run_name,
    open_file,
)
from foldwise.llm.tasks import SLICE_BYTES, sanitize_text
from foldwise.llm.warc_format import (
    Record,
    WarcError,
    format_record,
    read_records,
    sha1_hex,
    sha1_label,
)
from foldwise.operators.joins import lookup_join, salted_join
from foldwise.runtime import materialize, choose_num_partitions
from foldwise.sources.store import Store

# The standard WARC revisit profile for a payload stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, http_head string, status int, payload_bytes long, payload_digest string, payload binary"
)
_CAPTURE_TYPES = ("response", "revisit", "resource")
_URI_PARTS = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?(?P<host>[^/?#]*))?/?(?P<target>[^#]*)"
)


def write_archives(
    pages: DataFrame,
    store: Store,
    date: str = UNKNOWN_DATE,
    revisit_from_bytes: int = 1000,
    level: int = 3,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one gzipped archive per partition and return the manifest.

    Each page becomes a response record with the UTF-8 HTML as its payload, plus concurrent request and metadata
    records. The metadata record holds the integer `key`. Payloads of at least `revisit_from_bytes` are deduplicated:
    the page with the largest key is written as a response and the others as revisits that refer to it. Duplicate
    detection aggregates digests rather than payloads.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Record ids are derived from key, URL and
    payload, so they are stable across retries and duplicate rows share a capture. Empty input writes no archives.
    """
    payload = F.coalesce(column(html), F.lit("")).cast("binary")
    df = pages.select(
        column(key).cast("long").alias("key"),
        sanitize_text(url).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha1("payload"))
    df = df.withColumn(
        "capture",
        F.md5(F.concat_ws(" ", "digest", F.expr("nvl(string(key), '')"), "url")),
    )
    large_payloads = df.filter(F.length("payload") >= revisit_from_bytes).groupBy(
        "digest"
    )
    duplicates = large_payloads.agg(
        F.count("*").alias("n"), F.max(F.struct("key", "capture")).alias("last")
    ).filter("n > 1")
    df = lookup_join(
        df,
        duplicates.select("digest", F.col("last.capture").alias("original")),
        "digest",
        "capture",
        "left",
    )
    original_expr = "nullif(original, capture) AS original"
    df = df.selectExpr(
        "capture", original_expr, "string(key)", "url", "digest", "payload"
    )
    store_uri = get_store_uri(store)
    run_name = new_run_name()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page for batch in batches for page in zip(*map(to_vector, batch.columns))
        )
        if first_page := next(partition_pages, None):
            file_name = f"{run_name}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_captures = 0
            with create(f"{store_uri}/{file_name}") as file:
                for page in chain([first_page], partition_pages):
                    file.write(
                        b"".join(
                            [
                                format_record(*record, level)
                                for record in _build_capture_records(date, *page)
                            ]
                        )
                    )
                    n_captures += 1
            yield pa.record_batch({"file": [file_name], "captures": [n_captures]})

    return store.write(
        MANIFEST, df.mapInArrow(write_partition, "file string, captures long")
    )


def _record_id(capture_hash: str, record_index: int = 0) -> str:
    return f"<{uuid.UUID(int=int(capture_hash, 16) ^ record_index, version=3).urn}>"


def _build_capture_records(
    date: str,
    capture_hash: str,
    original_hash: str | None,
    key: str | None,
    url: str,
    digest: str,
    payload: bytes,
) -> list[tuple[dict[str, str], bytes]]:
    uri = quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank"
    uri_parts = _URI_PARTS.match(uri)
    response_id = _record_id(capture_hash)

    def build_headers(
        record_type: str, record_id: str, content_type: str
    ) -> dict[str, str]:
        warc_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return warc_headers | {"Content-Type": content_type}

    concurrent_header = {"WARC-Concurrent-To": response_id}
    request = (
        build_headers(
            "request", _record_id(capture_hash, 1), "application/http; msgtype=request"
        )
        | concurrent_header
    )
    metadata = (
        build_headers(
            "metadata", _record_id(capture_hash, 2), "application/warc-fields"
        )
        | concurrent_header
    )
    response = build_headers(
        "revisit" if original_hash else "response",
        response_id,
        "application/http; msgtype=response",
    )
    response["WARC-Payload-Digest"] = sha1_label(digest)
    if original_hash:
        response |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_hash),
        }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return [
        (
            request,
            f"GET /{uri_parts['target']} HTTP/1.1\r\nHost: {uri_parts['host'] or ''}\r\n\r\n".encode(),
        ),
        (response, http_head if original_hash else http_head + payload),
        (metadata, f"page-id: {key or ''}\r\n".encode()),
    ]


def list_committed_archives(store: Store) -> DataFrame:
    """Return the `uri` of each archive from the store's latest committed `write_archives` run."""
    return store.read(MANIFEST).select(
        F.concat(F.lit(f"{get_store_uri(store)}/"), "file").alias("uri")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `uri` of each `.warc` and `.warc.gz` file under `folder`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select(F.col("_metadata.file_path").alias("uri"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives in the `uri` column into one `RECORD_SCHEMA` row per record, streaming each in a single task.

    Size and SHA-1 digest are computed from the stored payload; revisits use their declared digest. If `payloads` is
    false, only metadata records keep their payloads. A corrupt archive raises `WarcError` with its URI.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with open_file(uri) as file:
                try:
                    for records in _batch_records(read_records(file)):
                        yield pa.record_batch(
                            list(
                                zip(
                                    *(
                                        _record_to_row(record, payloads)
                                        for record in records
                                    )
                                )
                            ),
                            schema,
                        )
                except WarcError as error:
                    raise WarcError(f"{uri}: {error}") from error

    uris = materialize(archives.select("uri").dropna().distinct())
    return uris.repartition(
        choose_num_partitions(uris.sparkSession, uris.count())
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.block)
        if batch_bytes >= 4 * SLICE_BYTES or len(batch) >= 4096:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _record_to_row(record: Record, payloads: bool) -> tuple:
    get_header = record.fields.get
    record_type = get_header("warc-type", "").lower()
    http_head, status, payload = record.http_parts()
    if record_type == "revisit":
        payload_fields = None, sha1_hex(get_header("warc-payload-digest", "")), None
    else:
        payload_fields = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload if payloads or record_type == "metadata" else None,
        )
    record_id = get_header("warc-record-id") or _record_id(
        hashlib.md5(repr(record).encode()).hexdigest()
    )
    links = get_header("warc-concurrent-to", "").split(), get_header("warc-refers-to")
    return (
        record_id,
        record_type,
        *links,
        get_header("warc-target-uri"),
        get_header("warc-date"),
        http_head,
        status,
        *payload_fields,
    )


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group records into one row per capture: `capture_id`, a `response` struct, and `requests` and `metadata` arrays.

    Every response, revisit or resource record is a capture. Request and metadata records are matched to a capture
    by a `concurrent_to` link in either direction or, failing that, through one intermediate record. If several
    captures match, the smallest id is used. Links may span archives. An unmatched record gets its own row with a
    null response. Records are deduplicated, and other record types, such as warcinfo, are dropped because they
    do not describe a capture.

    `part` is 0 unless a capture has more than `records_per_row` request and metadata records. These are then
    hash-distributed across multiple parts to bound the row size. Only part 0 contains the response.
    """
    is_capture = F.col("record_type").isin(*_CAPTURE_TYPES)
    records = materialize(
        records.filter(is_capture | F.col("record_type").isin("request", "metadata"))
    )
    links = records.select("record_id", "concurrent_to")
    assignments = _link_records_to_captures(
        links.filter(is_capture), links.filter(~is_capture)
    )
    part_counts = assignments.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).cast("int").alias("parts")
    )
    assignments = lookup_join(
        assignments, part_counts.filter("parts > 1"), "capture_id", "record_id", "left"
    )
    joined = records.join(assignments.hint("merge"), "record_id", "left")
    part = F.when(is_capture, 0).otherwise(
        F.expr("pmod(hash(record_id), nvl(parts, 1))")
    )
    capture_id = F.when(
        is_capture | F.isnull("capture_id"), F.col("record_id")
    ).otherwise(F.col("capture_id"))
    record_struct = F.struct(*records.drop("concurrent_to").columns)
    return joined.groupBy(capture_id.alias("capture_id"), part.alias("part")).agg(
        F.min(F.when(is_capture, record_struct)).alias("response"),
        F.sort_array(
            F.collect_set(F.when(F.col("record_type") == "request", record_struct))
        ).alias("requests"),
        F.sort_array(
            F.collect_set(F.when(F.col("record_type") == "metadata", record_struct))
        ).alias("metadata"),
    )


def _link_records_to_captures(
    captures: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Return (record_id, capture_id), matching request and metadata records to captures within two hops."""

    def propagate_capture_ids(assigned: DataFrame, unassigned: DataFrame) -> DataFrame:
        outgoing_links = unassigned.select(
            "record_id", F.explode("concurrent_to").alias("other")
        )
        targets = assigned.selectExpr("record_id AS other", "capture_id").distinct()
        incoming_links = assigned.selectExpr(
            "explode(array_remove(concurrent_to, capture_id)) AS record_id",
            "capture_id",
        )
        candidates = (
            salted_join(outgoing_links, targets, "other", "record_id")
            .drop("other")
            .unionByName(incoming_links)
        )
        min_capture_ids = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        return unassigned.join(min_capture_ids.hint("merge"), "record_id", "left")

    deduplicated = related_records.groupBy("record_id").agg(
        F.max("concurrent_to").alias("concurrent_to")
    )
    first_hop = materialize(
        propagate_capture_ids(
            captures.withColumn("capture_id", F.col("record_id")), deduplicated
        )
    )
    matched = first_hop.filter(F.isnotnull("capture_id"))
    unmatched = first_hop.filter(F.isnull("capture_id")).drop("capture_id")
    return (
        matched
        if unmatched.isEmpty()
        else matched.unionByName(propagate_capture_ids(matched, unmatched))
    ).drop("concurrent_to")


def extract_pages(captures: DataFrame) -> DataFrame:
    """Extract pages written by `write_archives` from their captures: `page_id`, `payload_bytes`, `payload_digest`,
    `record_type` and `refers_to`. For a revisit, `refers_to` is the original page, which supplies the size and digest.
    """
    page_id_str = F.regexp_extract(
        F.get("metadata", 0)["payload"].cast("string"), r"page-id: (-?\d+)", 1
    )
    response_cols = (
        f"response.{name}"
        for name in ("record_type", "refers_to", "payload_bytes", "payload_digest")
    )
    pages = captures.select(
        "capture_id", page_id_str.try_cast("long").alias("page_id"), *response_cols
    )
    pages = materialize(pages)
    responses = pages.filter("record_type = 'response'").drop(
        "refers_to", "record_type"
    )
    revisits = pages.filter("record_type = 'revisit'").select(
        "page_id", F.col("refers_to").alias("capture_id")
    )
    originals = responses.withColumnRenamed("page_id", "refers_to")
    resolved_revisits = salted_join(
        revisits, originals, "capture_id", "page_id", "left"
    )
    all_pages = responses.withColumn("record_type", F.lit("response")).unionByName(
        resolved_revisits.withColumn("record_type", F.lit("revisit")),
        allowMissingColumns=True,
    )
    return all_pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
