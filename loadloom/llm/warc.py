"""Indexed web archives: write WARC files with an index of record locations, then read only the selected records.

An archive folder contains ``records/*.warc.gz`` and the Parquet table ``index``. The index is the source of truth:
each task attempt writes its own files and Spark commits the index rows of only one attempt, so a lost executor
can leave an orphaned file but never a duplicate or partial record. The folder must be on a file system that
pyarrow can open on the executors, such as a shared mount, HDFS or an object store.
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.tasks import slice_by_bytes, sanitise_text
from loadloom.llm.warc_records import (
    REVISIT_PROFILE,
    compress_record,
    build_http_headers,
    parse_record,
)
from loadloom.operators.skew import lookup_side, prepare_for_skew_join
from loadloom.runtime import materialize, task_count
from loadloom.sources import files

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_IDENTITY_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(_IDENTITY_FIELDS | {"digest": pa.string()} | _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema(
    _IDENTITY_FIELDS
    | {"digest": pa.string(), "content_length": pa.int64(), "payload": pa.binary()}
)
_INDEX_ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class WarcArchive:
    """An archive folder. Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes."""

    spark: SparkSession
    folder: str
    max_gap: int = 256 << 10
    max_read: int = 4 << 20

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        max_file_bytes: int = 1 << 30,
        compression_level: int = 1,
    ) -> None:
        """Write one record per row of ``pages(page_id, url, html)``. The folder must not already contain an archive.

        The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: rows with the smallest page ID become response records, and the rest become revisit records
        with no payload. Duplicate rows are therefore each written the same way, and a page with a null ID is never
        referenced. Empty input produces an empty index. ``captured_at`` defaults to the current time.
        """
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        files.make_folder(self.spark, f"{self.folder}/records")
        writer = _WarcWriter(
            self._records_uri(), warc_date, max_file_bytes, compression_level
        )
        index_df = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
            writer.write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return ``(page_id, url, record_type, refers_to, digest, file, offset, length)`` for every record."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, selection: DataFrame) -> DataFrame:
        """Read the record for each selected index row, taking all output values from the record itself.

        Returns ``(page_id, url, record_type, refers_to, digest, content_length, payload)``. The hexadecimal SHA-256
        ``digest`` and ``content_length`` describe the full payload, even for a revisit, whose ``payload`` is empty.
        The URL is percent-encoded as needed for use in a header. A corrupt record raises an error.
        """
        return self._fetch(selection.select(*_LOCATION_FIELDS), carried=())

    def read_pages(self, selection: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for each selected index row, resolving revisits to the original HTML."""
        responses = self.index().where(F.col("record_type") == "response")
        payload_locations = responses.groupBy("digest").agg(
            F.min(F.struct(*_LOCATION_FIELDS)).alias("holder")
        )
        is_revisit = F.col("record_type") == "revisit"
        revisits = (
            selection.where(is_revisit)
            .select("page_id", "url", "digest")
            .join(prepare_for_skew_join(payload_locations), "digest")
        )
        # Salt to avoid skew when a response has many revisits. Each task reads the response independently.
        salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(task_count(self.spark)))
        response_pages = self._fetch(
            selection.where(~is_revisit).select("page_id", "url", *_LOCATION_FIELDS),
            ("page_id", "url"),
        )
        revisit_pages = self._fetch(
            revisits.select("page_id", "url", "holder.*"), ("page_id", "url"), salt
        )
        return response_pages.union(revisit_pages).select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )

    def _fetch(
        self, locations: DataFrame, carried: tuple[str, ...], *salt: Column
    ) -> DataFrame:
        offset_bucket = F.expr(f"offset div {self.max_read}")
        sorted_df = locations.repartition(
            task_count(self.spark), "file", offset_bucket, *salt
        ).sortWithinPartitions(*_LOCATION_FIELDS)
        read_partition = partial(
            _read_records, self._records_uri(), self.max_gap, self.max_read, carried
        )
        return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))

    def _records_uri(self) -> str:
        fs, path = files.resolve_path(self.spark, f"{self.folder}/records")
        return fs.makeQualified(path).toUri().toASCIIString()


def coalesce_ranges(
    locations: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's record locations, sorted by ``offset``, so that each group can be fetched in a single read.

    A group ends at a gap of over ``max_gap`` bytes, or before its span or total record length exceeds ``max_read``.
    """
    group, group_end, total_bytes = [], 0, 0
    for location in locations:
        start = location["offset"]
        end = location["offset"] + location["length"]
        total_bytes += location["length"]
        if group and (
            start - group_end > max_gap
            or max(end - group[0]["offset"], total_bytes) > max_read
        ):
            yield group
            group, total_bytes = [], location["length"]
        group.append(location)
        group_end = end
    if group:
        yield group


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload, digest, refers_to)``, shuffling only digests to find duplicate payloads."""
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    digest_groups = hashed_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = lookup_side(
        materialize(digest_groups.where(F.col("copies") > 1).drop("copies"))
    )
    if originals is None:
        return hashed_pages.withColumn("refers_to", F.lit(None).cast("long"))
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    return (
        hashed_pages.join(originals, "digest", "left")
        .withColumn("refers_to", refers_to)
        .drop("original")
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    max_file_bytes: int
    level: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for chunk in slice_by_bytes(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        entries = (
            entry
            for first_page in pages
            for entry in self._write_file(chain([first_page], pages))
        )
        while batch := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)

    def _write_file(self, pages: Iterable[dict]) -> Iterator[dict]:
        """Write pages to a new file until it reaches ``max_file_bytes``, and yield their index entries."""
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        fs, folder = FileSystem.from_uri(self.folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            offset = stream.write(self._file_description(file_name))
            for page in pages:
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                length = stream.write(self._record(page, page.pop("payload")))
                yield page | {"file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= self.max_file_bytes:
                    return

    def _file_description(self, file_name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
        }
        headers |= {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return compress_record(
            headers,
            b"software: loadloom\r\nformat: WARC File Format 1.1\r\n",
            self.level,
        )

    def _record(self, page: dict, payload: bytes) -> bytes:
        headers = {
            "WARC-Type": page["record_type"],
            "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if page["refers_to"] is None:
            return compress_record(
                headers, build_http_headers(len(payload)) + payload, self.level
            )
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], page["digest"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
        return compress_record(headers, build_http_headers(len(payload)), self.level)


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive a record ID from the page ID and digest, so a revisit can reference a response written by another task."""
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}")
    )
    return f"<{record_uuid.urn}>"


def _read_records(
    folder_uri: str,
    max_gap: int,
    max_read: int,
    carried: tuple[str, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read records at sorted locations. The ``carried`` columns come from the input row instead of the record."""
    fs, folder = FileSystem.from_uri(folder_uri)
    for file_name, locations in groupby(
        (loc for batch in batches for loc in batch.to_pylist()), itemgetter("file")
    ):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges(locations, max_gap, max_read):
                start = group[0]["offset"]
                buffer = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                rows = [
                    _record_to_row(buffer[loc["offset"] - start :][: loc["length"]])
                    | {c: loc[c] for c in carried}
                    for loc in group
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(gzip_member: memoryview) -> dict:
    headers, http_headers, payload = parse_record(gzip_member)
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "content_length": int(http_headers["Content-Length"]),
        "payload": payload,
    }
