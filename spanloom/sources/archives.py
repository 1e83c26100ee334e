"""Read recorded telemetry archives: gzipped tar files with one member of payload lines per signal.

Gzip is not splittable, so the archive is the unit of parallelism. Each one is extracted as a stream in
bounded batches, so a task holds the compressed archive in memory but only a limited amount of decompressed data.
"""

import gzip
import io
import sys
import tarfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp

from spanloom.sources.files import ALL_FILES_OPTIONS
from spanloom.sources.lines import PAYLOAD_SIGNALS

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 8 * 2**20

# Maximum bytes buffered while validating an archive. Larger archives are decompressed a second time.
_HELD_BYTES = 64 * 2**20

# tarfile raises ValueError or OverflowError when a header declares a negative or excessively large size.
_CORRUPT_ARCHIVE_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    tarfile.TarError,
    ValueError,
    OverflowError,
)

_ARCHIVE_COLUMNS = (
    "path AS archive_name",
    "modificationTime AS received_at",
    "content AS archive_bytes",
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the archives at `path`, one row per file. Spark limits each file to 2 GB."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        *_ARCHIVE_COLUMNS
    )


def stream_archives(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Streaming version of `read_archives`. Each file is read once."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.load(
        folder, "binaryFile", schema, **ALL_FILES_OPTIONS, **options
    )
    return files_df.selectExpr(*_ARCHIVE_COLUMNS)


class _BoundedGzipReader(gzip.GzipFile):
    """Gzip reader that rejects oversized reads, which could exhaust memory.

    Members are read in small chunks, so only a corrupt header triggers a large read.
    """

    def read(self, size: int = -1) -> bytes:
        if not 0 <= size <= _BATCH_BYTES:
            raise tarfile.ReadError(f"a header claims to be {size} bytes long")
        return super().read(size)


def _iter_member_lines(
    content: bytes, members: Collection[str]
) -> Iterator[tuple[str, list[bytes]]]:
    """Yield the lines of `members` in batches. Corruption may go undetected until the trailing gzip checksum is read."""
    with _BoundedGzipReader(fileobj=io.BytesIO(content)) as gzip_reader, tarfile.open(
        fileobj=gzip_reader, mode="r:"
    ) as tar:
        for member in tar:
            if member.isfile() and member.name in members:
                member_file = tar.extractfile(member)
                while lines := member_file.readlines(_BATCH_BYTES):
                    yield member.name, lines
        # tarfile treats a truncated header as the end of the archive.
        if gzip_reader.tell() % tarfile.BLOCKSIZE:
            raise tarfile.ReadError("the last header is cut short")
        while gzip_reader.read(_BATCH_BYTES):
            pass


def _read_validated_lines(
    content: bytes, members: Collection[str]
) -> Iterable[tuple[str, list[bytes]]] | None:
    """Validate the whole archive and return the batches from `_iter_member_lines`, or None if it is corrupt."""
    buffered, size = [], 0
    try:
        for member, lines in _iter_member_lines(content, members):
            size += sum(map(len, lines))
            buffered = [*buffered, (member, lines)] if size <= _HELD_BYTES else []
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return buffered if size <= _HELD_BYTES else _iter_member_lines(content, members)


def _extract_archive_batches(
    batches: Iterator[pa.RecordBatch], members: Collection[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_name, received_at, archive_bytes in zip(*batch.columns):
            line_batches = _read_validated_lines(archive_bytes.as_py(), members)
            for member, raw_lines in (
                [(None, [None])] if line_batches is None else line_batches
            ):
                lines = [
                    line and line.removesuffix(b"\n").decode(errors="replace")
                    for line in raw_lines
                ]
                metadata = (archive_name, pa.scalar(member, pa.string()), received_at)
                columns = [
                    *(pa.repeat(value, len(lines)) for value in metadata),
                    pa.array(lines, pa.string()),
                ]
                yield pa.record_batch(
                    columns, names=["archive_name", "member", "received_at", "raw_line"]
                )


def extract_archive_lines(
    archives: DataFrame, signals: Sequence[str] = PAYLOAD_SIGNALS
) -> DataFrame:
    """Extract each archive's top-level `<signal>.json` members into a DataFrame of raw lines.

    A corrupt or truncated archive produces a single row with a null `raw_line`.
    """
    received_at = (
        col("received_at") if "received_at" in archives.columns else current_timestamp()
    )
    extracted = archives.select(
        "archive_name", received_at.alias("received_at"), "archive_bytes"
    ).mapInArrow(
        partial(
            _extract_archive_batches, members={f"{signal}.json" for signal in signals}
        ),
        "archive_name string, member string, received_at timestamp, raw_line string",
    )
    return extracted.select(
        concat_ws("/", "archive_name", "member").alias("file_name"),
        "received_at",
        "raw_line",
    )
