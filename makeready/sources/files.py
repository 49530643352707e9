"""Read and write the headerless text exports.

An export is either a single file or a ``file=<name>.parts`` folder of ordered part files.
Spark writes the second form so that a large export is not written by a single task. Both forms
are read in parallel input splits.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    encode,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    size,
    split_part,
    struct,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from makeready.functions import delimited, parsing
from makeready.operators.filters import keep
from makeready.sources.folders import Folder
from makeready.sources.layouts import FileLayout
from makeready.sources.stored import StoredTable
from makeready.workspace import materialize

_PARTS_COLUMN = "file"
_PARTS_SUFFIX = ".parts"
_SPLIT_KEYS = ["path", "split_start"]


def read_lines(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read the non-blank lines of an export, or of all exports in a folder.

    Returns each ``line`` with its raw ``fields`` and its source ``path`` and ``split_start``.
    Raises ``ValueError`` for files whose names start with ``_`` or ``.``, which Spark would skip.
    """
    _require_no_hidden_files(spark, path)
    return _split_lines(spark.read.text(path, recursiveFileLookup=True), layout)


def stream_lines(
    spark: SparkSession, folder: str, layout: FileLayout, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`read_lines`. Files must appear in the folder atomically.

    Write each file under a name that starts with ``_`` or ``.``, then rename it when complete.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The default maxFileAge would skip copied files whose modification time is over a week old.
    reader = reader.option("maxFileAge", "36500d")
    return _split_lines(reader.text(folder, recursiveFileLookup=True), layout)


def export_name() -> Column:
    """Derive the export's ``file_name`` from a line's ``path``."""
    encoded_name = substring_index(_parent_name(), "=", -1)
    # The name is URL-encoded three times: on write, as a partition value, and in the URI.
    partition_value = url_decode(url_decode(url_decode(encoded_name)))
    basename = url_decode(replace(_path_basename(), lit("+"), lit("%2B")))
    name = when(
        _is_part_file(),
        left(partition_value, length(partition_value) - len(_PARTS_SUFFIX)),
    ).otherwise(basename)
    return name.alias("file_name")


def has_too_many_fields(layout: FileLayout) -> Column:
    """Return whether a line has more fields than its layout. Such lines are never loaded."""
    return size("fields") > layout.width


def with_named_fields(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Map fields to named columns by position. Absent fields and missing-value markers become null."""
    unquoted_columns, cleaned_columns = _field_columns(layout)
    return lines.withColumns(unquoted_columns).withColumns(cleaned_columns)


def read_export(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the records of an export, or of all exports in a folder, as strings.

    Returns ``file_name``, ``record_no`` (1-based within each file) and the layout's fields.
    Lines with too many fields are excluded and, if ``quarantine_path`` is given, overwrite the
    table at that path. With ``strict``, any such line then raises ``ValueError``.
    """
    records = _materialize_records(
        spark, path, layout, layout.fields, quarantine_path, strict
    )
    return _number_records(records, layout)


def read_fields(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    fields: Sequence[str],
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read only ``fields``, leaving the others null. Cheaper than :func:`read_export`.

    Records are not numbered. Instead, ``src_seq`` orders them by file name and position in the file.
    """
    records = _materialize_records(spark, path, layout, fields, quarantine_path, strict)
    src_seq = struct(export_name(), _part_number(), *_SPLIT_KEYS, "record_id")
    null_columns = {
        name: lit(None).cast("string") for name in layout.fields if name not in fields
    }
    return records.withColumns({"src_seq": src_seq, **null_columns}).select(
        "src_seq", *layout.fields
    )


def read_redacted_export(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    redact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read sensitive data like :func:`read_export`, persisting only the output of ``redact``.

    ``redact`` may replace field values but must not shuffle, reorder or drop rows. Rejected lines
    are discarded rather than quarantined.
    """
    lines = keep(read_lines(spark, path, layout), ~has_too_many_fields(layout))
    redacted = redact(
        with_named_fields(lines, layout).select(*_SPLIT_KEYS, *layout.fields)
    )
    records = materialize(
        redacted.withColumn("record_id", monotonically_increasing_id())
    )
    return _number_records(records, layout)


def rejected_lines(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table written by :func:`read_export`."""
    return StoredTable(spark, path, "file_name string, line string")


def write_export(records: DataFrame, folder: str, layout: FileLayout) -> None:
    """Write rows from :func:`read_export` to a new folder as exports with the same file names."""
    line = delimited.join_fields(
        [col(name) for name in layout.fields], layout.separator
    )
    write_lines(
        records.select("file_name", "record_no", encode(line, layout.encoding)), folder
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write (file name, position, encoded line) rows to a new folder, byte for byte."""
    encoded_name = replace(url_encode("name"), lit("+"), lit("%20"))
    (
        lines.toDF("name", "position", "line")
        .withColumn(_PARTS_COLUMN, concat(encoded_name, lit(_PARTS_SUFFIX)))
        .repartitionByRange(_PARTS_COLUMN, "position")
        .sortWithinPartitions(_PARTS_COLUMN, "position")
        .select(_PARTS_COLUMN, col("line").cast("string"))
        .write.partitionBy(_PARTS_COLUMN)
        .text(folder)
    )


def decode_line(line: Column, layout: FileLayout) -> Column:
    """Decode a line to text, replacing invalid byte sequences instead of failing the job."""
    if layout.encoding == "UTF-8":
        return make_valid_utf8(line.cast("string"))
    return decode(line.cast("binary"), layout.encoding)


def _require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if Spark would skip hidden paths, ignoring empty marker files and checksums."""
    folder, glob_prefix, hidden_paths = Folder(spark, path), "", []
    while len(folder.matches(f"{glob_prefix}*")):
        statuses = folder.matches(f"{glob_prefix}[_.]*")
        hidden_paths += [
            str(f.getPath()) for f in statuses if f.isDirectory() or f.getLen() > 0
        ]
        glob_prefix += "*/"
    is_hidden_file = not glob_prefix and path.rstrip("/").rpartition("/")[2].startswith(
        ("_", ".")
    )
    hidden_paths = (
        [path]
        if is_hidden_file
        else [name for name in hidden_paths if not name.endswith(".crc")]
    )
    if hidden_paths:
        raise ValueError(
            f"Spark would skip these; rename them or move them away: {hidden_paths}"
        )


def _materialize_records(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    fields: Sequence[str],
    quarantine_path: str | None,
    strict: bool,
) -> DataFrame:
    """Split lines into fields once, materialize them, and reject those with too many fields."""
    is_malformed = has_too_many_fields(layout)
    lines = materialize(
        with_named_fields(read_lines(spark, path, layout), layout).select(
            *_SPLIT_KEYS,
            *fields,
            when(is_malformed, col("line")).alias("line"),
            when(~is_malformed, monotonically_increasing_id()).alias("record_id"),
        )
    )
    rejected = lines.filter(col("line").isNotNull()).select(export_name(), "line")
    if quarantine_path:
        rejected_lines(spark, quarantine_path).replace(rejected)
    if strict and (first_rejected := rejected.first()):
        raise ValueError(
            f"{first_rejected.file_name} has lines with more than {layout.width} fields"
        )
    return lines.filter(col("record_id").isNotNull())


def _number_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    return records.join(_compute_split_offsets(records), _SPLIT_KEYS).selectExpr(
        "file_name", "record_id + offset AS record_no", *layout.fields
    )


def _split_lines(raw_lines: DataFrame, layout: FileLayout) -> DataFrame:
    lines = raw_lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        decode_line(col("value"), layout).alias("line"),
    )
    return keep(lines, ~delimited.is_blank(col("line"))).withColumn(
        "fields", delimited.split_fields(col("line"), layout.separator)
    )


def _compute_split_offsets(records: DataFrame) -> DataFrame:
    """Return each input split's ``file_name`` and the ``offset`` from record IDs to record numbers.

    One task reads each split in order, so its IDs are consecutive. The window therefore only needs
    one row per split, holding its record count, and the records themselves are never sorted.
    """
    file_window = Window.partitionBy("file_name").orderBy(_part_number(), *_SPLIT_KEYS)
    running_count = F.sum("size").over(file_window)
    return materialize(
        records.groupBy(*_SPLIT_KEYS)
        .agg(
            count("*").alias("size"), F.max("record_id").alias("last_id"), export_name()
        )
        .select(
            *_SPLIT_KEYS, "file_name", (running_count - col("last_id")).alias("offset")
        )
    )


def _part_number() -> Column:
    return when(
        _is_part_file(), split_part(_path_basename(), lit("-"), lit(2)).cast("int")
    )


def _path_basename() -> Column:
    return substring_index("path", "/", -1)


def _parent_name() -> Column:
    return substring_index(substring_index("path", "/", -2), "/", 1)


def _is_part_file() -> Column:
    return _parent_name().like(f"{_PARTS_COLUMN}=%{_PARTS_SUFFIX}")


@cache
def _field_columns(layout: FileLayout) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the unquoting and cleaning expressions. Cached to save several hundred JVM calls."""
    unquoted_columns = {
        name: delimited.unquote(get("fields", i))
        for i, name in enumerate(layout.fields)
    }
    return unquoted_columns, {name: parsing.text(col(name)) for name in layout.fields}
