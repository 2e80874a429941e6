"""Read delimited extract files: one record per line, UTF-8 and semicolon-separated by default.

Spark's CSV reader applies one header to all files and silently repairs broken quoting.
These files each have their own column order, and malformed lines must be quarantined, so they are
read as splittable text and parsed with built-in expressions.
"""

import codecs
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.operators.skew import small_lookup_join
from hearthplan.schema import BILL, CERTIFICATE_COLUMNS
from hearthplan.sources.scratch import new_scratch_path

_UTF_8 = "utf-8"


@dataclass(frozen=True)
class ExtractFormat:
    separator: str = ";"
    encoding: str = _UTF_8  # or a single-byte encoding, such as latin-1 or cp1252
    # Maps header aliases to canonical column names.
    renames: Mapping[str, str] = field(default_factory=lambda: {"cout_annuel": BILL})

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"A separator is one character, but no quote or line break: {self.separator!r}"
            )
        self.decoded_bytes()

    def decoded_bytes(self) -> str | None:
        """Return the decoding table for all 256 byte values, or None for UTF-8."""
        if codecs.lookup(self.encoding).name == _UTF_8:
            return None
        charmap = bytes(range(256)).decode(self.encoding, "replace")
        if len(charmap) != 256 or charmap[:128].encode() != bytes(range(128)):
            raise ValueError(
                f"Lines cannot be split safely in the encoding {self.encoding!r}"
            )
        return charmap


DEFAULT_EXTRACT_FORMAT = ExtractFormat()


def read_extracts(
    spark: SparkSession, path: str, file_format: ExtractFormat = DEFAULT_EXTRACT_FORMAT
) -> DataFrame:
    """Read the files at ``path`` into ``file_name`` and the certificate columns, all as strings.

    Headers, repeated headers and empty lines are skipped. Malformed lines are returned with a
    ``reason`` and their ``line_text``; both are null for valid records. ``arrival`` orders the
    records by file name and then by position in the file.
    """
    text_df = spark.read.text(path).select("value", "_metadata")
    if charmap := file_format.decoded_bytes():
        latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
        text_df = text_df.withColumn(
            "value",
            F.translate(latin1_text, "".join(map(chr, range(128, 256))), charmap[128:]),
        )
    encoded_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return _parse_records(
        _with_line_positions(text_df),
        _parse_headers(text_df, file_format).withColumn(
            "file_name", F.url_decode(encoded_name)
        ),
        file_format,
    )


def read_archived_extracts(
    lines_df: DataFrame,
    file_format: ExtractFormat = DEFAULT_EXTRACT_FORMAT,
    lines_per_file: int = 200_000,
) -> DataFrame:
    """Like :func:`read_extracts`, for files archived as rows of ``file_name``, ``line_no`` and ``line_text``.

    The files are first restored to scratch space under a hash of their name, since the name may not be
    a valid path. Large files are split into parts, each with the header, so that several tasks can
    write them in parallel. The lines are already decoded, so the encoding is ignored.
    """
    spark = lines_df.sparkSession
    lines_df = lines_df.withColumn("digest", F.sha2("file_name", 256))
    part_id = F.format_string("%012d", F.floor(F.col("line_no") / lines_per_file))
    body_df = lines_df.filter("line_no != 1").withColumn("part", part_id)
    header_lines_df = (
        body_df.select("digest", "part")
        .distinct()
        .join(lines_df.filter("line_no = 1"), "digest", "left")
        .fillna({"line_no": 1, "line_text": ""})
    )
    scratch_path = new_scratch_path(spark, "extracts")
    (
        header_lines_df.unionByName(body_df)
        .repartition("digest", "part")
        .sortWithinPartitions("digest", "part", F.col("line_no") != 1, "line_no")
        .select("line_text", "digest", "part")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("digest", "part")
        .text(scratch_path, lineSep="\n")
    )

    text_df = spark.read.text(scratch_path, lineSep="\n", recursiveFileLookup=True)
    headers_df = _parse_headers(text_df, file_format).withColumn(
        "digest", F.regexp_extract("path", r".*/digest=(\w+)/", 1)
    )
    return _parse_records(
        _with_line_positions(text_df),
        headers_df.join(lines_df.select("digest", "file_name").distinct(), "digest"),
        file_format,
    )


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    """Return each line with its file path, input split offset and order within that split."""
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
    )


def _parse_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of unquoted values, or return null if its quoting is malformed."""
    sep_pattern = re.escape(separator)
    # A field is either fully double-quoted, with inner quotes doubled, or contains no quotes. The pattern
    # never backtracks, so a line of any length is matched in a single pass.
    field_pattern = f'"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+'

    def unquote(value: Column) -> Column:
        inner = F.substr(value, F.lit(2), F.length(value) - 2)
        return F.when(
            value.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(value)

    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field_pattern}){sep_pattern}")
    )
    unquoted_fields = F.when(~line.contains('"'), F.split(line, sep_pattern))
    return unquoted_fields.when(
        line.rlike(rf"\A(?:{field_pattern})(?:{sep_pattern}(?:{field_pattern}))*+\z"),
        F.transform(quoted_fields, unquote),
    )


def _parse_headers(text_df: DataFrame, file_format: ExtractFormat) -> DataFrame:
    """Return each file's header line, field count and certificate column indices.

    Spark's text reader has already dropped a leading byte-order mark.
    """
    first_splits_df = _with_line_positions(
        text_df.filter("_metadata.file_block_start = 0")
    )
    header_lines_df = first_splits_df.groupBy("path").agg(
        F.min_by("line", "at").alias("header")
    )
    aliases = F.create_map(
        *[F.lit(name) for pair in file_format.renames.items() for name in pair]
    ).cast("map<string,string>")
    raw_names = _parse_fields(F.nullif("header", F.lit("")), file_format.separator)
    canonical_names = F.transform(
        raw_names, lambda name: F.coalesce(aliases[name], name)
    )
    column_indices = [
        (F.array_position("names", name) - 1).cast("int")
        for name in CERTIFICATE_COLUMNS
    ]
    return header_lines_df.withColumn("names", canonical_names).select(
        "path",
        "header",
        F.array_size("names").alias("width"),
        F.array(*column_indices).alias("places"),
    )


def _parse_records(
    lines_df: DataFrame, headers_df: DataFrame, file_format: ExtractFormat
) -> DataFrame:
    reject_reason = (
        F.when(F.col("width").isNull(), "unreadable_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.array_size("fields") != F.col("width"), "wrong_field_count")
    )
    value_cols = [
        F.expr(
            f"if(reason IS NULL, nullif(get(fields, places[{index}]), ''), NULL)"
        ).alias(name)
        for index, name in enumerate(CERTIFICATE_COLUMNS)
    ]
    return (
        small_lookup_join(lines_df, headers_df, ["path"])
        .filter("line != header AND line != ''")
        # The explode blocks predicate pushdown of filters on ``reason``, which would parse the line again.
        .withColumn(
            "fields",
            F.explode(F.array(_parse_fields(F.col("line"), file_format.separator))),
        )
        .withColumn("reason", reject_reason)
        .select(
            "file_name",
            *value_cols,
            F.struct("file_name", "path", "split", "at").alias("arrival"),
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line_text"),
        )
    )
