"""Read listing CSV files: a header, then records whose first seven fields are mapped by position.

Header names are ignored, as are blank lines and fields beyond the seventh. A missing or empty
field is null, and an unparseable number nulls only its own field. Lines end in LF or CRLF.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.numbers import parse_csv_number
from lotwise.operators.joins import lookup_join
from lotwise.schemas import AMOUNT_COLUMNS, RAW_LISTING_SCHEMA
from lotwise.scratch import materialize
from lotwise.session import FILE_LISTING_SETTINGS, session_defaults
from lotwise.sources.tables import BATCH_BYTES

_FILE_DISCOVERY_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]",
    "recursiveFileLookup": "true",
}
# Spark's CSV source splits large files and skips headers and blank lines, even when streaming.
# With quoting disabled and Unicode noncharacters as the delimiter, it reads each line as one field.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\ufdd0\ufdd1",
    "lineSep": "\n",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_ALL_FIELDS_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{{len(RAW_LISTING_SCHEMA) - 1}}}"


def read_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every ``.csv`` file under ``folder``, each with its ``file_name``.

    Large files are split across tasks.
    """
    with session_defaults(spark, FILE_LISTING_SETTINGS):
        return _load_records(spark.read, folder)


def stream_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same records as ``read_listing_csv``, picking up new files as they arrive."""
    return _load_records(
        spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES), folder
    )


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the data lines of every CSV file as ``file_name``, ``line_no`` and ``line_text``.

    Line numbers start at 1 in each file and count the header and blank lines, which are not
    returned. Large files are read in blocks, each numbered independently and then offset by the
    line count of the preceding blocks. This requires materializing the lines once; ``transform``
    may add or replace columns beforehand.
    """
    with session_defaults(spark, FILE_LISTING_SETTINGS):
        raw_lines = spark.read.options(**_FILE_DISCOVERY_OPTIONS).text(
            folder, lineSep="\n"
        )
    lines = raw_lines.select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_serial"),
        (~is_blank("value")).alias("_filled"),
        _file_name().alias("file_name"),
        _strip_trailing_cr("value").alias("line_text"),
    )
    lines = materialize(transform(lines))
    file_window = Window.partitionBy("_path")
    preceding_line_count = F.sum("lines").over(file_window.orderBy("_block")) - col(
        "lines"
    )
    block_offsets = (
        lines.groupBy("_path", "_block")
        .agg(
            count("*").alias("lines"),
            F.min("_serial").alias("first"),
            F.min(when(col("_filled"), col("_serial"))).alias("first_filled"),
        )
        .withColumn("_shift", preceding_line_count + 1 - col("first"))
        .withColumn(
            "_header_no", F.min(col("first_filled") + col("_shift")).over(file_window)
        )
        .select("_path", "_block", "_shift", "_header_no")
    )
    line_no = col("_serial") + col("_shift")
    data_columns = lines.drop(
        "_path", "_block", "_serial", "_filled", "file_name"
    ).columns
    return (
        lookup_join(lines.filter("_filled"), block_offsets, ["_path", "_block"])
        .filter(line_no > col("_header_no"))
        .select("file_name", line_no.cast("int").alias("line_no"), *data_columns)
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its seven typed fields, stripping any trailing CR left by a CRLF."""
    lines = lines.withColumn("line", _strip_trailing_cr("line"))
    return with_typed_amounts(with_fields(lines, "line").drop("line"))


def with_fields(df: DataFrame, line: ColumnOrName) -> DataFrame:
    """Split ``line`` (without its line ending) once and add its first seven fields as strings."""
    prefix = substring_index(line, ",", len(RAW_LISTING_SCHEMA))
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    fields = when(prefix.contains('"'), quote_aware_fields).otherwise(
        split(prefix, ",")
    )
    split_df = df.select("*", explode(array(fields)).alias("_fields"))
    indexed_names = enumerate(RAW_LISTING_SCHEMA.names)
    return split_df.select(
        *df.columns,
        *[_unquote(get("_fields", i)).alias(name) for i, name in indexed_names],
    )


def with_typed_amounts(df: DataFrame) -> DataFrame:
    """Parse the three amount columns from strings into numbers."""
    return df.withColumns({name: parse_csv_number(name) for name in AMOUNT_COLUMNS})


def has_all_fields(line: ColumnOrName) -> Column:
    """Check whether a line has at least seven fields, including empty ones."""
    return as_column(line).rlike(_ALL_FIELDS_PATTERN)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether Spark's CSV reader would skip the line as blank."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def _load_records(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    lines = (
        reader.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS, **_FILE_DISCOVERY_OPTIONS)
        .csv(folder)
    )
    return parse_records(lines.select(_file_name().alias("file_name"), "line"))


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _strip_trailing_cr(text: ColumnOrName) -> Column:
    text = as_column(text)
    without_last_byte = substr(text.cast("binary"), lit(1), octet_length(text) - 1)
    return when(text.endswith("\r"), without_last_byte.cast("string")).otherwise(text)


def _file_name() -> Column:
    # Spark returns the name URI-encoded, where '+' is a literal plus rather than a space.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
