"""List, validate, parse and write CSV export files.

Spark's CSV source applies one header to all files in a read, converts quoted CRLF to LF and cannot flag
a file as malformed. Files are therefore read whole, which checksumming requires anyway, and parsed with regular
expressions in the JVM. A single task splits each file into records, which can then be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from hearthmart.feeds import FEEDS
from hearthmart.functions.sql import pushdown_barrier, comma_separated, text_literal
from hearthmart.operators.sizing import get_task_count
from hearthmart.sources.storage import child_names, make_folder

# Exported field values that are parsed as null.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Codes and descriptions of the errors that prevent a file from being ingested, in the order they are checked.
PARSE_ERRORS = {
    "invalid_encoding": "was not UTF-8 text",
    "no_header": "had no header line",
    "unclosed_quote": "ended inside a quoted field",
    "extra_fields": "had a record with more fields than its header",
}

# A quote only opens a quoted field at the start of a field. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def feed_name_sql(file_name: str, prefixes: Mapping[str, str] | None = None) -> str:
    """Build SQL that maps ``<prefix>_*.csv`` to its feed name, or null if unmatched. Prefixes default to the feed name."""
    prefix_literals = {
        feed.name: text_literal(f"{(prefixes or {}).get(feed.name, feed.name)}_")
        for feed in FEEDS
    }
    cases = " ".join(
        f"WHEN startswith({file_name}, {prefix}) THEN '{name}'"
        for name, prefix in prefix_literals.items()
    )
    return f"if(endswith({file_name}, '.csv'), CASE {cases} END, NULL)"


def _decode_file_name_sql(encoded_name: str) -> str:
    return f"coalesce(try_url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name}) AS file_name"


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percent-decoded ``file_name`` of each CSV file in ``folder``, including empty files."""
    names = pa.array(
        [name for name in child_names(spark, folder) if name.endswith(".csv")],
        pa.string(),
    )
    return spark.createDataFrame(pa.table({"name": names})).selectExpr(
        _decode_file_name_sql("name")
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``content`` of each CSV file in ``folder``. Spark rejects files of 2 GB or more."""
    file_names = list_csv_files(spark, folder)
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    non_empty_files = binary_files.selectExpr(
        _decode_file_name_sql("substring_index(path, '/', -1)"), "content"
    )
    # Spark's listing skips empty files and creates a task per few dozen small files, hence the anti join and coalesce.
    empty_files = file_names.join(
        non_empty_files.select("file_name").coalesce(get_task_count(spark)),
        "file_name",
        "left_anti",
    )
    return non_empty_files.coalesce(get_task_count(spark)).union(
        empty_files.selectExpr("file_name", "X''")
    )


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into raw fields, preserving quotes."""
    return f"""if(contains({record}, '"'), regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})'), split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unquoted}, {field})"""


def parse_field_sql(field: str) -> str:
    """Build SQL that unquotes a raw field from ``split_fields_sql`` and maps ``NULL_VALUES`` to null."""
    null_literals = comma_separated(
        text_literal(variant)
        for value in NULL_VALUES
        for variant in (value, f'"{value}"')
    )
    return f"if({field} IN ({null_literals}), NULL, {_unquote_sql(field)})"


def _with_text_and_header(files: DataFrame) -> DataFrame:
    text_sql = "string(if(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)) AS text"
    raw_names_sql = (
        f"if(first_record = '', array(), {split_fields_sql('first_record')})"
    )
    header_sql = "transform(names, (name, n) -> if(array_position(names, name) = n + 1, name, '_c' || n)) AS header"
    return (
        files.selectExpr("*", text_sql)
        .selectExpr("*", f"regexp_extract(text, r'{_RECORD_PATTERN}') AS first_record")
        .selectExpr(
            "*",
            pushdown_barrier(
                f"transform({raw_names_sql}, field -> {_unquote_sql('field')}) AS names"
            ),
        )
        .selectExpr(*files.columns, "text", header_sql)
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add the column names parsed from ``content`` as ``header``. Repeats of a name become ``_c<index>``."""
    return _with_text_and_header(files).drop("text")


def with_records(files: DataFrame) -> DataFrame:
    """Add ``header`` and either ``flaw`` (the first parse error) or ``records``. All are null if ``content`` is null."""
    fits_header_sql = rf"text RLIKE r'\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,' || (size(header) - 1) || r'}}+(?:\r?\n|\z))*+\z'"
    error_sql = rf"""CASE WHEN text IS NULL THEN NULL
                     WHEN NOT is_valid_utf8(text) THEN 'invalid_encoding'
                     WHEN size(header) = 0 THEN if(contains(text, '"'), 'unclosed_quote', 'no_header')
                     WHEN {fits_header_sql} THEN NULL
                     WHEN text RLIKE r'\A(?:{_FIELD_PATTERN}(?:,|\r?\n|\z))*+\z' THEN 'extra_fields'
                     ELSE 'unclosed_quote' END AS flaw"""
    records_sql = f"if(flaw IS NULL, filter(regexp_extract_all(text, r'{_RECORD_PATTERN}'), (_, n) -> n > 0), NULL) AS records"
    return (
        _with_text_and_header(files)
        .selectExpr("*", error_sql)
        .selectExpr(*files.columns, "header", "flaw", records_sql)
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``folder``, percent-encoding ``file_name`` so ``list_csv_files`` can restore it."""
    scheme, location = make_folder(files.sparkSession, folder).split(":", 1)
    folder_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            name = quote(file["file_name"], safe="")
            # Escape a leading "." or "_" because Spark skips such files as hidden or metadata files.
            safe_name = (
                f"%{ord(name[0]):02X}{name[1:]}"
                if name.startswith((".", "_"))
                else name
            )
            with file_system.open_output_stream(
                f"{path}/{safe_name}", compression=None
            ) as stream:
                stream.write(file["content"])
        yield from ()

    named_files = files.filter("file_name <> ''").select("file_name", "content")
    named_files.mapInArrow(write_batches, "written boolean").write.format("noop").mode(
        "append"
    ).save()
