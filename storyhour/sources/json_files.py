"""Readers for device event, registration and approval JSON files.

Input is either a directory or a table with one row per file. Every parser preserves all
input rows and adds the parsed ``record`` and a rejection ``reason``, which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from storyhour.functions.parsing import read_day
from storyhour.functions.text import is_blank
from storyhour.operators.relational import with_columns_evaluated_once
from storyhour.sources import paths, schemas

REJECTED_FILES_SCHEMA = f"{schemas.RECORD_FILES}, reason string"
REJECTED_LINES_SCHEMA = "file_path string, line string, reason string, dt string"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Captures everything before the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)"""


def read_record_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read single-record files as one row per file. ``written_at`` is in UTC.

    Spark skips zero-byte files. They are added from the file listing with a null timestamp, so
    that they are rejected rather than silently dropped.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = scan.selectExpr(
        "_metadata.file_path",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        " + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND AS written_at",
        "string(content) AS body",
    )
    if not (empty_paths := paths.list_empty_files(scan)):
        return files
    empty_file_rows = [(uri.replace(":///", ":/"), None, "") for uri in empty_paths]
    return files.union(spark.createDataFrame(empty_file_rows, schemas.RECORD_FILES))


def read_event_folder(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read non-blank lines from JSON Lines files partitioned by ``dt``, as a batch or a stream."""
    text_reader = (
        reader.format("text").schema("value string, dt string").option("lineSep", "\n")
    )
    lines = text_reader.load(path).selectExpr(
        "_metadata.file_path", "dt", r"regexp_replace(value, r'\r\z', '') AS line"
    )
    return lines.filter(~is_blank("line"))


def event_lines(files: DataFrame) -> DataFrame:
    """Explode event files into non-blank lines with their original 1-based line numbers."""
    exploded = posexplode(split("body", r"\r?\n")).alias("line_number", "line")
    lines = files.select("file_path", "dt", exploded).filter(~is_blank("line"))
    return lines.withColumn("line_number", expr("line_number + 1"))


def parse_json_objects(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse a string column as exactly one JSON object with the given schema.

    Unknown fields are ignored, and numbers or booleans in string fields become their JSON text.
    A row is rejected as ``unreadable`` if it is not a single object, or if a nested struct or array
    does not match the schema, since parsing that as null would silently lose data.
    """
    # Spark ignores content after the first JSON value, so wrap the input in an array between two
    # hash-based sentinels. Anything but a single value breaks the array or displaces a sentinel.
    sentinel = concat(lit('{"_seal":'), xxhash64(json_col).cast("string"), lit("}"))
    wrapper = from_json(
        concat(
            lit('{"items":['), concat_ws(",", sentinel, json_col, sentinel), lit("]}")
        ),
        f"items array<struct<{schema}, _seal string>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = expr(f"""
        wrapper.unreadable IS NULL AND size(wrapper.items) = 3 AND get(wrapper.items, 1) IS NOT NULL
        AND get(wrapper.items, 0)._seal = string(xxhash64({json_col}))
        AND get(wrapper.items, 2)._seal = get(wrapper.items, 0)._seal""")
    return with_columns_evaluated_once(df, wrapper=wrapper).select(
        *df.columns,
        get("wrapper.items", 1).dropFields("_seal").alias("record"),
        when(is_single_object, None).otherwise("unreadable").alias("reason"),
    )


def _parse_flat_files(files: DataFrame, schema: str) -> DataFrame:
    """Parse files with string-only schemas, preserving number formatting (1.50, not 1.5).

    Spark reformats numbers, so they are taken from a second parse in which they are quoted.
    """
    quoted = from_json(regexp_replace("body", _NEXT_NUMBER_PATTERN, '$1"$2"'), schema)
    field_exprs = [
        f"if(left(record.{name}, 1) IN ('[', '{{'), record.{name}, quoted.{name}) AS {name}"
        for name in StructType.fromDDL(schema).names
    ]
    parsed = with_columns_evaluated_once(
        parse_json_objects(files, "body", schema), quoted=quoted
    )
    return parsed.withColumn("record", struct(*map(expr, field_exprs))).drop("quoted")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of the event files."""
    return parse_json_objects(lines, "line", schemas.EVENT_BODY)


def parse_double_encoded_lines(lines: DataFrame) -> DataFrame:
    """Parse event lines with two fixes for devices that double-encode part of an event.

    A string payload containing one JSON object is parsed as that object, and a non-array ``books``
    value becomes null. An array with malformed elements is still rejected.
    """
    # Reading the payload as a string yields JSON text for both plain and double-encoded objects.
    outer_df = parse_json_objects(
        lines, "line", f"{schemas.EVENT_HEADER}, payload string"
    )
    df = outer_df.withColumnsRenamed({"record": "head", "reason": "head_problem"})
    df = df.withColumn("payload_text", col("head.payload"))
    payload_schemas = {
        "fields": schemas.PAYLOAD_FIELDS,
        "any_list": "books array<string>",
        "book_list": f"books {schemas.BOOK_LIST}",
    }
    for name, schema in payload_schemas.items():
        parsed_col = expr(f"if(reason IS NULL, record, NULL) AS {name}")
        df = parse_json_objects(df, "payload_text", schema).select(
            *df.columns, parsed_col
        )
    payload = col("fields").withField("books", col("book_list.books")).alias("payload")
    is_valid_payload = """
        payload_text IS NULL
        OR fields IS NOT NULL AND (any_list IS NULL OR book_list IS NOT NULL)"""
    return df.select(
        *lines.columns,
        struct("head.event_type", "head.envelope", payload).alias("record"),
        expr(f"if({is_valid_payload}, head_problem, 'unreadable') AS reason"),
    )


def parse_child_files(files: DataFrame) -> DataFrame:
    """Parse each registration file."""
    return _parse_flat_files(files, schemas.CHILDREN)


def parse_honoree_files(files: DataFrame) -> DataFrame:
    """Parse each approval file."""
    return _parse_flat_files(files, schemas.HONOREES)


def fail_on_rejected(parsed: DataFrame) -> DataFrame:
    """Pass rows through, raising an error with the file path when a rejected row is evaluated."""
    error_message = "concat('unreadable JSON in ', file_path, '; give a quarantine to set it aside')"
    return parsed.filter(f"if(reason IS NULL, true, raise_error({error_message}))")


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return accepted rows with ``record`` flattened into top-level columns."""
    return parsed.filter("reason IS NULL").selectExpr(
        "* EXCEPT (record, reason)", "record.*"
    )


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return rejected rows with their raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").drop("record")


def accepted_events(parsed_lines: DataFrame) -> DataFrame:
    """Return accepted event lines as raw events."""
    return select_accepted(parsed_lines).select(
        "event_type", "envelope", "payload", "dt"
    )


def select_accepted_children(parsed_files: DataFrame) -> DataFrame:
    """Return accepted registration files as registry rows."""
    return select_accepted(parsed_files).select("child_id", "parish", "date_of_birth")


def select_accepted_honorees(parsed_files: DataFrame) -> DataFrame:
    """Return accepted approval files as award history rows."""
    return select_accepted(parsed_files).select("child_id", "score_month")


def require_child(parsed_files: DataFrame) -> DataFrame:
    """Reject files with a null ``child_id``, preserving any existing rejection reason."""
    reason = "coalesce(reason, if(record.child_id IS NULL, 'no_child_id', NULL))"
    return parsed_files.withColumn("reason", expr(reason))


def require_month(parsed_files: DataFrame) -> DataFrame:
    """Reject approval files without a parseable month, preserving any existing rejection reason."""
    month_reason = when(isnull(read_day("record.score_month")), "no_readable_month")
    return parsed_files.withColumn("reason", coalesce("reason", month_reason))
