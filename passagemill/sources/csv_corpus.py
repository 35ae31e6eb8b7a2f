"""Read and write the corpus as semicolon-delimited CSV, and parse individual raw records."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from passagemill.sources.storage import save_and_reload, write_parquet
from passagemill.sources.tables import SCHEMAS

HEADER = "answer_id;thread_id;text;votes"

# Fields are double-quoted where needed, with embedded quotes doubled. Whitespace is preserved.
_DIALECT = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_NUMBER_PATTERN = r'(?:-?[0-9]++|"-?[0-9]++")'
_OPTIONAL_NUMBER_PATTERN = rf'(?:{_NUMBER_PATTERN}|""|)'
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";\r\n]*+)'
_RECORD_PATTERN = rf"\A{_NUMBER_PATTERN};{_OPTIONAL_NUMBER_PATTERN};{_TEXT_PATTERN};{_OPTIONAL_NUMBER_PATTERN}\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV that round-trips through `read_csv`."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = SCHEMAS["answers"],
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV files with a header, failing if the header or a record does not match the schema.

    An empty field is read as null, and a quoted empty field as an empty string. Pass
    ``schema=None`` to infer the types. Quoted fields may contain line breaks, so files are not
    splittable: export multiple files to read them in parallel.
    """
    reader = spark.read.options(
        **_DIALECT,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        # Line separator auto-detection would rewrite carriage returns inside text fields.
        lineSep=line_end,
        # nullValue defaults to the empty string, so use a sentinel that never occurs in the data.
        nullValue=uuid.uuid4().hex,
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    fields = StructType.fromDDL(schema).fields
    string_reader = reader.schema(
        StructType([StructField(field.name, StringType()) for field in fields])
    )
    return string_reader.csv(path, enforceSchema=False).select(
        *map(_cast_field, fields)
    )


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    schema: str | None = SCHEMAS["answers"],
    line_end: str = "\n",
) -> DataFrame:
    """Convert CSV files to Parquet, overwriting previous output, and return the written data."""
    df = read_csv(spark, csv_path, schema, line_end)
    write_parquet(df, parquet_path, replace=True)
    return spark.read.schema(df.schema).parquet(parquet_path)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``raw_record`` into a ``status`` and, for ``"ok"`` rows, four typed columns.

    Other rows have status ``"header"`` or ``"malformed"``. Records are validated with a regex
    because ``from_csv`` would silently repair unescaped quotes and padded numbers. Numeric fields
    cannot contain semicolons, so the text is everything between the second and last semicolon.
    """
    raw = F.col("raw_record")
    validated_df = records.withColumn(
        "_record", F.when(raw.rlike(_RECORD_PATTERN), raw)
    )
    prefix = F.substring_index("_record", ";", 2)
    suffix = F.substring_index("_record", ";", -1)
    text_length = F.length("_record") - F.length(prefix) - F.length(suffix) - 2
    numeric_fields = {
        "answer_id": F.substring_index(prefix, ";", 1),
        "thread_id": F.substring_index(prefix, ";", -1),
        "votes": suffix,
    }
    fields_df = validated_df.withColumns(
        {
            name: F.nullif(F.btrim(field, F.lit('"')), F.lit(""))
            for name, field in numeric_fields.items()
        }
        | {"text": F.substr("_record", F.length(prefix) + 2, text_length)}
    )

    is_valid = F.col("_record").isNotNull()
    for name in numeric_fields:
        is_valid &= F.col(name).isNull() | F.col(name).try_cast("bigint").isNotNull()
    status = F.when(raw == HEADER, "header").when(is_valid, "ok").otherwise("malformed")
    values = {name: F.col(name).try_cast("bigint") for name in numeric_fields}
    values["text"] = _unquote(F.col("text"))
    return fields_df.withColumn("status", status).select(
        *records.columns,
        "status",
        *(
            F.when(F.col("status") == "ok", values[name]).alias(name)
            for name in HEADER.split(";")
        ),
    )


def import_records(records: DataFrame, path: str) -> DataFrame:
    """Parse records and write them to ``path`` in one pass, then return the written data.

    The ``status=ok`` partition is the Parquet corpus. Invalid records are quarantined in
    ``status=malformed``, the only partition that retains ``raw_record``.
    """
    malformed_record = F.when(F.col("status") == "malformed", F.col("raw_record"))
    parsed_df = parse_records(records).withColumn("raw_record", malformed_record)
    return save_and_reload(parsed_df, path, partition_by=["status"])


def _cast_field(field: StructField) -> Column:
    """Cast a string column to its declared type. Empty strings become null for non-string types."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    error_message = F.format_string(f"'%s' does not fit the type of {field.name}", text)
    cast_error = F.when(text != "", F.raise_error(error_message))
    return F.coalesce(text.try_cast(field.dataType), cast_error).alias(field.name)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
