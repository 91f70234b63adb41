"""CSV sink and source that round-trip free text exactly.

Quotes are doubled inside quoted fields (RFC 4180), fields with separators,
quotes or line breaks are quoted, leading and trailing white space is kept,
NULL is an empty unquoted field and the empty string is ``""``. Reading
uses an explicit schema and multi-line parsing. Multi-line CSV files cannot
be split, so writers should produce many moderate files rather than one big
one; Spark writes one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# NULL is written as an empty unquoted field and the empty string as "".
WRITE_ONLY = {"nullValue": "", "emptyValue": '""'}

# The reader turns an empty unquoted field into NULL by itself. Its
# nullValue must differ from "", or a quoted empty field would also become
# NULL; a lone NUL character is the value it then maps to NULL instead.
READ_ONLY = {"nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files under ``path``; an existing path is an error unless ``mode`` says otherwise."""
    (df.write.mode(mode).options(**OPTIONS).options(**WRITE_ONLY)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    return (spark.read.schema(schema).options(**OPTIONS).options(**READ_ONLY).option("sep", sep)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = " ") -> DataFrame:
    """Headerless delimited text with given column names and types."""
    return spark.read.schema(schema).option("header", "false").option("sep", sep) \
        .option("mode", "FAILFAST").csv(path)
