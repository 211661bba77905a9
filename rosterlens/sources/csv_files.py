"""Semicolon-separated text files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Null marker handed to the CSV parser on read; the parser reports an unquoted
#: empty field with it, which keeps nulls apart from quoted empty strings.
_NULL_MARK = "\u0000"


def write_semicolon_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 text, ``;`` between fields, a header line.

    A null is written as an empty field and an empty string as ``""``; text
    holding ``;``, quotes or line breaks is quoted. An existing ``path`` is an
    error unless ``mode`` says otherwise (for example ``"overwrite"``).
    """
    (
        df.write.mode(mode)
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_semicolon_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``;``-separated UTF-8 files with a header, using a declared schema.

    An unquoted empty field is null and a quoted empty field (``""``) is the
    empty string, as :func:`write_semicolon_csv` writes them.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
