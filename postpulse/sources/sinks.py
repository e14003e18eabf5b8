"""Writing stored tables and text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.tags import encode_tag_text


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", dynamic: bool = False) -> None:
    """Store ``df`` as Parquet, optionally partitioned.

    With ``dynamic=True`` an overwrite replaces only the partitions present in
    ``df`` and leaves the rest of the table alone.
    """
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str, header: bool = True) -> None:
    """Store ``df`` as delimited text without quoting. Array columns are written
    in the ``{(a),(b)}`` form, since CSV cannot hold arrays."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(encode_tag_text(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    (df.select(*cols).write.mode("overwrite")
     .options(sep=sep, header=header, quote="", escapeQuotes=False, emptyValue="", nullValue="")
     .csv(path))


def delimited_line(df: DataFrame, sep: str) -> Column:
    """Each row as one line: columns in table order joined by ``sep``, null as an
    empty field, integers in plain decimal, doubles with enough digits to read
    back to the same value, arrays as ``{(a),(b)}``. Nothing is quoted or escaped."""
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "array":
            c = encode_tag_text(c)
        fields.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(sep, *fields)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Store prepared text lines (column ``line``) as plain text files."""
    lines.select("line").write.mode("overwrite").text(path)
