"""CSV parsing of text that is already in a table, one line per row.

Exports sometimes arrive as lines (``file_name``, ``line_no``, ``line``)
rather than as files.  These readers give the same results as the CSV file
readers -- positional strings, header names, declared types, inferred types
-- but tokenize in the JVM with regular expressions, so the work is spread
over the cluster with no Python in the hot path.

Splitting rules: fields are separated by commas outside double quotes; a
quoted field loses its surrounding quotes and a doubled quote inside it
becomes one quote; an empty field, quoted or not, is NULL.  A trailing
carriage return is dropped, and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import strict_integer, utc_instant

# Column names and declared types of the people export, in file order.
PEOPLE_SCHEMA = (
    ("id", "bigint"),
    ("firstname", "string"),
    ("middlename", "string"),
    ("lastname", "string"),
    ("gender", "string"),
    ("birthdate", "timestamp"),
    ("ssn", "string"),
    ("salary", "int"),
)
PEOPLE_COLUMNS = [name for name, _ in PEOPLE_SCHEMA]

# One field after a comma: a quoted run (doubled quotes allowed) that ends at
# a comma or the end of the line, or else any text up to the next comma.  The
# possessive runs keep the matcher's stack flat on very long fields.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def strip_cr(line="line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def raw_fields(line: Column) -> Column:
    """Array of the raw fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def field_values(line: Column) -> Column:
    """Array of field values: unquoted, with empty fields as NULL."""
    return F.transform(raw_fields(line), lambda x: F.nullif(
        F.when((F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
               F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x), F.lit("")))


def text_lines(lines: DataFrame, include_header: bool, line="line",
               line_no="line_no") -> DataFrame:
    """Non-blank lines with the carriage return dropped, as ``_text``;
    line 1 of each file is kept only when ``include_header``."""
    out = lines.withColumn("_text", strip_cr(line)).filter(F.col("_text") != "")
    if not include_header:
        out = out.filter(F.col(line_no) != 1)
    return out


def positional(lines: DataFrame, width: int = 8, prefix: str = "_c") -> DataFrame:
    """No header, no schema: every non-blank line, header lines included, as
    string columns ``_c0`` ... by position; missing fields are NULL and extra
    fields are ignored."""
    rows = text_lines(lines, include_header=True).select(field_values(F.col("_text")).alias("_f"))
    return rows.select(*[F.get("_f", i).alias(f"{prefix}{i}") for i in range(width)])


def header_strings(lines: DataFrame, names: list[str]) -> DataFrame:
    """Line 1 of each file names the columns and is not a row; every column
    stays text."""
    rows = text_lines(lines, include_header=False).select(field_values(F.col("_text")).alias("_f"))
    return rows.select(*[F.get("_f", i).alias(n) for i, n in enumerate(names)])


def header_names(lines: DataFrame, line="line", line_no="line_no") -> list[str]:
    """Column names from the header lines, which must agree across files.

    Only the distinct header lines reach the driver, normally exactly one.
    """
    heads = (lines.filter(F.col(line_no) == 1)
             .select(field_values(strip_cr(line)).alias("h"))
             .distinct().limit(2).collect())
    if len(heads) != 1:
        raise ValueError(f"expected one header shared by all files, found {len(heads)}")
    return list(heads[0]["h"])


def _typed(values: Column, index: int, type_name: str) -> Column:
    raw = F.get(values, index)
    if type_name in ("bigint", "int"):
        return strict_integer(raw, type_name)
    if type_name == "timestamp":
        return utc_instant(raw)
    return raw


def typed(lines: DataFrame, schema=PEOPLE_SCHEMA, keep=()) -> DataFrame:
    """Data lines with declared types by position.

    Integers take an optional minus and digits within range; timestamps
    take ``YYYY-MM-DDTHH:MM:SS[.f]Z`` or a bare date at midnight UTC; any
    other value is NULL.  Text is kept exactly.  ``keep`` names input
    columns to carry along (for example ``file_name``).
    """
    rows = text_lines(lines, include_header=False).select(
        *keep, field_values(F.col("_text")).alias("_f"))
    return rows.select(*keep, *[_typed(F.col("_f"), i, t).alias(n)
                                for i, (n, t) in enumerate(schema)])


def classify(lines: DataFrame, schema=PEOPLE_SCHEMA, checked=("id", "birthdate", "salary"),
             file_name="file_name", line_no="line_no") -> DataFrame:
    """Every data line with its typed values and a ``reason`` it cannot be
    accepted (NULL when it can): ``field_count`` when the number of fields
    differs from the schema, else ``bad_value`` when a non-empty field in
    ``checked`` is not a valid value of its type.  A per-line test, so
    accepted rows and rejected lines split without a join."""
    width = len(schema)
    rows = text_lines(lines, include_header=False).select(
        file_name, line_no, F.col("_text").alias("line"),
        field_values(F.col("_text")).alias("_f"))
    typed_cols = [_typed(F.col("_f"), i, t).alias(n) for i, (n, t) in enumerate(schema)]
    bad = F.lit(False)
    for i, (name, type_name) in enumerate(schema):
        if name in checked:
            bad = bad | (F.get("_f", i).isNotNull() & _typed(F.col("_f"), i, type_name).isNull())
    count = F.size("_f")
    reason = F.when(count != width, F.lit("field_count")).when(bad, F.lit("bad_value"))
    return rows.select(file_name, line_no, "line", count.alias("field_count"),
                       reason.alias("reason"), *typed_cols)


def rejects(lines: DataFrame, schema=PEOPLE_SCHEMA, checked=("id", "birthdate", "salary"),
            file_name="file_name", line_no="line_no") -> DataFrame:
    """Data lines that do not fit the declared schema: ``file_name``,
    ``line_no``, ``line`` (carriage return dropped), ``field_count`` and
    ``reason`` (see ``classify``)."""
    return (classify(lines, schema, checked, file_name, line_no)
            .filter(F.col("reason").isNotNull())
            .select(file_name, line_no, "line", "field_count", "reason"))


_INFER_ORDER = ("int", "bigint", "double", "timestamp", "string")


def infer_types(strings: DataFrame) -> DataFrame:
    """Give each string column the narrowest type all its values fit:
    int, bigint, double, timestamp, else string.  One aggregate pass decides
    (one small row reaches the driver), then the columns are cast."""
    checks = []
    for c in strings.columns:
        v = F.col(c)
        checks += [
            F.bool_and(v.isNull() | strict_integer(v, "int").isNotNull()).alias(f"{c}|int"),
            F.bool_and(v.isNull() | strict_integer(v, "bigint").isNotNull()).alias(f"{c}|bigint"),
            F.bool_and(v.isNull() | (v.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")
                                     & v.try_cast("double").isNotNull())).alias(f"{c}|double"),
            F.bool_and(v.isNull() | utc_instant(v).isNotNull()).alias(f"{c}|timestamp"),
        ]
    checks += [F.count(c).alias(f"{c}|n") for c in strings.columns]
    flags = strings.agg(*checks).first().asDict()
    out = []
    for c in strings.columns:
        chosen = "string"
        # A column with no values at all stays text.
        for t in _INFER_ORDER[:-1] if flags[f"{c}|n"] else ():
            if flags.get(f"{c}|{t}"):
                chosen = t
                break
        v = F.col(c)
        if chosen in ("int", "bigint"):
            out.append(strict_integer(v, chosen).alias(c))
        elif chosen == "double":
            out.append(v.try_cast("double").alias(c))
        elif chosen == "timestamp":
            out.append(utc_instant(v).alias(c))
        else:
            out.append(v.alias(c))
    return strings.select(*out)
