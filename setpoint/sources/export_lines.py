"""Typed reading of match export files held as lines, with a quarantine side output.

An export file is a header line followed by comma-separated records in the
declared 44-column order, quoted with ``"`` (doubled inside) only where a
field holds a comma or a quote.  Input is a DataFrame of lines
``(file_name, line_no, line)``; ``read_export_lines`` builds one from files.

The check is strict where Spark's CSV reader is lenient:

* a file whose line 1 is not exactly the declared header is rejected whole
  (a swapped pair of column names would otherwise swap the data silently);
* a record must split into exactly 44 fields (an unclosed quote, or a quote
  inside an unquoted field, fails);
* an INT field must be empty or an optional '-' and digits within 32 bits
  (so '3.0', 'x', '1 ' and '2e1' fail instead of being coerced).

Lines failing a check go to the quarantine with the first failed check as
the reason; every non-empty line after the header lands in exactly one of the
two outputs.  All of it is built-in Spark expressions; the per-file header
flag is joined back by file name, which adaptive execution broadcasts at run
time when the number of files is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.schema import MATCH_FIELDS, MATCH_HEADER

# A comma outside quotes: followed by an even number of quote characters.
_FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# A field wrapped in quotes whose inner quotes are all doubled.
_QUOTED_FIELD = r'^"(?:[^"]|"")*+"$'
# A whole line of fields, each either fully quoted or free of quotes.
_ANY_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf'^{_ANY_FIELD}(?:,{_ANY_FIELD})*+$'
_INTEGER_TEXT = r"^-?[0-9]+$"

LINE_COLUMNS = ["file_name", "line_no", "line"]


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(_QUOTED_FIELD), inner).otherwise(field)


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its parsed fields and its reason (NULL when valid).

    Output: file_name, line_no, line, reason and the 44 declared columns
    (typed; NULL on rejected lines).
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_header_file"),
        (F.col("line") == F.lit(MATCH_HEADER)).alias("_header_ok"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, F.col("file_name") == F.col("_header_file"), "left")

    line = F.col("line")
    has_quote = F.instr(line, '"') > 0
    # Most lines hold no quote at all: a plain split is exact for them.  A
    # quoted line must be well formed as a whole (every quote inside a fully
    # quoted field, doubled) before the quote-aware split applies.
    raw = (
        F.when(~has_quote, F.split(line, ",", -1))
        .when(line.rlike(_WELL_QUOTED_LINE), F.split(line, _FIELD_SEPARATOR, -1))
    )
    fields = F.when(F.size(raw) == len(MATCH_FIELDS), raw)
    values = F.when(
        has_quote, F.transform(fields, lambda f: F.nullif(_unquote(f), F.lit("")))
    ).otherwise(F.transform(fields, lambda f: F.nullif(f, F.lit(""))))
    # The field values come out of a generator: filters on the reason or the
    # typed columns then stop above it instead of being pushed below, which
    # would inline the whole split into every field check they reference.
    parsed = joined.select(
        "file_name", "line_no", "line", "_header_ok",
        F.inline(F.array(F.struct(values.alias("_fields")))),
    )

    def field(i: int) -> Column:
        return F.col("_fields")[i]

    int_checks = []
    typed = []
    for i, (name, kind) in enumerate(MATCH_FIELDS):
        value = field(i)
        if kind == "INT":
            as_int = value.try_cast("int")
            int_checks.append(value.isNull() | (value.rlike(_INTEGER_TEXT) & as_int.isNotNull()))
            typed.append(as_int.alias(name))
        else:
            typed.append(value.alias(name))
    ints_ok = int_checks[0]
    for check in int_checks[1:]:
        ints_ok = ints_ok & check

    reason = (
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("header"))
        .when(F.col("_fields").isNull(), F.lit("fields"))
        .when(~ints_ok, F.lit("integer"))
    )
    return parsed.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def typed_match_records(lines: DataFrame) -> DataFrame:
    """Valid records: file_name, line_no and the 44 declared columns with their types."""
    return (
        classify_export_lines(lines)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", *[name for name, _ in MATCH_FIELDS])
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rejected non-empty data lines: file_name, line_no, the exact line and the reason."""
    return (
        classify_export_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV export files under ``path`` as (file_name, line_no, line).

    Large files are read in blocks by several tasks.  A line's number is its
    place in its block plus the lines of the blocks before it.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    return lines.join(blocks.select("file_name", "_block", shift.alias("_shift")), ["file_name", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )
