"""Parse lines of the CSV export files into typed raw rows, with a quarantine.

Works on a DataFrame of lines (``file_name``, ``line_no``, ``line``), so the
parse is a per-row projection that runs wherever the lines are, with no
shuffle. Every line ends up exactly one of: skipped (header, repeated header,
blank), good (a typed row) or quarantined with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The five columns of the raw people list, as the export header names them.
RAW_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("gender", IntegerType()),
    StructField("known_for_department", StringType()),
    StructField("original_name", StringType()),
    StructField("popularity", DoubleType()),
])
HEADER = ",".join(f.name for f in RAW_SCHEMA.fields)

# Possessive repeats (*+) never step back, so fields and lines of any length parse without recursion.
_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'[^",][^,]*'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# A line whose quoting is sound: fields separated by commas, each quoted field
# closed and followed by a comma or the end.
_SOUND_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# One field and its separator; run over the line with a comma appended.
_FIELD_AND_COMMA = rf"({_QUOTED}|{_UNQUOTED}|),"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

REASONS = ("bad_quoting", "field_count", "bad_gender", "bad_popularity")


def _unquote(f: Column) -> Column:
    body = F.when(f.startswith('"'),
                  F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(body == "", F.lit(None).cast("string")).otherwise(body)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line: ``status`` is skipped, good or bad; good lines carry the typed fields.

    Rules: line 1 of a file is its header (a leading byte-order mark is
    ignored there); one trailing carriage return is dropped from every line;
    blank lines and lines equal to the header are skipped. A good line has
    sound quoting, exactly five fields, an integer or empty gender and a
    decimal or empty popularity. Unquoted text is kept exactly, spaces
    included; a field empty after unquoting is NULL.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    c = lines.withColumn("_t", text)
    c = c.withColumn("_skip", (F.col("line_no") == 1) | (F.col("_t") == "") | (F.col("_t") == F.lit(HEADER)))
    c = c.withColumn("_sound", F.col("_t").rlike(_SOUND_LINE))
    fields = F.regexp_extract_all(F.concat(F.col("_t"), F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)
    # Fields are unquoted as one array; single values are then plain element reads.
    c = c.withColumn("_fields", F.when(F.col("_sound") & ~F.col("_skip"), F.transform(fields, _unquote)))
    c = c.select("*", *[F.get(F.col("_fields"), i).alias(f"_v{i}") for i in range(5)])
    gender_ok = F.col("_v1").isNull() | (F.col("_v1").rlike(_INTEGER) & F.col("_v1").try_cast("int").isNotNull())
    pop_ok = F.col("_v4").isNull() | F.col("_v4").rlike(_DECIMAL)
    c = c.withColumn("reason", F.when(F.col("_skip"), F.lit(None))
                     .when(~F.col("_sound"), F.lit("bad_quoting"))
                     .when(F.size("_fields") != 5, F.lit("field_count"))
                     .when(~gender_ok, F.lit("bad_gender"))
                     .when(~pop_ok, F.lit("bad_popularity")))
    c = c.withColumn("status", F.when(F.col("_skip"), "skipped").when(F.col("reason").isNull(), "good")
                     .otherwise("bad"))
    return c.select(
        *[col for col in lines.columns],
        "status",
        "reason",
        F.col("_v0").alias("name"),
        F.col("_v1").try_cast("int").alias("gender"),
        F.col("_v2").alias("known_for_department"),
        F.col("_v3").alias("original_name"),
        F.col("_v4").try_cast("double").alias("popularity"),
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the good lines, keyed by (file_name, line_no)."""
    return classified.where(F.col("status") == "good").select(
        "file_name", "line_no", *[f.name for f in RAW_SCHEMA.fields])


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines, exactly as given, with the first rule each breaks."""
    cols = [c for c in ("line_id", "file_name", "line_no", "line") if c in classified.columns]
    return classified.where(F.col("status") == "bad").select(*cols, "reason")


def file_lines(files: DataFrame, path_col: str = "path", content_col: str = "value") -> DataFrame:
    """Split whole-file text rows into (file_name, line_no, line), line numbers from 1.

    Lines end at ``\\n``; a carriage return before it stays on the line and is
    dropped by :func:`classify_lines`. Each export file is small (a bounded
    number of lines), so one file per row is a sound unit of work.
    """
    parts = F.split(F.col(content_col), "\n", -1)
    # A final line feed ends the last line rather than starting an empty one.
    parts = F.when(F.col(content_col).endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    name = F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)
    return files.select(name.alias("file_name"), F.posexplode(parts).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
