"""CSV parsing of text held as lines: ``(source_file, line_no, line)``.

Release files are read each by its own header: line 1 of a file is its header
(a leading byte-order mark removed), every later non-blank line is a record.
Fields are comma separated; a double-quoted field may hold commas, and a doubled
quote inside it stands for one quote.  One trailing carriage return is dropped
from every line.  A record whose field count differs from its header's is set
aside (quarantined) instead of being silently misaligned.

Everything is built-in Spark: fields are found with one linear
``regexp_extract_all`` tokeniser and unquoted with a ``transform``; records are
joined to their file's header on ``source_file``.  The header side is one row
per file.  Its size is measured first (one small aggregate over the header
lines): under ``BROADCAST_LIMIT`` it is broadcast and records are parsed
where they are read, with no shuffle; beyond it both sides are shuffled into a
hash join built on the header side, and adaptive execution splits the partition
of a file holding a large share of all lines (skew join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.operators.relational import broadcast_if_small, spread

# One field per match: a comma, then either a quoted part (doubled quotes
# inside) with any text behind it, or a run of non-comma characters.  The quoted
# part never gives back what it matched, so fields may be of any length.  Lines are prefixed with one comma
# so every match is non-empty; an empty first match would make the regex engine
# step over the comma that starts the next field.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf',({_QUOTED}[^,]*|[^,]*)'
_RELEASE_LABEL = r"R[0-9]{4}Q[0-9]"

BOM = "\ufeff"


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """Array of unquoted field values of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(x: Column) -> Column:
        part = F.regexp_extract(x, f"^{_QUOTED}", 0)  # text behind the closing quote is kept as it is
        inner = F.replace(part.substr(F.lit(2), F.length(part) - 2), F.lit('""'), F.lit('"'))
        behind = x.substr(F.length(part) + 1, F.length(x))
        return F.when(x.startswith('"') & (part != ""), F.concat(inner, behind)).otherwise(x)

    return F.transform(raw, unquote)


def release_label(source_file: Column | str) -> Column:
    """The ``R<yyyy>Q<q>`` label inside a file name, NULL when there is none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    label = F.regexp_extract(c, _RELEASE_LABEL, 0)
    return F.when(label != "", label)


def tokenize(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text and field array.

    Adds ``text`` (one trailing CR dropped; BOM dropped on line 1) and
    ``fields``.  The original ``line`` is kept for quarantine reports.  Lines
    arriving in fewer partitions than the cluster's parallelism are spread
    first, since tokenising is the costly per-row step.
    """
    with_text = spread(lines).withColumn("text", _strip_one_cr(F.col("line")))
    with_text = with_text.withColumn(
        "text",
        F.when((F.col("line_no") == 1) & F.col("text").startswith(BOM),
               F.col("text").substr(F.lit(2), F.length("text")))
        .otherwise(F.col("text")),
    )
    return with_text.withColumn("fields", split_fields(F.col("text")))


def headers(tokens: DataFrame) -> DataFrame:
    """One row per file: its header field array (from line 1)."""
    return tokens.filter(F.col("line_no") == 1).select("source_file", F.col("fields").alias("header"))


def records(tokens: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Non-blank lines after line 1, joined to their file's header.

    Adds ``header``, ``n_fields`` and ``n_expected``, and for each name in
    ``columns`` its position in the file's header.  Lines of a file without a
    header line are not returned.
    """
    return join_headers(body_lines(tokens), headers(tokens), columns)


def body_lines(tokens: DataFrame) -> DataFrame:
    """Non-blank lines after line 1 (records and repeated headers alike)."""
    return tokens.filter((F.col("line_no") > 1) & (F.col("text") != ""))


def _pos_col(name: str) -> str:
    return f"_pos__{name}"


def has_position(recs: DataFrame, name: str) -> bool:
    """Whether the records carry the place of a column, found once for each file."""
    return _pos_col(name) in recs.columns


def join_headers(body: DataFrame, file_headers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Body lines with their file's header array and both field counts.

    The position of each requested column name in the header is computed on the
    header side, once per file, so records only index into their field array.
    """
    h = file_headers.select(
        "source_file", "header",
        *[F.array_position(F.col("header"), F.lit(c)).cast("int").alias(_pos_col(c)) for c in columns],
    )
    joined = body.join(broadcast_if_small(h), "source_file")
    return joined.withColumns({
        "n_fields": F.size("fields"),
        "n_expected": F.size("header"),
    })


def accepted(recs: DataFrame) -> DataFrame:
    """Records whose field count equals the header's."""
    return recs.filter(F.col("n_fields") == F.col("n_expected"))


def quarantined(recs: DataFrame) -> DataFrame:
    """Records of the wrong width, with a reason, keeping the original line."""
    return recs.filter(F.col("n_fields") != F.col("n_expected")).select(
        "source_file",
        "line_no",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.col("n_expected").cast("int").alias("n_expected"),
        F.when(F.col("n_fields") < F.col("n_expected"), F.lit("too few fields"))
        .otherwise(F.lit("too many fields")).alias("reason"),
        "line",
    )


def field_by_name(name: str, precomputed: bool = False) -> Column:
    """Value of the header field named exactly ``name`` (its first occurrence);
    NULL when the file lacks it.  With ``precomputed`` the position comes from
    the per-file column added by ``records(..., columns)``."""
    if precomputed:
        pos = F.col(_pos_col(name))
    else:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(F.col("fields"), pos))


def wide_rows(recs: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Accepted records as wide rows: each named column from the same-named header
    field, stamped with the release label of the file name."""
    return accepted(recs).select(
        release_label("source_file").alias("vintage"),
        *keep,
        *[field_by_name(c, has_position(recs, c)).alias(c) for c in columns],
    )


def long_cells(recs: DataFrame) -> DataFrame:
    """Accepted records as one row per header column: position, name and value."""
    rows = accepted(recs).select(
        "source_file", "line_no", F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("v")))
    )
    return rows.select(
        "source_file",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.h").alias("column_name"),
        F.col("col.v").alias("value"),
    )


def header_catalog(tokens: DataFrame) -> DataFrame:
    """One row per header field of each file: release label, position and name."""
    h = headers(tokens)
    return h.select(
        "source_file", release_label("source_file").alias("vintage"), F.posexplode("header")
    ).select(
        "source_file", "vintage", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col").alias("column_name"),
    )


def ingest_counts(recs: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per file."""
    ok = F.col("n_fields") == F.col("n_expected")
    return recs.groupBy("source_file").agg(
        F.count(F.when(ok, F.lit(1))).alias("n_accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("n_rejected"),
    )
