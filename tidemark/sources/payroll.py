"""Payroll CSV files held as records: one row per CSV record (file_id, line_no, raw bytes).

Record 1 of a file is its header. Parsing runs entirely in Spark expressions:
bytes are decoded (invalid UTF-8 repaired), the record's final carriage return
is dropped, fields are split by a CSV field pattern (quotes removed, doubled
quotes undone), and fields are bound by *name* to the file's normalized
header, so files that spell, order or extend their headers differently still
line up. Everything is a narrow projection plus one broadcast (size-checked)
join to the per-file header table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import types as TY
from tidemark.functions.names import normalize_names_expr
from tidemark.functions.text import (MISSING_TOKENS, clean_text, csv_fields, decode_utf8,
                                     null_missing_tokens, repair_utf8, strip_final_cr)
from tidemark.operators.joins import lookup_join
from tidemark.session import materialize

# The payroll table's columns and types, in table order.
PAYROLL_SPEC = [
    ("pay_id", "bigint"), ("employee_id", "bigint"), ("badge_no", "string"), ("amount", "decimal(38,3)"),
    ("fx_rate", "double"), ("pay_date", "date"), ("processed_at", "timestamp_ntz"), ("approved", "boolean"),
    ("note", "string"),
]

# Normalized column names the profiling reader exposes for payroll files.
SCAN_COLUMNS = ["pay_id", "employee_id", "employee_id_2", "badge_no", "badge", "amount", "fx_rate", "pay_date",
                "processed_at", "approved", "is_approved", "note", "notes_comments", "cost_centre"]


def spec_columns(spec: list[tuple[str, str]]) -> list[str]:
    return [c for c, _ in spec]


def repair_records(records: DataFrame) -> DataFrame:
    """Every record's bytes as text, each invalid byte (and any U+FFFD) replaced by '?'."""
    return records.select("file_id", "line_no", repair_utf8("raw").alias("text"))


def parse_records(records: DataFrame, repaired: bool = True) -> DataFrame:
    """Split raw records into fields: file_id, line_no, raw, fields.

    The loader's view has '?' for each invalid byte (``repaired``), the profiling reader's U+FFFD for each broken
    character. Input that already has ``fields`` is passed through.
    """
    if "fields" in records.columns:
        return records
    text = repair_utf8("raw") if repaired else decode_utf8("raw")
    texts = records.select("file_id", "line_no", "raw", text.alias("text")).withColumn("text", strip_final_cr(F.col("text")))
    return texts.select("file_id", "line_no", "raw", csv_fields(F.col("text")).alias("fields"))


def headers(records: DataFrame) -> DataFrame:
    """Per file: the header fields as written and their normalized names."""
    head = parse_records(records.where(F.col("line_no") == 1)).select("file_id", F.col("fields").alias("header"))
    return head.select("file_id", "header", normalize_names_expr(F.col("header")).alias("names"))


def normalized_header(records: DataFrame) -> DataFrame:
    """One row per file and header field: position (from 1), header text and column name."""
    h = headers(records)
    return h.select("file_id", F.inline(F.transform("names", lambda n, i: F.struct(
        (i + 1).cast("int").alias("position"), F.get(F.col("header"), i).alias("header"), n.alias("column_name")))))


def file_count(records: DataFrame) -> int:
    """Number of files (header records); it bounds every per-file table."""
    return records.where(F.col("line_no") == 1).count()


def bound_records(records: DataFrame, repaired: bool = True, files: int | None = None) -> DataFrame:
    """Data records (line_no > 1) joined to their file's header.

    Columns: file_id, line_no, raw, fields (array<string>), names (the file's
    normalized header), field_count_ok, and ``values``: a map from column name
    to field text (NULL for fields a short record lacks). ``repaired`` as in
    :func:`parse_records`.
    """
    data = parse_records(records.where(F.col("line_no") > 1), repaired).select("file_id", "line_no", "raw", "fields")
    joined = lookup_join(data, headers(records).select("file_id", "names"), ["file_id"], "inner",
                         salt_cols=["line_no"])
    values = F.map_from_entries(F.transform("names", lambda n, i: F.struct(
        n.alias("key"), F.try_element_at(F.col("fields"), (i + 1).cast("int")).alias("value"))))
    bound = materialized(joined.select("file_id", "line_no", "raw", "fields", "names",
                                       (F.size("fields") == F.size("names")).alias("field_count_ok")))
    # outside the materialized row, so that the map is made only for callers that read it
    return bound.withColumn("values", values)


def field(name: str) -> Column:
    """The text of field ``name`` in a bound record (NULL when the file has no such column or the record ends before it)."""
    return F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int"))


def scan_text(value: Column) -> Column:
    """The profiling reader's view of a field: empty and missing-value tokens are NULL, text otherwise exact."""
    return null_missing_tokens(value)


def load_text(value: Column, data_type: str) -> Column:
    """The loader's view: trailing white space removed, empty NULL, and tokens NULL outside string columns."""
    cleaned = clean_text(value)
    return cleaned if data_type == "string" else null_missing_tokens(cleaned)


def scan_csv(records: DataFrame, columns: list[str] = SCAN_COLUMNS) -> DataFrame:
    """Every data record with its fields under their normalized header names, as text."""
    b = bound_records(records, repaired=False)
    return b.select("file_id", "line_no", *[scan_text(field(c)).alias(c) for c in columns])


def typed_records(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC,
                  files: int | None = None) -> DataFrame:
    """Data records converted to the spec: file_id, line_no, the typed columns, bad_columns,
    plus raw, field_count_ok and the file's names for the callers that need them.

    The work is staged as field text, cleaned text and typed value, each step
    a projection over the previous step's columns, so no expression is
    repeated inside another.
    """
    b = bound_records(records, files=files)
    keep = ["file_id", "line_no", "raw", "field_count_ok", "names"]
    fields = b.select(*keep, *[field(c).alias(f"__f_{c}") for c, _ in spec])
    cleaned = fields.select(*keep, *[clean_text(f"__f_{c}").alias(f"__c_{c}") for c, _ in spec])
    texts = cleaned.select(*keep, *[(F.col(f"__c_{c}") if t == "string" else null_missing_tokens(f"__c_{c}")).alias(f"__t_{c}") for c, t in spec])
    typed = texts.select(*keep, *[F.col(f"__t_{c}") for c, _ in spec],
                         *[TY.convert(F.col(f"__t_{c}"), t).alias(c) for c, t in spec])
    failed = [F.when(F.col(f"__t_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c, t in spec if t != "string"]
    bad = F.array_sort(F.filter(F.array(*failed), lambda x: x.isNotNull())) if failed else F.array().cast("array<string>")
    out = typed.select("file_id", "line_no", *[F.col(c) for c, _ in spec],
                       bad.alias("bad_columns"), "raw", "field_count_ok", "names")
    return materialized(out)


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, with later filters and projections kept from re-expanding the columns' expressions.

    Spark pushes a filter on a derived column down by substituting the
    column's whole expression; for the per-field parsing and conversion that
    would repeat the parse in every predicate. Passing the row through a
    one-element ``inline`` (a generator, which predicates do not cross) keeps
    each value computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def apply_schema(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC) -> DataFrame:
    """Typed spec columns per data record with the sorted names of fields that did not convert."""
    return typed_records(records, spec).select("file_id", "line_no", *spec_columns(spec), "bad_columns")


def quarantine_bad_records(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC) -> DataFrame:
    """Records that cannot load: wrong field count ('field_count', wins) or a spec value that does not convert."""
    return bad_records(typed_records(records, spec))


def bad_records(typed: DataFrame) -> DataFrame:
    """The records of :func:`typed_records` that cannot load, with the reason and the raw bytes."""
    reason = (F.when(~F.col("field_count_ok"), F.lit("field_count"))
              .when(F.size("bad_columns") > 0, F.lit("bad_value")))
    return typed.select("file_id", "line_no", reason.alias("reason"),
                    F.when(F.col("field_count_ok"), F.col("bad_columns"))
                    .otherwise(F.array().cast("array<string>")).alias("bad_columns"), "raw") \
        .where(F.col("reason").isNotNull())


def file_verdicts(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC,
                  files: int | None = None, typed: DataFrame | None = None) -> DataFrame:
    """Per payroll file: whether it can load under ``spec``, and the first reason when not.

    A file loads when its normalized header names equal the spec's set, every
    record has the header's field count and every non-NULL value converts.
    """
    wanted = F.array_sort(F.array(*[F.lit(c) for c in spec_columns(spec)]))
    head = headers(records).select("file_id", (F.array_sort("names") == wanted).alias("header_ok"),
                                   F.array_join(F.array_sort(F.array_except("names", wanted)), ",").alias("extra"),
                                   F.array_join(F.array_sort(F.array_except(wanted, "names")), ",").alias("missing"))
    t = typed if typed is not None else typed_records(records, spec, files)
    per_file = t.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.count_if(~F.col("field_count_ok")).alias("short_or_long"),
        F.min(F.when(~F.col("field_count_ok"), F.col("line_no"))).alias("first_bad_count_line"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("field_count_ok"), F.col("bad_columns"))))))
        .alias("bad_columns"))
    v = head.join(per_file, "file_id", "left")
    ok = F.col("header_ok") & (F.coalesce(F.col("short_or_long"), F.lit(0)) == 0) & \
        (F.coalesce(F.size("bad_columns"), F.lit(0)) <= 0)
    reason = (F.when(~F.col("header_ok"), F.concat(F.lit("header differs: missing ["), F.col("missing"),
                                                    F.lit("] extra ["), F.col("extra"), F.lit("]")))
              .when(F.coalesce(F.col("short_or_long"), F.lit(0)) > 0,
                    F.concat(F.lit("wrong field count at record "), F.col("first_bad_count_line").cast("string")))
              .when(F.size("bad_columns") > 0, F.concat(F.lit("values do not convert in "),
                                                         F.array_join("bad_columns", ","))))
    return v.select("file_id", ok.alias("loads"), F.coalesce(F.col("data_records"), F.lit(0)).alias("data_records"),
                    reason.alias("reason"))


def load_staging(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC) -> DataFrame:
    """Typed data records of every file that loads as a whole (see :func:`file_verdicts`)."""
    t = materialize(typed_records(records, spec))
    return loading_records(t, file_verdicts(records, spec, typed=t), spec)


def loading_records(typed: DataFrame, verdicts: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC) -> DataFrame:
    """The typed records of the files that load."""
    good = verdicts.where(F.col("loads")).select("file_id")
    return lookup_join(typed, good, ["file_id"], "left_semi", salt_cols=["line_no"]) \
        .select("file_id", "line_no", *spec_columns(spec))


def type_conformance_report(records: DataFrame, spec: list[tuple[str, str]] = PAYROLL_SPEC) -> DataFrame:
    """Per file and spec column the header has: non-NULL values and those that do not convert."""
    b = bound_records(records)
    cells = []
    for c, t in spec:
        text = load_text(field(c), t)
        cells.append(F.struct(F.lit(c).alias("column_name"), F.array_contains("names", F.lit(c)).alias("present"),
                              text.isNotNull().alias("non_null"),
                              (text.isNotNull() & TY.convert(text, t).isNull()).alias("failed")))
    long = b.select("file_id", F.inline(F.array(*cells))).where(F.col("present"))
    per = long.groupBy("file_id", "column_name").agg(F.count_if("non_null").cast("bigint").alias("non_null"),
                                                      F.count_if("failed").cast("bigint").alias("failed"))
    # Files with a header but no data records still report their columns with zero counts.
    spec_names = F.array(*[F.lit(c) for c in spec_columns(spec)])
    present = headers(records).select("file_id", F.explode(F.array_intersect("names", spec_names)).alias("column_name"))
    return present.join(per, ["file_id", "column_name"], "left").select(
        "file_id", "column_name", F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"))


def schema_drift_check(records: DataFrame, table_columns: list[str] | None = None) -> DataFrame:
    """Per file: table columns it lacks, extra columns, whether shared columns keep table order, compatibility."""
    table_columns = table_columns or spec_columns(PAYROLL_SPEC)
    table = F.array(*[F.lit(c) for c in table_columns])
    h = headers(records)
    shared = F.filter("names", lambda n: F.array_contains(table, n))
    in_table_order = F.filter(table, lambda n: F.array_contains(F.col("names"), n))
    missing = F.array_sort(F.array_except(table, "names"))
    extra = F.array_sort(F.array_except("names", table))
    return h.select("file_id", missing.alias("missing_columns"), extra.alias("extra_columns"),
                    (shared == in_table_order).alias("same_order"),
                    ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("compatible"))


def long_fields(records: DataFrame, mode: str = "load", files: int | None = None) -> DataFrame:
    """One row per data record and header field: file_id, line_no, position, column_name, value.

    ``mode`` 'load' cleans as the loader does (bytes '?', trailing white space
    removed, empty NULL) and also nulls the missing-value tokens, as type
    inference wants; 'scan' reads as the profiling reader does.
    """
    b = bound_records(records, repaired=mode == "load", files=files)
    def value(i):
        v = F.try_element_at(F.col("fields"), (i + 1).cast("int"))
        return null_missing_tokens(clean_text(v)) if mode == "load" else scan_text(v)
    return b.select("file_id", "line_no", F.inline(F.transform("names", lambda n, i: F.struct(
        (i + 1).cast("int").alias("position"), n.alias("column_name"), value(i).alias("value")))))


def record_values(records: DataFrame, mode: str = "scan", files: int | None = None) -> DataFrame:
    """One row per data record: file_id, line_no and its field values (aligned to the header) as an array."""
    b = bound_records(records, repaired=mode == "load", files=files)
    def value(i):
        v = F.try_element_at(F.col("fields"), (i + 1).cast("int"))
        return null_missing_tokens(clean_text(v)) if mode == "load" else scan_text(v)
    return b.select("file_id", "line_no", "names",
                    F.transform("names", lambda n, i: value(i)).alias("vals"))


__all__ = [
    "PAYROLL_SPEC", "SCAN_COLUMNS", "MISSING_TOKENS", "apply_schema", "bad_records", "bound_records", "file_verdicts", "headers",
    "load_staging", "loading_records", "long_fields", "normalized_header", "quarantine_bad_records", "record_values",
    "repair_records", "scan_csv", "schema_drift_check", "type_conformance_report", "typed_records",
]
