"""Column cleaning for any DataFrame: snake_case names, text cleaning, byte repair and typing by a spec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import types as TY
from tidemark.functions.names import normalize_names
from tidemark.functions.text import clean_text, null_missing_tokens, repair_utf8


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case without spaces or special characters, collisions settled."""
    return df.toDF(*normalize_names(df.columns))


def clean_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trailing white space removed from text columns (all by default), then empty text NULL."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clean_text(c) for c in cols}) if cols else df


def repair_bytes(df: DataFrame, cols: list[str], replacement: str = "?") -> DataFrame:
    """Binary columns decoded as UTF-8 text, each invalid byte replaced; no row is dropped."""
    return df.withColumns({c: repair_utf8(c, replacement) for c in cols})


def apply_schema(df: DataFrame, spec: list[tuple[str, str]], bad_column: str = "bad_columns") -> DataFrame:
    """Convert text columns to the spec's types exactly (no rounding, both date formats).

    Outside string columns the missing-value tokens count as NULL. Values that
    do not convert become NULL and their column names are listed, sorted, in
    ``bad_column``. Spec columns the input lacks are NULL; other columns are dropped.
    """
    present = set(df.columns)
    texts = df.select(*[(null_missing_tokens(clean_text(F.col(c))) if t != "string" else clean_text(F.col(c)))
                        .alias(f"__t_{c}") if c in present else F.lit(None).cast("string").alias(f"__t_{c}")
                        for c, t in spec])
    typed = texts.select("*", *[TY.convert(F.col(f"__t_{c}"), t).alias(c) for c, t in spec])
    failed = [F.when(F.col(f"__t_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c, t in spec if t != "string"]
    bad = (F.array_sort(F.filter(F.array(*failed), lambda x: x.isNotNull())) if failed
           else F.array().cast("array<string>"))
    return typed.select(*[F.col(c) for c, _ in spec], bad.alias(bad_column))
