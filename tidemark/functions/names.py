"""snake_case column names, as plain Python (for DataFrame schemas) and as Spark expressions (for headers held as data).

Rule: put '_' wherever a lower-case letter or digit is followed by an upper-case
letter; lower-case; turn each run of characters other than a-z and 0-9 into '_';
strip outer '_'. A name starting with a digit gets the prefix 'col_', an empty
one becomes 'col_<position>', and within one header a name already taken gets
'_2', '_3', ... in position order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAMEL = r"(?<=[a-z0-9])(?=[A-Z])"
_OTHER = r"[^a-z0-9]+"
_OUTER = r"^_+|_+$"


def snake_name(header: str, position: int) -> str:
    """Normalize one header field (``position`` counts from 1)."""
    name = re.sub(_CAMEL, "_", header).lower()
    name = re.sub(_OTHER, "_", name)
    name = re.sub(_OUTER, "", name)
    if not name:
        return f"col_{position}"
    if name[0].isdigit():
        return f"col_{name}"
    return name


def settle_collisions(names: list[str]) -> list[str]:
    """Give the second, third, ... use of a name the first free suffix of '_2', '_3', ...; all names end up different."""
    out: list[str] = []
    for name in names:
        free = (f"{name}_{k}" for k in range(2, len(out) + 3) if f"{name}_{k}" not in out)
        out.append(next(free) if name in out else name)
    return out


def normalize_names(headers: list[str]) -> list[str]:
    """Normalize a whole header, collisions settled."""
    return settle_collisions([snake_name(h, i + 1) for i, h in enumerate(headers)])


def snake_name_expr(header: Column, position: Column) -> Column:
    """Spark version of :func:`snake_name`."""
    name = F.regexp_replace(F.lower(F.regexp_replace(header, _CAMEL, "_")), _OTHER, "_")
    name = F.regexp_replace(name, _OUTER, "")
    return (F.when(name == "", F.concat(F.lit("col_"), position.cast("string")))
            .when(name.rlike("^[0-9]"), F.concat(F.lit("col_"), name))
            .otherwise(name))


def normalize_names_expr(headers: Column) -> Column:
    """Spark version of :func:`normalize_names` over an ``array<string>`` header."""
    base = F.transform(headers, lambda h, i: snake_name_expr(h, i + 1))

    def settled(out: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(out) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.get(F.filter(numbered, lambda x: ~F.array_contains(out, x)), F.lit(0))
        return F.concat(out, F.array(F.when(F.array_contains(out, name), free).otherwise(name)))

    return F.aggregate(base, F.array().cast("array<string>"), settled)
