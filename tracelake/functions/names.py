"""Name normalisation and name-based rules, as Spark column expressions.

All of it is plain Catalyst expressions (regex, lower, when chains), so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space in the Unicode sense (Java's UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def norm(c) -> Column:
    """Canonical object name: white space trimmed at both ends, then lower-cased."""
    return F.lower(strip_ws(c))


def norm_list(c) -> Column:
    """Distinct, sorted, normalised names of an array; nulls and empty names dropped."""
    items = F.transform(F.coalesce(col_of(c), F.array().cast("array<string>")), norm)
    items = F.filter(items, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_sort(F.array_distinct(items))


def business_name(c) -> Column:
    """Business-object name test: starts with 'od' or 'xtmp' and one more character, any case.

    This is the catalog filter ``LIKE 'od_%' OR LIKE 'XTMP_%'`` of a
    case-insensitive collation, where ``_`` matches any single character.
    """
    return F.lower(col_of(c)).rlike(r"(?s)^(od|xtmp).")


def object_type_is(c, code: str) -> Column:
    """Catalog object type test; types are padded to two characters ('P ', 'U ')."""
    return F.trim(col_of(c)) == F.lit(code)


def first_match(c, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label of the first rule with a keyword contained in ``c``; ``default`` otherwise."""
    value = col_of(c)
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = value.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Table category by name, first match wins (tested on the lower-cased name).
TABLE_CATEGORY_RULES = [
    ("Temporal (XTMP)", ["xtmp", "#"]),
    ("Operacional (OD)", ["od_"]),
    ("Dimensión", ["dim"]),
    ("Hechos", ["fact"]),
]
TABLE_CATEGORY_DEFAULT = "Otro"


def table_category(name) -> Column:
    return first_match(F.lower(col_of(name)), TABLE_CATEGORY_RULES, TABLE_CATEGORY_DEFAULT)


# Business domains by keyword, first match wins (tested on the lower-cased name).
DOMAIN_RULES = [
    ("VENTA", ["venta", "pedido", "liquidado"]),
    ("CLIENTE", ["cliente", "cartera"]),
    ("PRODUCTO", ["producto", "inventario"]),
    ("PROGRAMACION", ["programacion", "visita"]),
    ("REPORTE", ["reporte", "avance"]),
    ("TEMPORAL", ["xtmp", "tmp"]),
    ("FUERZA_VENTA", ["fuerza_venta", "vendedor", "supervisor"]),
    ("CIUDAD", ["ciudad", "ruta"]),
]
DOMAIN_DEFAULT = "OTROS"

# Keywords in procedure names that hint at external loads and at table creation.
EXTERNAL_NAME_WORDS = ["cargar", "importar"]
CREATE_NAME_WORDS = ["crear", "generar"]


def contains_any(c, words: Sequence[str]) -> Column:
    value = col_of(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | value.contains(w)
    return cond


def shorten_label(name, max_chars: int = 30) -> Column:
    """Display label: names longer than ``max_chars`` are cut and end in '...'."""
    c = col_of(name)
    return F.when(F.char_length(c) > max_chars,
                  F.concat(F.substring(c, 1, max_chars), F.lit("..."))).otherwise(c)


def file_safe(name) -> Column:
    """File-safe form: every character but ASCII letters, digits, '_' and '-' becomes '_'."""
    return F.regexp_replace(col_of(name), r"[^A-Za-z0-9_\-]", "_")
