"""Text cleaning and typed parsing of hand-typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three room categories, as stored.
ROOM_TYPES = ("Estandar", "Deluxe", "Economica")

# The five meal and dietary preferences, as stored.
MEAL_PREFERENCES = ("Ninguna", "Vegetariano", "Vegano", "Sin gluten", "Sin lácteos")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Strip the value and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def collapse_spaces(c: Column) -> Column:
    """Strip surrounding spaces and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.regexp_replace(c, r"^ +| +$", ""), r" {2,}", " ")


# Accented lower-case vowels (and n with tilde) with their plain letters, for
# accent-insensitive keys. Combining marks of decomposed text are removed first.
ACCENTED = "áéíóúàèìòùäëïöüâêîôûñ"
UNACCENTED = "aeiouaeiouaeiouaeioun"


def _first_match(key: Column, candidates: tuple[str, ...], keys: tuple[str, ...], fallback: Column) -> Column:
    """The candidate whose key equals ``key``, else ``fallback``."""
    expr = None
    for candidate, candidate_key in zip(candidates, keys):
        cond = key == F.lit(candidate_key)
        expr = F.when(cond, F.lit(candidate)) if expr is None else expr.when(cond, F.lit(candidate))
    return expr.otherwise(fallback)


def accent_free_key(c: Column) -> Column:
    """Lower-case key without accents or white space: ``" Econo\u0301mica "``
    and ``"ECONÓMICA"`` both give ``"economica"``."""
    bare = F.lower(F.regexp_replace(c, r"[\s\p{M}]+", ""))
    return F.translate(bare, ACCENTED, UNACCENTED)


def composed_lower_key(c: Column) -> Column:
    """Lower-case key in which the decomposed accented letters of Spanish text
    are composed, so NFD and NFC spellings give the same key."""
    key = F.lower(c)
    for base, mark, composed in (("a", "\u0301", "á"), ("e", "\u0301", "é"), ("i", "\u0301", "í"),
                                 ("o", "\u0301", "ó"), ("u", "\u0301", "ú"), ("n", "\u0303", "ñ"),
                                 ("u", "\u0308", "ü")):
        key = F.replace(key, F.lit(base + mark), F.lit(composed))
    return key


def canonical_room_type(c: Column) -> Column:
    """Estandar, Deluxe or Economica when the value equals one of them ignoring
    case, accents and every space; otherwise the value stripped; NULL stays NULL."""
    return _first_match(accent_free_key(c), ROOM_TYPES, tuple(t.lower() for t in ROOM_TYPES), strip_ws(c))


def canonical_meal_preference(c: Column) -> Column:
    """One of the five preferences when the value, with white space collapsed,
    equals it ignoring case and Unicode normalisation form (accents still
    count); otherwise the collapsed value; NULL stays NULL."""
    collapsed = collapse_ws(c)
    return _first_match(composed_lower_key(collapsed), MEAL_PREFERENCES,
                        tuple(p.lower() for p in MEAL_PREFERENCES), collapsed)


def parse_long(c: Column) -> Column:
    """An optionally signed run of digits as bigint; anything else is NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def parse_iso_date(c: Column) -> Column:
    """A yyyy-MM-dd value that names a real calendar day, else NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def parse_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """A plain decimal number (dot separator, optional sign and exponent) as a decimal; text
    such as ``12,50`` or ``abc`` gives NULL."""
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast(f"decimal({precision},{scale})"))


def parse_flag(c: Column) -> Column:
    """``true``/``false`` in any case, surrounding white space ignored, else NULL."""
    lowered = F.lower(strip_ws(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def parse_json_object(c: Column, schema: str) -> Column:
    """A text that is one JSON object, as a struct of ``schema``; else NULL. Text
    before or after the object, a second object and single quotes don't pass."""
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, x[0]))[0]
