"""Cell cleaners for raw extracts, as native column expressions.

Every raw cell arrives as text.  These expressions run inside Spark's
generated code over whole columns; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mean "missing" in the raw extracts, compared case-insensitively.
NULL_WORDS = ("nan", "none", "nat")

# White space of any Unicode kind (every character Python's str.isspace
# accepts, the no-break space included), trimmed from both ends of a cell.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Fallback labels of the property types, by type code.
TYPE_LABELS = {
    1: "Maison",
    2: "Appartement",
    3: "Dépendance",
    4: "Local industriel et commercial ou assimilé",
}
UNKNOWN_TYPE_LABEL = "Non renseigné"


def _col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_space(value) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(_col(value), F.lit(WHITE_SPACE))


def _strip_cell(name: str) -> Column:
    """:func:`strip_space` of a column; cells that begin and end with a visible ASCII
    character, as most do, are not searched."""
    text, last = F.col(name), F.right(F.col(name), F.lit(1))
    tidy = (text >= "!") & (text < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(tidy, text).otherwise(strip_space(text))


def _missing_to_null(text) -> Column:
    """Null for a trimmed cell that is empty or a null word, in any case.

    The length test comes first so most cells skip the case folding.
    """
    text = _col(text)
    short = F.octet_length(text) <= F.lit(max(len(w) for w in NULL_WORDS))
    missing = (text == F.lit("")) | (short & F.lower(text).isin(*NULL_WORDS))
    return F.when(missing, F.lit(None).cast("string")).otherwise(text)


def _without_point_zero(text) -> Column:
    """Drop ``.0`` after plain ASCII digits; only cells ending so reach the pattern."""
    text = _col(text)
    whole = text.endswith(".0") & text.rlike(r"^[0-9]+\.0$")
    return F.when(whole, F.substring_index(text, ".", 1)).otherwise(text)


def blank_to_null(value) -> Column:
    """Trim, then turn an empty cell or a null word (any case) into null.

    Other text is returned unchanged, including a trailing ``.0``.
    """
    return _missing_to_null(strip_space(value))


def clean_text(value) -> Column:
    """Trim, null out blanks and null words, and drop ``.0`` after plain
    ASCII digits (``12.0`` gives ``12``; ``12.00`` and ``-1.0`` stay)."""
    return _without_point_zero(blank_to_null(value))


def with_clean_text(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``frame`` with :func:`clean_text` applied to many columns.

    Each step refers to the one before by name.  Nested in one expression, a step
    would repeat the one before each time it looks at it.
    """
    columns = list(columns)
    for step in (_strip_cell, _missing_to_null, _without_point_zero):
        frame = frame.withColumns({c: step(c) for c in columns})
    return frame


def parse_code(text, width: int) -> Column:
    """Left-pad an all-digit clean text shorter than ``width`` with zeros."""
    text = _col(text)
    pad = text.rlike(r"^[0-9]+$") & (F.char_length(text) < width)
    return F.when(pad, F.lpad(text, width, "0")).otherwise(text)


def clean_code(value, width: int) -> Column:
    """Clean a code and left-pad an all-digit code shorter than ``width``
    with zeros.  Never truncates; ``2A`` and ``971`` stay as they are."""
    return parse_code(clean_text(value), width)


def _number_text(text) -> Column:
    return F.translate(_col(text), ", ", ".")


def parse_integer(text) -> Column:
    """:func:`clean_integer` of a clean text."""
    exact = _number_text(text).try_cast("decimal(38,18)")
    return exact.try_cast("bigint")


def clean_integer(value) -> Column:
    """Parse a whole number: spaces removed, comma as decimal point,
    exponent allowed, truncated toward zero.  Invalid text, infinities and
    values outside bigint give null."""
    return parse_integer(clean_text(value))


def parse_decimal(text, precision: int, scale: int = 2) -> Column:
    """:func:`clean_decimal` of a clean text."""
    text = _number_text(text)
    exact = text.try_cast("decimal(38,18)")
    # Only long cells can hold more than 15 significant digits.
    short = F.format_string("%.14e", exact.cast("double")).try_cast("decimal(38,18)")
    exact = F.when(F.char_length(text) > 15, short).otherwise(exact)
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def clean_decimal(value, precision: int, scale: int = 2) -> Column:
    """Parse an amount or area into ``decimal(precision, scale)``, kept to 15
    significant digits and rounded half up; text that is not one number or does not fit gives null."""
    return parse_decimal(clean_text(value), precision, scale)


def parse_date(text) -> Column:
    """:func:`clean_date` of a clean text."""
    text = _col(text)
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                     r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$")
    slash = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    day_part = F.split(text, "[ T]").getItem(0)
    parts = F.split(text, "/")
    a, b, y = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    # Failed parsing is slow, so months past December are not tried.
    month_first = F.when(F.lpad(a, 2, "0") <= "12", F.concat_ws("-", y, a, b).try_cast("date"))
    day_first = F.concat_ws("-", y, b, a).try_cast("date")
    return (F.when(iso, day_part.try_cast("date"))
            .when(slash, F.coalesce(month_first, day_first)))


def clean_date(value) -> Column:
    """Parse a sale date.

    ``yyyy-mm-dd`` (optionally followed by a time of day) gives that date;
    ``a/b/yyyy`` is read month first and, when that date does not exist,
    day first.  Anything else, impossible dates and bare spreadsheet day
    numbers included, gives null.
    """
    return parse_date(clean_text(value))


def commune_key(department, commune) -> Column:
    """Commune id: cleaned department code (width 2) then local code
    (width 3); a missing part contributes nothing."""
    return F.concat_ws("", clean_code(department, 2), clean_code(commune, 3))


def last_three(value) -> Column:
    """The last three characters (the whole text when shorter)."""
    return F.right(_col(value), F.lit(3))


def type_label(code, greatest_label) -> Column:
    """The greatest label of a type code, or its fallback when empty."""
    fallback = F.create_map(*[x for k, v in TYPE_LABELS.items()
                              for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return F.when(_col(greatest_label) != F.lit(""), _col(greatest_label)) \
        .otherwise(F.coalesce(F.try_element_at(fallback, _col(code)),
                              F.lit(UNKNOWN_TYPE_LABEL)))
