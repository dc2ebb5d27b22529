"""String column functions built on Spark's JVM-side regex and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as whitespace: ASCII space controls, Unicode separators,
# the information separators and NEL.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces, tabs and no-break spaces included."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def nonblank(c) -> Column:
    """The stripped text, or NULL when nothing is left."""
    s = strip_space(c)
    return F.when(F.length(s) > 0, s)


def title_case(c) -> Column:
    """Capitalise each maximal run of letters: first letter upper case, the rest lower case."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
            ).otherwise(r),
        ),
        "",
    )


def parse_decimal(c) -> Column:
    """Stripped text read as a decimal number ('.' mark, optional leading '-'); NULL otherwise."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_decimal_exact(c, scale: int = 12) -> Column:
    """Like :func:`parse_decimal` but as an exact DECIMAL, so rounding works on the written digits."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(f"decimal(38,{scale})"))


def round_text_half_even(c, digits: int) -> Column:
    """Decimal text rounded half to even on its written digits, as DOUBLE."""
    return F.bround(parse_decimal_exact(c), digits).cast("double")


def coerce_count(c) -> Column:
    """Count text to BIGINT: junk, 'nan' and NULL become 0; fractions are truncated toward zero."""
    v = parse_decimal(c)
    return F.coalesce(v.try_cast("bigint"), F.lit(0).cast("bigint"))


def last_segment(c) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def first_segment(c) -> Column:
    """Text before the first '/' of a path."""
    return F.regexp_extract(_col(c), r"^([^/]*)", 1)


def extension(c) -> Column:
    """Lower-cased extension ('.' included) of the last path segment; NULL without a '.'."""
    name = last_segment(c)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1)))


def safe_filename(label, fallback_key, max_len: int = 80, keep_suffixes=(".zip", ".csv", ".sav", ".dta"),
                  default_suffix: str = ".zip") -> Column:
    """A file-system-safe local name for a link label.

    Characters other than Unicode letters, digits, '.', '_', '-' and space become '_';
    the result is trimmed of spaces, inner spaces become '_' and the first ``max_len``
    characters are kept.  An empty name is replaced by a hash of ``fallback_key``.
    ``default_suffix`` is appended unless the name already ends in a data suffix.
    """
    cleaned = F.regexp_replace(_col(label), r"[^\p{L}\p{Nd}._\- ]", "_")
    cleaned = F.regexp_replace(F.regexp_replace(cleaned, r"^ +| +$", ""), " ", "_")
    cleaned = F.substring(cleaned, 1, max_len)
    name = F.when(F.length(cleaned) > 0, cleaned).otherwise(
        F.concat(F.lit("archivo_"), F.substring(F.md5(_col(fallback_key).cast("binary")), 1, 16)))
    suffix_re = "(?i)(" + "|".join(s.replace(".", r"\.") for s in keep_suffixes) + ")$"
    return F.when(name.rlike(suffix_re), name).otherwise(F.concat(name, F.lit(default_suffix)))
