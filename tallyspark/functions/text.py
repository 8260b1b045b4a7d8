"""Text column functions: search folding, payee keys, tags and trimming.

All are built from native Spark expressions so they stay inside whole-stage
code generation.  Java regular expressions treat ``\\s``, ``\\w`` and ``\\d``
as ASCII unless the ``(?U)`` flag is given, so every pattern that must match
Unicode white space or word characters carries that flag.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that lose their stroke or ligature when searching: mapped before
# diacritics are stripped.
SEARCH_SPECIAL_LETTERS = {"ł": "l", "ø": "o", "ß": "ss", "œ": "oe"}


def _strip_mark_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus
    combining marks, paired with that base letter.

    The table is derived from the Unicode database rather than spelled out:
    every code point of the basic plane whose NFD form reduces to a single
    character once combining marks are dropped.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.category(c).startswith("M"))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_MARK_SRC, _MARK_DST = _strip_mark_table()


def trim_ws(col: Column) -> Column:
    """Trim Unicode white space (spaces, tabs, newlines) from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def trim_bom_ws(col: Column) -> Column:
    """Drop a leading byte-order mark, then trim white space; '' becomes null."""
    t = trim_ws(F.regexp_replace(col, "^﻿", ""))
    return F.nullif(t, F.lit(""))


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def fold_text(col: Column) -> Column:
    """Accent- and case-blind search key.

    Lower-case, map the special letters, replace precomposed letters by
    their base letter and drop any remaining combining marks.
    """
    out = F.lower(col)
    for k, v in SEARCH_SPECIAL_LETTERS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    out = F.translate(out, _MARK_SRC, _MARK_DST)
    return F.regexp_replace(out, r"\p{M}+", "")


def normalize_payee_training(col: Column) -> Column:
    """Payee key used when training: store numbers and order suffixes removed."""
    out = trim_ws(F.upper(col))
    out = F.regexp_replace(out, r"(?U)#\s*\d+", "")
    out = F.regexp_replace(out, r"(?U)\*\S+", "")
    out = F.regexp_replace(out, r"(?U)\s\d+$", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return trim_ws(out)


def normalize_payee_serving(col: Column) -> Column:
    """Payee key used when serving; intentionally differs from the training key."""
    out = trim_ws(F.upper(col))
    for pattern in (r"(?U)#\d+", r"(?U)\*\w+", r"(?U)\d{4,}", r"(?U)\s{2,}"):
        out = F.regexp_replace(out, pattern, " ")
    return trim_ws(out)


# A tag is '#' plus a run of characters that are neither white space nor '#';
# a '#' right after another '#' is an escaped literal and starts no tag.
TAG_PATTERN = r"(?U)(?<!#)#[^\s#]+"


def note_tags(col: Column) -> Column:
    """All tags in a notes text, in order of appearance (null notes give [])."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(TAG_PATTERN), 0)


def title_case(col: Column) -> Column:
    """Title case of trimmed names (first letter of each word upper-case)."""
    return F.initcap(F.lower(trim_ws(col)))
