"""Text folding for caseless, accentless matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from omnibus.functions.ids import strip


def _accent_table() -> tuple[str, str]:
    """Pairs (letter, base letter) for letters whose canonical decomposition is a
    base letter plus combining marks, built from the Unicode database."""
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def fold_accents(col: Column) -> Column:
    """Drop accents: precomposed letters map to their base letter, loose combining marks go."""
    return F.translate(F.regexp_replace(col, r"\p{M}+", ""), _ACCENTED, _BASE)


def name_key(col: Column) -> Column:
    """Upper case, accents removed, stripped: the key stop names are matched on."""
    return strip(fold_accents(F.upper(col)))


def fold_destination(col: Column) -> Column:
    """Upper case, no accents, only letters, digits and single spaces, stripped."""
    s = F.regexp_replace(fold_accents(F.upper(col)), r"[^\p{L}\p{N}\s]", "")
    return strip(F.regexp_replace(s, r"\s+", " "))
