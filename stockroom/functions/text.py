"""Text column expressions: edge trimming, lower-casing, null tokens, header folding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, tab and no-break space included.
SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

BOM = "﻿"

# Cell texts that mean "no value" in reseller files, compared after trimming.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None", "nan", "null"]

# Letters that Unicode decomposition does not reduce to ASCII, with their
# usual transliteration; the degree sign reads "deg" as in "N° commande".
SPECIAL_LETTERS = {
    "°": "deg", "º": "o", "ª": "a",
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ł": "L", "ł": "l", "Þ": "TH", "þ": "th", "Ħ": "H", "ħ": "h",
    "ı": "i", "Ĳ": "IJ", "ĳ": "ij",
}


def _single_letter_folds() -> tuple[str, str]:
    """Latin-1 and Latin Extended-A letters whose decomposition leaves one ASCII letter."""
    src, dst = [], []
    for cp in range(0xC0, 0x180):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _single_letter_folds()


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    # Most texts begin and end with a visible ASCII character, and trimming costs far more than this look.
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(SPACE)))


def normalize_text(c: Column) -> Column:
    """Strip edge white space and lower-case; inner spaces and accents stay."""
    return F.lower(strip_edges(c))


def null_if_token(c: Column) -> Column:
    """Trimmed cell text, or null when it is empty or a missing-value token."""
    return no_token(strip_edges(c))


def no_token(t: Column) -> Column:
    """null_if_token of text that is trimmed already."""
    return F.when(t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def to_ascii(c: Column) -> Column:
    """Transliterate accented Latin letters to ASCII."""
    out = F.translate(c, _FOLD_FROM, _FOLD_TO)
    for letter, repl in SPECIAL_LETTERS.items():
        out = F.replace(out, F.lit(letter), F.lit(repl))
    return F.when(c.rlike(r"[^\x00-\x7F]"), out).otherwise(c)


def fold_header(c: Column) -> Column:
    """Fold a header cell: drop a BOM, trim, transliterate, lower-case, spaces to '_'."""
    no_bom = F.regexp_replace(c, "^" + BOM, "")
    return F.translate(F.lower(to_ascii(strip_edges(no_bom))), " ", "_")


def fold_header_py(cell: str) -> str:
    """Plain-Python twin of fold_header, used to fold the alias list itself."""
    s = cell.lstrip(BOM).strip()
    out = []
    for ch in s:
        if ch in SPECIAL_LETTERS:
            out.append(SPECIAL_LETTERS[ch])
            continue
        i = _FOLD_FROM.find(ch)
        out.append(_FOLD_TO[i] if i >= 0 else ch)
    return "".join(out).lower().replace(" ", "_")


def name_sort_key(c: Column) -> Column:
    """Sort and grouping key for names: equal when they differ only in case or accents."""
    return F.collate(c, "UNICODE_CI_AI")
