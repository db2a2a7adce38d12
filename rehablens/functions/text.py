"""Text normalisation as Spark column expressions.

Everything here returns a ``Column`` built from built-in functions, so it runs
inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` accepts (Java's ``\s`` is ASCII
# only, and its Unicode mode misses U+001C..U+001F): tab to carriage return,
# the four separators U+001C..U+001F, space, next line, no-break space,
# Ogham space, the en-quad..hair spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_WS_RUN = WHITESPACE_CLASS + "+"
_WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WS_EDGES = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
_WS_ONLY = "^" + WHITESPACE_CLASS + "*$"

# Latin letters that have no ASCII decomposition and fold to more than one
# letter or to a letter not named in their Unicode name.
LATIN_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
    "ð": "d", "Ð": "D",
    "ı": "i",
    "ĸ": "k",
    "ŋ": "ng", "Ŋ": "NG",
    "ſ": "s",
}

# How the Unicode names of Latin letters start, full-width letters and ordinal signs included.
_LATIN_NAMES = ("LATIN ", "FULLWIDTH LATIN ", "MASCULINE ORDINAL", "FEMININE ORDINAL")
# A letter named after one to three base letters, possibly with a shape
# modifier: "LATIN SMALL LETTER G WITH HOOK", "LATIN SMALL LETTER TURNED A",
# "LATIN LETTER SMALL CAPITAL R", "LATIN SMALL LETTER DZ DIGRAPH".
_NAMED_BASE = re.compile(
    r"^LATIN (?:(SMALL|CAPITAL) )?LETTER "
    r"(?:(?:SMALL CAPITAL|TURNED|REVERSED|INVERTED|SIDEWAYS|CLOSED|BARRED|DOTLESS|LONG|SCRIPT) )*"
    r"([A-Z]{1,3})(?: |$)"
)
# Latin letters named by a word rather than a base letter, and their ASCII folding.
_NAMED_WORDS = {
    "SCHWA": "e", "OPEN E": "e", "OPEN O": "o", "ESH": "sh", "EZH": "zh", "YOGH": "y",
    "GAMMA": "g", "IOTA": "i", "UPSILON": "u", "WYNN": "w", "ALPHA": "a", "PHI": "f",
    "CHI": "x", "OMEGA": "o", "RAMS HORN": "o", "BETA": "b",
}


def _base_from_name(ch: str) -> str | None:
    name = unicodedata.name(ch, "")
    for word, base in _NAMED_WORDS.items():
        if re.search(rf"\bLETTER (?:[A-Z]+ )*{word}\b", name):
            return base.upper() if name.startswith("LATIN CAPITAL LETTER") else base
    m = _NAMED_BASE.match(name)
    if m:
        return m.group(2) if m.group(1) == "CAPITAL" else m.group(2).lower()
    return None


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Return ``(source, target, expansions)`` for folding Latin letters to ASCII.

    One-to-one folds go through ``translate``; the rest are replaced one by
    one.  The table is derived from the Unicode database: a letter folds to
    the ASCII letters left after compatibility decomposition and removal of
    combining marks, or else to the base letter its name gives ("LATIN SMALL
    LETTER D WITH STROKE" folds to "d", "LATIN SMALL LETTER SCHWA" to "e").
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if not unicodedata.name(ch, "").startswith(_LATIN_NAMES) or not unicodedata.category(ch).startswith("L"):
            continue
        if ch in LATIN_EXPANSIONS:
            continue
        base = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if not (base.isascii() and base.isalpha()):
            base = _base_from_name(ch)
            if base is None:
                continue
        if unicodedata.category(ch) == "Lm":
            # Modifier letters (superscripts) have no case of their own.
            base = base.lower()
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    for ch, base in LATIN_EXPANSIONS.items():
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    return "".join(src), "".join(dst), tuple(multi)


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(col, _WS_RUN, " ")


def trim_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``strip``)."""
    return F.regexp_replace(col, _WS_EDGES, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only."""
    return col.rlike(_WS_ONLY)


def fold_to_ascii(col: Column) -> Column:
    """Fold Latin letters to ASCII: accents dropped, ``ı`` to ``i``, ``ß`` to ``ss``.

    Combining marks that follow an ASCII letter (as ``lower('İ')`` leaves
    behind) are removed; characters of other scripts pass through unchanged.
    """
    src, dst, _ = latin_fold_table()
    return _fold_rest(F.translate(col, src, dst))


def _fold_rest(out: Column) -> Column:
    """Fold the letters that become several ones, and remove combining marks after ASCII letters."""
    # Most texts are ASCII once their single letters are folded, and then done.
    # Letters that fold to several ASCII letters are rare; only rows holding one
    # fold them, by one pass over a constant array of (letter, replacement)
    # pairs, which keeps the generated code small.
    multi = latin_fold_table()[2]
    pairs = F.array(*[F.struct(F.lit(ch).alias("ch"), F.lit(rep).alias("rep")) for ch, rep in multi])
    expanded = F.when(out.rlike("[" + "".join(ch for ch, _ in multi) + "]"),
                      F.aggregate(pairs, out, lambda acc, p: F.replace(acc, p["ch"], p["rep"]))).otherwise(out)
    return F.when(out.rlike(r"[^\x00-\x7f]"), F.regexp_replace(expanded, r"(?<=[A-Za-z])\p{M}+", "")).otherwise(out)


def normalize_text(col: Column) -> Column:
    """Lower-case, collapse white space, fold to ASCII and trim, in that order.

    Null stays null.  Applying it twice gives the same result as once.
    """
    # White space becomes spaces in the pass that folds letters.
    src, dst, _ = latin_fold_table()
    # A lower-case dotted capital I is an i with a combining dot.
    lowered = F.replace(F.lower(col), F.lit("i\u0307"), F.lit("i"))
    spaced = F.translate(lowered, src + _WS_CHARACTERS, dst + " " * len(_WS_CHARACTERS))
    return F.trim(_fold_rest(_single_spaced(spaced)))


def _single_spaced(col: Column) -> Column:
    """One space for several, in a text without other white space."""
    return F.regexp_replace(col, "  +", " ")


def remove_words(col: Column, words=("sağ", "sol")) -> Column:
    """Delete whole words, then collapse white space and trim.

    Words are matched with Unicode word boundaries.  When applied after
    :func:`normalize_text` the default list only removes ``sol``: ``sağ`` has
    already been folded to ``sag`` and no longer matches.
    """
    return F.trim(collapse_whitespace(_without_words(col, words)))


def _without_words(col: Column, words) -> Column:
    alternatives = "|".join(re.escape(w) for w in words)
    return F.regexp_replace(col, r"(?U)\b(" + alternatives + r")\b", "")


def clean_treatment_name(col: Column, words=("sağ", "sol")) -> Column:
    """Normalise a treatment name and drop the side words."""
    # A normalised text has no white space but spaces.
    return F.trim(_single_spaced(_without_words(normalize_text(col), words)))
