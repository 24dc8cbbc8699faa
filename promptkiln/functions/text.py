"""String column expressions: Unicode-aware trimming, slugs, file stems, prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Java's Unicode \s plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (U+3000, tab, no-break space, ...).

    Only texts with white space at an end are searched, as the search reads all of a text.
    """
    ends = F.concat(F.substring(col, 1, 1), F.substring(col, -1, 1))
    return F.when(F.regexp_like(ends, F.lit(f"(?U){_WS}")), F.regexp_replace(col, _EDGE_WS, "")).otherwise(col)


def slug(col: Column) -> Column:
    """Collapse each run outside A-Za-z0-9 to one '_' and trim '_' at both ends."""
    return F.btrim(F.regexp_replace(col, "[^A-Za-z0-9]+", "_"), F.lit("_"))


def file_stem(path: Column) -> Column:
    """The part of a path after its last '/', minus the last extension.

    'a/fraud, scams,impersonation.json' -> 'fraud, scams,impersonation';
    'minor_safety.v2.json' -> 'minor_safety.v2'; a name without a dot is kept.
    Names that start with a dot keep it, as in ``os.path.splitext``.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    stem = F.regexp_extract(name, r"^(\.*[^.].*?)(\.[^.]*)?$", 1)
    return F.when(F.length(stem) > 0, stem).otherwise(name)


def concat_context(context: Column, text: Column) -> Column:
    """Context, one space, text; null when either side is null."""
    return F.concat(context, F.lit(" "), text)


def prefix(text: Column, value: str) -> Column:
    """Prepend a fixed string; null stays null."""
    return F.concat(F.lit(value), text)


def contains_word(text: Column, word: Column | str) -> Column:
    """Case-sensitive substring test; null when ``text`` (or ``word``) is null."""
    return F.contains(text, F.lit(word) if isinstance(word, str) else word)
