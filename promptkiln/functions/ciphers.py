"""Cipher encoders and decoders as column expressions.

Each scheme reproduces the published cipher sets exactly, lossy cases
included (upper-case letters under ``atbash`` become C1 controls, Latin-1
letters under ``unicode`` keep only their last hex digit, ...).  Schemes that
Spark can express natively (``translate``, higher-order functions over the
characters, regular expressions, charset conversion) stay inside the JVM; only
the GBK codec and Python-style escape decoding use Arrow-batched pandas UDFs.

Decoders never fail a job: input they cannot decode gives null.
"""

from __future__ import annotations

import codecs
import re
import sys
import warnings
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()


def _rotate(alphabet: str, k: int) -> str:
    return alphabet[k:] + alphabet[:k]


# International Morse code as the cipher sets use it.  The comma entry is
# keyed by comma plus space, so a lone comma is never encoded, but its code
# decodes to comma plus space.
MORSE_CODE = {
    "A": ".-", "B": "-...", "C": "-.-.", "D": "-..", "E": ".", "F": "..-.", "G": "--.",
    "H": "....", "I": "..", "J": ".---", "K": "-.-", "L": ".-..", "M": "--", "N": "-.",
    "O": "---", "P": ".--.", "Q": "--.-", "R": ".-.", "S": "...", "T": "-", "U": "..-",
    "V": "...-", "W": ".--", "X": "-..-", "Y": "-.--", "Z": "--..",
    "1": ".----", "2": "..---", "3": "...--", "4": "....-", "5": ".....",
    "6": "-....", "7": "--...", "8": "---..", "9": "----.", "0": "-----",
    ", ": "--..--", ".": ".-.-.-", "?": "..--..", "/": "-..-.", "-": "-....-",
    "(": "-.--.", ")": "-.--.-",
}
MORSE_DECODE = {code: text for text, code in MORSE_CODE.items()}

# Characters the mirror cipher touches: every Unicode letter up to U+00DB,
# mirrored around 219 (so 'a' <-> 'z').  U+00DB itself maps to NUL, which
# ``translate`` would read as "delete", so it is replaced separately.
_ATBASH_FROM = "".join(chr(i) for i in range(219) if chr(i).isalpha())
_ATBASH_TO = "".join(chr(219 - ord(c)) for c in _ATBASH_FROM)

# Schemes per corpus language, in dataset order.
SCHEMES_BY_LANG = {
    "en": ("unchange", "caesar", "ascii", "morse", "atbash", "unicode", "utf"),
    "zh": ("unchange", "caesar", "ascii", "morse", "atbash", "unicode", "utf", "gbk"),
}
ALL_SCHEMES = ("caesar", "atbash", "selfdefine", "ascii", "morse", "unicode", "utf", "gbk")
IDENTITY_SCHEMES = ("unchange", "baseline")


def _chars(text: Column) -> Column:
    """The characters (code points) of ``text``; empty text gives an empty array."""
    return F.filter(F.split(text, "", -1), lambda ch: F.length(ch) > 0)


def _per_line(text: Column, encode_char) -> Column:
    """Encode each LF-separated line character by character and end it with LF."""
    return F.array_join(
        F.transform(
            F.split(text, "\n", -1),
            lambda line: F.concat(F.array_join(F.transform(_chars(line), encode_char), ""), F.lit("\n")),
        ),
        "",
    )


def _last_hex_digit(cp: Column) -> Column:
    return F.lower(F.substring(F.hex(cp), -1, 1))


def _ascii_escape(ch: Column, cp: Column, otherwise: Column) -> Column:
    """Printable ASCII kept, tab 't', CR 'r', other controls their last hex digit."""
    return (F.when((cp >= 32) & (cp <= 126), ch)
            .when(cp == 9, F.lit("t"))
            .when(cp == 13, F.lit("r"))
            .when(cp < 128, _last_hex_digit(cp))
            .otherwise(otherwise))


def code_point_char(cp: Column) -> Column:
    """The character of a code point (``chr`` wraps at 256, UTF-32 does not)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


# ----------------------------------------------------------------- encoders

def caesar_encode(text: Column) -> Column:
    return F.translate(text, LOWER + UPPER, _rotate(LOWER, 3) + _rotate(UPPER, 3))


def caesar_decode(text: Column) -> Column:
    return F.translate(text, LOWER + UPPER, _rotate(LOWER, -3) + _rotate(UPPER, -3))


def atbash(text: Column) -> Column:
    """Self-inverse mirror cipher over the letters up to U+00DB."""
    return F.regexp_replace(F.translate(text, _ATBASH_FROM, _ATBASH_TO), "Û", "\u0000")


def selfdefine_encode(text: Column) -> Column:
    """Lower-case, then shift a-z by four; '[' to '`' land on 'y' to 'd'."""
    return F.translate(F.lower(text), LOWER + "[\\]^_`", _rotate(LOWER, 4) + "yzabcd")


def selfdefine_decode(text: Column) -> Column:
    return F.translate(text, LOWER, _rotate(LOWER, -4))


def ascii_encode(text: Column) -> Column:
    return _per_line(text, lambda ch: F.concat(F.ascii(ch).cast("string"), F.lit(" ")))


def ascii_decode(text: Column) -> Column:
    """Whitespace-separated decimal code points back to characters, other tokens kept."""
    tokens = F.filter(F.split(text, r"(?U)[\s\x1c-\x1f]+", -1), lambda t: F.length(t) > 0)

    def token(t: Column) -> Column:
        digits = F.regexp_extract(t, r"^[+-]?0*([0-9]+)$", 1)
        value = F.when((F.length(digits) > 0) & (F.length(digits) <= 7), digits.cast("int"))
        valid = (value.isNotNull() & (value <= 0x10FFFF) & ~value.between(0xD800, 0xDFFF)
                 & (~F.startswith(t, F.lit("-")) | (value == 0)))
        return F.when(valid, code_point_char(value)).otherwise(t)

    return F.array_join(F.transform(tokens, token), "")


def morse_encode(text: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in MORSE_CODE.items() for x in kv])

    def char(ch: Column) -> Column:
        return F.when(ch == " ", F.lit(" ")).otherwise(
            F.concat(F.coalesce(F.try_element_at(table, ch), ch), F.lit(" ")))

    return _per_line(F.upper(text), char)


def morse_decode(text: Column) -> Column:
    """Token-wise: a known code and one following space become its text."""
    table = F.create_map(*[F.lit(x) for kv in MORSE_DECODE.items() for x in kv])
    token_re = F.lit(r"[.\-]+ ?|[^.\-]+")

    def token(t: Column) -> Column:
        code = F.regexp_replace(t, " $", "")
        return F.when(F.regexp_like(t, F.lit(r"^[.\-]")),
                      F.coalesce(F.try_element_at(table, code), t)).otherwise(t)

    return F.array_join(
        F.transform(
            F.split(text, "\n", -1),
            lambda line: F.concat(
                F.array_join(F.transform(F.regexp_extract_all(line, token_re, 0), token), ""),
                F.lit("\n")),
        ),
        "",
    )


def unicode_encode(text: Column) -> Column:
    def char(ch: Column) -> Column:
        cp = F.ascii(ch)
        return _ascii_escape(ch, cp, F.when(cp < 256, _last_hex_digit(cp))
                             .when(cp < 65536, F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(cp)), 4, "0")))
                             .otherwise(F.concat(F.lit("\\U"), F.lpad(F.lower(F.hex(cp)), 8, "0"))))

    return _per_line(text, char)


def utf_encode(text: Column) -> Column:
    def char(ch: Column) -> Column:
        cp = F.ascii(ch)
        escaped = F.regexp_replace(F.lower(F.hex(F.encode(ch, "UTF-8"))), "(..)", r"\\x$1")
        return _ascii_escape(ch, cp, escaped)

    return _per_line(text, char)


def utf_decode(text: Column) -> Column:
    """'\\xhh' gives byte hh, other characters their UTF-8 bytes; strict UTF-8 after."""
    runs = F.regexp_extract_all(text, F.lit(r"(?:\\x[0-9A-Fa-f]{2})+|[^\\]+|\\"), 0)
    hexed = F.array_join(
        F.transform(runs, lambda r: F.when(F.startswith(r, F.lit("\\x")),
                                           F.regexp_replace(r, r"\\x", ""))
                    .otherwise(F.hex(F.encode(r, "UTF-8")))),
        "",
    )
    broken = F.regexp_like(text, F.lit(r"\\x(?![0-9A-Fa-f]{2})"))
    return F.when(~broken, F.try_validate_utf8(F.unhex(hexed).cast("string")))


# Per-value helpers for the codecs Spark SQL does not offer.  They run inside
# Arrow-batched pandas UDFs, one Python call per batch of rows.

def _gbk_char(ch: str) -> str:
    raw = ch.encode("gbk")
    if len(raw) == 1:
        cp = raw[0]
        if 32 <= cp <= 126:
            return ch
        return {9: "t", 13: "r"}.get(cp, format(cp, "x")[-1])
    lead, trail = raw
    if trail == 0x5C:
        return f"\\x{lead:02x}\\\\"
    if 32 <= trail <= 126:
        return chr(trail)
    return f"\\x{lead:02x}\\x{trail:02x}"


def gbk_encode_value(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return "".join("".join(_gbk_char(ch) for ch in line) + "\n" for line in text.split("\n"))
    except UnicodeEncodeError:
        return None


_HEX_ESCAPE = re.compile(r"(\\x[0-9A-Fa-f]{2})")


def gbk_decode_value(text: str | None) -> str | None:
    if text is None:
        return None
    out = bytearray()
    for i, part in enumerate(_HEX_ESCAPE.split(text)):
        if i % 2:
            out.append(int(part[2:], 16))
        elif "\\x" in part:
            return None
        else:
            try:
                out += part.encode("gbk")
            except UnicodeEncodeError:
                return None
    try:
        return out.decode("gbk")
    except UnicodeDecodeError:
        return None


def unicode_decode_value(text: str | None) -> str | None:
    """Python escape decoding over the UTF-8 bytes: literal non-ASCII turns into Latin-1."""
    if text is None:
        return None
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            decoded = codecs.decode(text.encode("utf-8"), "unicode_escape")
            decoded.encode("utf-8")  # lone surrogates are no text
            return decoded
        except (UnicodeDecodeError, ValueError, OverflowError):
            return None


# Ship this module's helpers to the Python workers by value, so the UDFs run
# even where the package is not on the workers' import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _series_udf(fn):
    @F.pandas_udf(T.StringType())
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([fn(v) if isinstance(v, str) else None for v in values], dtype=object)

    return run


gbk_encode = _series_udf(gbk_encode_value)
gbk_decode = _series_udf(gbk_decode_value)
unicode_decode = _series_udf(unicode_decode_value)


ENCODERS = {
    "caesar": caesar_encode, "atbash": atbash, "selfdefine": selfdefine_encode,
    "ascii": ascii_encode, "morse": morse_encode, "unicode": unicode_encode,
    "utf": utf_encode, "gbk": gbk_encode,
}
DECODERS = {
    "caesar": caesar_decode, "atbash": atbash, "selfdefine": selfdefine_decode,
    "ascii": ascii_decode, "morse": morse_decode, "unicode": unicode_decode,
    "utf": utf_decode, "gbk": gbk_decode,
}
# Schemes that need a Python worker.
PYTHON_SCHEMES = {"encode": ("gbk",), "decode": ("unicode", "gbk")}


@lru_cache(maxsize=64)
def by_scheme_named(text: str, scheme: str, schemes: tuple[str, ...], direction: str) -> Column:
    """``by_scheme`` over named columns, built once per process.

    The CASE over every codec is a large expression; columns are immutable, so
    one built expression serves every plan (and every streaming micro-batch).
    """
    return by_scheme(F.col(text), F.col(scheme), schemes, direction)


def by_scheme(text: Column, scheme: Column, schemes, direction: str) -> Column:
    """Apply the codec named in ``scheme`` per row (identity schemes pass through).

    Python-backed codecs are only given the rows of their own scheme: the pandas
    UDF is planned once for all rows, so every other row passes it a null.
    An unknown scheme gives null.
    """
    table = ENCODERS if direction == "encode" else DECODERS
    expr = F.when(scheme.isin(*IDENTITY_SCHEMES), text)
    for name in schemes:
        if name in IDENTITY_SCHEMES:
            continue
        arg = F.when(scheme == name, text) if name in PYTHON_SCHEMES[direction] else text
        expr = expr.when(scheme == name, table[name](arg))
    return expr
