"""Cipher expressions against straightforward per-character Python versions of the rules."""

from __future__ import annotations

import codecs
import re
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promptkiln.functions import ciphers as C

# Small texts covering the edge cases: controls, backslash, Latin-1 letters,
# CJK, astral characters, characters outside GBK, multi-line and empty text.
SAMPLES = [
    "", "Hi", "Xyz, é", "abc é", "Hi_z", "Hi\n中", "Hi u", "a,b", "a中é", "é\t", "a中", "丂", "ß",
    "tab\there\r\nnext", "back\\slash", "ÀÑÛÜªµº", "[\\]^_`", "😀 emoji", "line1\n\nline3\n",
    "Größe 3.5 (x) - y/z?", "  spaced  ", "全角，标点？", "\x01\x7f\x1b", "ŉ İ ǅ", "€ sign", "a'b\"c",
]


def run(spark, expr_fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    out = df.select("i", expr_fn(F.col("t")).alias("o")).collect()
    return [r.o for r in sorted(out, key=lambda r: r.i)]


# ---------------------------------------------------------------- brute force

def caesar(s, k):
    out = []
    for ch in s:
        if "a" <= ch <= "z":
            out.append(chr((ord(ch) - 97 + k) % 26 + 97))
        elif "A" <= ch <= "Z":
            out.append(chr((ord(ch) - 65 + k) % 26 + 65))
        else:
            out.append(ch)
    return "".join(out)


def atbash(s):
    return "".join(chr(219 - ord(c)) if c.isalpha() and ord(c) <= 219 else c for c in s)


def selfdefine_enc(s):
    out = []
    for ch in s.lower():
        o = ord(ch)
        if 97 <= o <= 122:
            out.append(chr((o - 97 + 4) % 26 + 97))
        elif 91 <= o <= 96:
            out.append("yzabcd"[o - 91])
        else:
            out.append(ch)
    return "".join(out)


def selfdefine_dec(s):
    return "".join(chr((ord(c) - 97 - 4) % 26 + 97) if "a" <= c <= "z" else c for c in s)


def lines(s, per_char):
    return "".join("".join(per_char(c) for c in line) + "\n" for line in s.split("\n"))


def ascii_enc(s):
    return lines(s, lambda c: f"{ord(c)} ")


def ascii_dec(s):
    out = []
    for tok in s.split():
        m = re.fullmatch(r"([+-]?)([0-9]+)", tok)
        if m:
            v = int(m.group(2))
            if m.group(1) == "-" and v != 0:
                v = -1
            if 0 <= v <= 0x10FFFF and not 0xD800 <= v <= 0xDFFF:
                out.append(chr(v))
                continue
        out.append(tok)
    return "".join(out)


def low_escape(c):
    o = ord(c)
    if 32 <= o <= 126:
        return c
    return {9: "t", 13: "r"}.get(o, format(o, "x")[-1])


def unicode_enc(s):
    def one(c):
        o = ord(c)
        if o < 256:
            return low_escape(c)
        return f"\\u{o:04x}" if o < 65536 else f"\\U{o:08x}"
    return lines(s, one)


def utf_enc(s):
    return lines(s, lambda c: low_escape(c) if ord(c) < 128 else "".join(f"\\x{b:02x}" for b in c.encode()))


def hex_decode(s, charset):
    out = bytearray()
    i = 0
    while i < len(s):
        if s.startswith("\\x", i):
            h = s[i + 2:i + 4]
            if len(h) < 2 or not all(x in "0123456789abcdefABCDEF" for x in h):
                return None
            out.append(int(h, 16))
            i += 4
        else:
            try:
                out += s[i].encode(charset)
            except UnicodeEncodeError:
                return None
            i += 1
    try:
        return out.decode(charset)
    except UnicodeDecodeError:
        return None


MORSE = dict(C.MORSE_CODE)


def morse_enc(s):
    def one(c):
        if c == " ":
            return " "
        return MORSE.get(c, c) + " "
    return lines(s.upper(), one)


def morse_dec(s):
    inverse = {v: k for k, v in MORSE.items()}
    out = []
    for line in s.split("\n"):
        i, buf = 0, []
        while i < len(line):
            if line[i] in ".-":
                j = i
                while j < len(line) and line[j] in ".-":
                    j += 1
                code = line[i:j]
                if code in inverse:
                    buf.append(inverse[code])
                    if j < len(line) and line[j] == " ":
                        j += 1
                else:
                    buf.append(code)
                i = j
            else:
                buf.append(line[i])
                i += 1
        out.append("".join(buf) + "\n")
    return "".join(out)


def unicode_dec(s):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            return codecs.decode(s.encode("utf-8"), "unicode_escape")
        except (UnicodeDecodeError, ValueError):
            return None


ENCODE_CASES = {
    "caesar": lambda s: caesar(s, 3), "atbash": atbash, "selfdefine": selfdefine_enc,
    "ascii": ascii_enc, "morse": morse_enc, "unicode": unicode_enc, "utf": utf_enc,
    "gbk": C.gbk_encode_value,
}
DECODE_CASES = {
    "caesar": lambda s: caesar(s, -3), "atbash": atbash, "selfdefine": selfdefine_dec,
    "ascii": ascii_dec, "morse": morse_dec, "unicode": unicode_dec,
    "utf": lambda s: hex_decode(s, "utf-8"), "gbk": lambda s: hex_decode(s, "gbk"),
}


@pytest.mark.parametrize("scheme", sorted(ENCODE_CASES))
def test_encoders_match_rules(spark, scheme):
    assert run(spark, C.ENCODERS[scheme], SAMPLES + [None]) == \
        [ENCODE_CASES[scheme](s) for s in SAMPLES] + [None]


@pytest.mark.parametrize("scheme", sorted(DECODE_CASES))
def test_decoders_match_rules(spark, scheme):
    encoded = [v for v in (ENCODE_CASES[scheme](s) for s in SAMPLES) if v is not None]
    broken = ["a\\x9", "\\u12", "tail\\", "\\xzz", ".-.-.- -..- ", "72 x -5 +65 \n", "\\U00110000"]
    values = encoded + broken + SAMPLES
    assert run(spark, C.DECODERS[scheme], values + [None]) == \
        [DECODE_CASES[scheme](s) for s in values] + [None]


def test_known_vectors(spark):
    # Hand-traced input/output pairs of the published cipher behaviour.
    vectors = [
        ("caesar", "Xyz, é", "Abc, é"), ("atbash", "Hi", "\x93r"), ("selfdefine", "Hi_z", "lmcd"),
        ("ascii", "Hi\n中", "72 105 \n20013 \n"), ("ascii", "", "\n"),
        ("morse", "Hi u", ".... ..  ..- \n"), ("morse", "a,b", ".- , -... \n"),
        ("unicode", "a中é", "a\\u4e2d9\n"), ("utf", "é\t", "\\xc3\\xa9t\n"),
        ("gbk", "a中", "a\\xd6\\xd0\n"), ("gbk", "丂", "@\n"), ("gbk", "ß", None),
    ]
    for scheme, plain, encoded in vectors:
        assert run(spark, C.ENCODERS[scheme], [plain]) == [encoded], scheme
    assert run(spark, C.DECODERS["morse"], [".- , -... \n"]) == ["A, B\n\n"]
    assert run(spark, C.DECODERS["unicode"], ["é"]) == ["Ã©"]


def test_by_scheme_routes_rows_and_unknown_is_null(spark):
    df = spark.createDataFrame([("caesar", "abc"), ("unchange", "abc"), ("baseline", "x"),
                                ("nope", "abc"), ("gbk", "a中")], "s string, t string")
    out = df.select(C.by_scheme(F.col("t"), F.col("s"), C.ALL_SCHEMES + C.IDENTITY_SCHEMES,
                                "encode").alias("o")).collect()
    assert [r.o for r in out] == ["def", "abc", "x", None, "a\\xd6\\xd0\n"]


lower_and_marks = st.text(alphabet=st.characters(whitelist_categories=("Ll", "Zs", "Po", "Nd"),
                                                 max_codepoint=0x2FF), max_size=40)
# A literal backslash can form a '\x' escape of its own, which the decoder then reads.
control_free = st.text(alphabet=st.characters(blacklist_categories=("Cc", "Cs"), blacklist_characters="\\"),
                       max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(control_free, min_size=1, max_size=8))
def test_caesar_and_utf_round_trip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(C.caesar_decode(C.caesar_encode(F.col("t"))).alias("c"),
                    C.utf_decode(C.utf_encode(F.col("t"))).alias("u")).collect()
    assert [r.c for r in out] == texts
    assert [r.u for r in out] == [t + "\n" for t in texts]


def test_literal_hex_escapes_do_not_survive_utf_round_trip(spark):
    df = spark.createDataFrame([("\\x",), ("a\\xzz",), ("\\xe9",)], "t string")
    out = df.select(C.utf_decode(C.utf_encode(F.col("t"))).alias("u")).collect()
    assert [r.u for r in out] == [None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcdefghijklmnopqrstuvwxyz .,!?0123456789", max_size=30),
                min_size=1, max_size=8))
def test_atbash_is_self_inverse_on_lower_case(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(C.atbash(C.atbash(F.col("t"))).alias("a"),
                    F.size(F.filter(F.split(C.ascii_encode(F.col("t")), r"\s+"),
                                    lambda x: F.length(x) > 0)).alias("n")).collect()
    assert [r.a for r in out] == texts
    assert [r.n for r in out] == [len(t) for t in texts]
