"""Replace personal numbers, dates, addresses and secrets by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format, so equal values get equal
pseudonyms in every document, different ones stay different, and only the key's
holder can turn them back.  Values are checked first: card numbers by their check
digit, bank accounts (IBAN) by theirs, IP addresses by their range, dates by the calendar.  Pseudonyms pass the
same checks.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import re
import secrets
import string
from hashlib import blake2b, shake_256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from promptkiln.llm.storage import corpus_table
from promptkiln.llm.words import text_slices

ROUNDS = 8
HEX = "0123456789abcdef"
FIRST_DAY, DAYS = dt.date(1900, 1, 1), 73_000

#: Country codes of phone numbers, with a single digit in brackets that is dialled only at home, as in +44 (0)20.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})(?:[ .-]?\(\d\))?")
#: Countries by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{names})\d\d(?:[ ]?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_COUNTRIES.items())

#: What can be personal; the check of each kind decides.  Only texts with a digit or an @ can hold any.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b
      | (?i:(?<![^\W_])(?:password|passwd|secret|token|api[_-]?key)["']?\s?[=:]\s?["']?)(?P<value>[A-Za-z0-9+/_-]{8,}))
  | (?P<iban>(?<![\w.-])(?:""" + IBAN + r""")(?![\w-]))
  | (?P<phone>(?<![\w.+-])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![\w-])
      | (?<![\w.+-])\+[2-9](?:[ .-]?\(?\d\)?){7,14}(?<![ .-]\d)(?![\w-])
      | (?<![\w.-])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?![\w-])
      | (?<![\w.+-])(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}(?![\w-]|\.\d))
  | (?P<date>(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w-]))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<ip>(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d))
  | (?P<ipv6>(?i:(?<![\w:.-])[23f][0-9a-f]{3}(?::[0-9a-f]{0,4}){2,7}(?<![0-9a-f]:)(?!\w)))
  | (?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))
""", re.VERBOSE | re.ASCII)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` undoes it.

    Works on pairs of numbers below the root of ``size``; the few results beyond
    ``size`` are permuted again until they fall below it.
    """
    root = max(2, math.isqrt(size - 1) + 1)
    width = root.bit_length() // 8 + 16

    def mixed(turn: int, half: int) -> int:
        data = f"{kind}:{size:x}:{turn}:{half:x}".encode()
        return int.from_bytes(shake_256(blake2b(data, key=key).digest()).digest(width), "big")

    while True:
        left, right = divmod(value, root)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - mixed(turn, left)) % root, left
            else:
                left, right = right, (left + mixed(turn, right)) % root
        value = left * root + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, back: bool = False) -> str:
    """Permute the digits and letters of ``text`` among those of the same sort; other signs stay.

    Secrets of hexadecimal digits stay hexadecimal, and others never become so.
    """
    hexadecimal = kind == "secret" and set(text) <= set(HEX)
    sorts = [HEX] if hexadecimal else [string.digits, string.ascii_lowercase, string.ascii_uppercase]
    alphabets = [next((s for s in sorts if c in s), None) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    if size == 1:
        return text
    while True:
        value = left = permute(value, size, key, kind, back)
        out = []
        for c, alphabet in zip(reversed(text), reversed(alphabets)):
            if alphabet:
                left, place = divmod(left, len(alphabet))
                c = alphabet[place]
            out.append(c)
        if kind != "secret" or hexadecimal == (set(out) <= set(HEX)):
            return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """Check digit of a card number without it."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """Check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def american(number: str) -> bool:
    """Whether ten digits can be a phone number without any country code or brackets."""
    return len(number) == 10 and number[0] > "1" and number[3] > "1"


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """Pseudonym of a found value, or None if it fails the check of its kind."""
    digits = re.sub(r"\D", "", text)
    if kind == "email":
        name, domain = text.rsplit("@", 1)
        host, ending = domain.rsplit(".", 1)
        return "@".join(permute_text(f"{name} {host}", key, kind, back).split(" ")) + "." + ending
    if kind == "secret":
        return text[:4] + permute_text(text[4:], key, "key", back) if text[:4] in ("AKIA", "ASIA") else permute_text(text, key, kind, back)
    if kind == "phone":  # the country code stays; the format doesn't change the pseudonym
        code = re.sub(r"\D", "", COUNTRY.match(text)[0]) if text[0] == "+" else digits[:-10]
        number = own = digits[len(code):]
        while True:
            own = permute_text(own, key, "phone digits", back)
            if american(own) == american(number):
                return refill(text, code + own)
    if kind == "iban":
        country, check, account = text[:2], text[2:4], text[4:].replace(" ", "")
        if iban_digits(country, account) != check:
            return None
        account = permute_text(account, key, "iban" + country, back)
        left = iter(country + iban_digits(country, account) + account)
        return "".join(c if c == " " else next(left) for c in text)
    if kind == "ipv6":  # the first digit, which tells public from local addresses, stays
        try:
            first, rest = divmod(int(ipaddress.IPv6Address(text)), 1 << 124)
        except ValueError:
            return None
        return str(ipaddress.IPv6Address((first << 124) + permute(rest, 1 << 124, key, kind, back)))
    if kind == "ssn":
        return refill(text, permute_text(digits, key, "nine digits", back))
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        own = permute_text(digits[1:-1], key, "card" + digits[0], back)  # the issuer's first digit stays
        return refill(text, digits[0] + own + luhn_digit(digits[0] + own))
    forms = ["%Y-%m-%d"] if "-" in text else ["%m/%d/%Y", "%d/%m/%Y"] if "/" in text else ["%d.%m.%Y"]
    for form in forms:  # with slashes, the day comes first only if it can't be a month
        try:
            date = dt.datetime.strptime(text, form).date()
        except ValueError:
            continue
        day = (date - FIRST_DAY).days
        if not 0 <= day < DAYS:
            return None
        while True:  # days that can't be months stay so, and the order of day and month can be told again
            day = permute(day, DAYS, key, kind, back)
            new = FIRST_DAY + dt.timedelta(day)
            if (new.day > 12) == (date.day > 12):
                return new.strftime(form)
    return None


def replace_personal(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kinds of the values replaced, in order."""
    kinds: list[str] = []

    def change(found: re.Match) -> str:
        kind, whole = found.lastgroup if found.lastgroup != "value" else "secret", found[0]
        value = found["value"] or whole
        new = pseudonym(kind, value, key, back)
        if new is None:
            return whole
        kinds.append(kind)
        return whole[:len(whole) - len(value)] + new

    return PATTERN.sub(change, text), kinds


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``replaced``, the kinds of the values replaced.

    ``key`` has 16 to 64 bytes; ``back`` turns the pseudonyms of that key into the
    values again, in the standard form of dates and IPv6 addresses.  Null texts stay null; texts that
    hold nothing personal stay as they are.
    """
    def run(batches):
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            kinds: list[list[str]] = [[] for _ in texts]
            likely = pc.match_substring_regex(batch.column("text"), "[0-9@]|(?i:password|passwd|secret|token|api[_-]?key)")
            for i in pc.indices_nonzero(pc.fill_null(likely, False)).to_pylist():
                texts[i], kinds[i] = replace_personal(texts[i], key, back)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                              "replaced": pa.array(kinds, pa.list_(pa.string()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, replaced array<string>")


def pseudonymous_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms for what is personal in them.

    The key is the session's ``spark.promptkiln.pseudonymKey`` (hexadecimal).  Without
    one, each run draws its own, and nobody can turn its pseudonyms back.
    """
    key = spark.conf.get("spark.promptkiln.pseudonymKey", None)
    return pseudonymise(corpus_table(spark, sf_dir, "documents"), bytes.fromhex(key) if key else secrets.token_bytes(32))
