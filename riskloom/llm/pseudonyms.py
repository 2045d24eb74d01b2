"""Personal data replaced by keyed pseudonyms of the same format.

A validated value is read as a number within its format, permuted by a keyed
Feistel network and written back in the same layout.  Equal values, however
they are punctuated, get equal pseudonyms in every document, so records stay
linked; only the key's owner can undo the permutation.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import map_batches, read_table

ROUNDS = 8
#: For trials only: whoever knows the key can undo the pseudonyms.
DEFAULT_KEY = "riskloom"
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

#: What a text must hold for any pattern below to match.
HINT = r"[0-9]|@"
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9_.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"""(?<=["'=: ])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])""",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\d/-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
             r"|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)
KINDS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
#: Numbers whose check digits tell where they begin and end among others.  Card numbers start with a group of four
#: digits or more, and only their last group may have fewer than three.
CHECKED = {"iban": KINDS["iban"],
           "card": re.compile(r"(?<!\d)\d{4,19}(?:[ -]\d{3,15}){0,5}(?:[ -]\d{1,2})?(?!\d)", re.ASCII)}
GROUP = re.compile(r"(?<![0-9A-Za-z])[0-9A-Za-z]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    A Feistel network permutes the smallest even number of bits that holds
    them; results of ``size`` or more are permuted again until one fits.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    salt = f"{kind}:{size}".encode()[:64]
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            data = bytes([i]) + right.to_bytes((half + 7) // 8, "big") + salt
            digest = hashlib.shake_128(key + data).digest((half + 7) // 8)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


def _laid_out(layout: str, characters: str) -> str:
    """``characters`` in place of the letters and digits of ``layout``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in layout)


def _by_class(text: str, key: bytes, kind: str, classes: tuple[str, ...]) -> str:
    """Permute a text whose characters each stay within their class; the classes' sizes are the digits' bases."""
    value, size, own = 0, 1, []
    for c in text:
        alphabet = next((a for a in classes if c in a), c)
        own.append(alphabet)
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, kind), []
    for alphabet in reversed(own):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _email(found: str, key: bytes) -> str | None:
    name, _, top = found.lower().rpartition(".")
    return f"{_by_class(name, key, 'email', (DIGITS, LOWER))}.{top}"


def _secret(found: str, key: bytes) -> str | None:
    own = _by_class(found.lower(), key, "secret", (DIGITS + "abcdef",))
    return own.upper() if found.isupper() else own


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if iban_check(country, account) != plain[2:4]:
        return None
    account = _by_class(account, key, "iban" + country, (DIGITS, UPPER))
    return _laid_out(found, country + iban_check(country, account) + account)


def _date(found: str, key: bytes) -> str | None:
    parts = re.split(r"[./-]", found)
    year_first = len(parts[0]) == 4
    month_first = "/" in found and int(parts[1]) > 12
    year, month, day = map(int, parts if year_first else (parts[2], parts[not month_first], parts[month_first]))
    try:
        number = datetime.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    new = datetime.date.fromordinal(FIRST_DAY + permute(number, DAYS, key, "date"))
    if year_first:
        return new.isoformat()
    mark = "/" if "/" in found else "."
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02d}{mark}{second:02d}{mark}{new.year}"


#: International dialling codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...")
#: Areas 001 to 899 without 666.
SSN_AREAS = 898


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _ssn(found: str, key: bytes) -> str | None:
    if found[:3] in ("000", "666") or found[0] == "9" or found[4:6] == "00" or found[7:] == "0000":
        return None
    # Number all valid values, so that a pseudonym is one of them.
    area, group, serial = int(found[:3]), int(found[4:6]), int(found[7:])
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permute(number, SSN_AREAS * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    own = _by_class(digits[:-1], key, "card", (DIGITS,))
    return _laid_out(found, own + luhn_digit(own))


def _phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 10 <= len(digits) <= 15:
        return None
    # The country code stays.  Without a plus sign, what stands before the last ten digits counts as one.
    code = COUNTRY_CODE.match(digits).end() if found.lstrip("( ").startswith("+") else len(digits) - 10
    return _laid_out(found, digits[:code] + _by_class(digits[code:], key, "phone", (DIGITS,)))


RULES: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "date": _date, "ip": _ip, "ssn": _ssn, "card": _card,
    "phone": _phone}


def _checked_within(text: str, start: int, end: int, key: bytes) -> tuple[int, int, str] | None:
    """The first card or account number that starts at a group of ``text[start:end]``: its place and pseudonym.

    The longest run of groups with right check digits counts; it may end after ``end``.
    """
    for group in GROUP.finditer(text, start, end):
        for kind, pattern in CHECKED.items():
            match = pattern.match(text, group.start())
            while match:
                long_enough = kind != "card" or 13 <= sum(map(str.isdigit, match[0])) <= 19
                if long_enough and (own := RULES[kind](match[0], key)) is not None:
                    return *match.span(), own
                shorter = max(match[0].rfind(" "), match[0].rfind("-"))
                match = pattern.fullmatch(text, match.start(), match.start() + shorter) if shorter > 0 else None
    return None


def _other_kind(text: str, start: int, key: bytes) -> tuple[int, int, str] | None:
    """A valid value of any kind at ``start``; a phone number may be followed by other numbers."""
    for kind, pattern in KINDS.items():
        if match := pattern.match(text, start):
            ends = [match.end()]
            if kind == "phone":
                ends = [m.start() for m in re.finditer("[ .-]", match[0])]
                ends = [start + n for n in ends] + [match.end()]
            for end in ends:
                whole = pattern.fullmatch(text, start, end) if end < match.end() else match
                if whole and (own := RULES[kind](whole[0], key)) is not None:
                    return start, end, own
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and how many values that were.

    Where a match is not valid as a whole, as with a card number and its
    security code, the values within it are looked for.
    """
    out, replaced, done, at = [], 0, 0, 0
    while match := ANY.search(text, at):
        start, end = match.span()
        own = RULES[match.lastgroup](match[0], key)
        if own is None:
            if found := _checked_within(text, start, end, key):
                before, count = pseudonymise(text[start:found[0]], key)
                out += [text[done:start], before]
                replaced, done = replaced + count, found[0]
            else:
                found = _other_kind(text, start, key)
            if not found:
                group = GROUP.search(text, start + 1, end)
                at = group.start() if group else end
                continue
            start, end, own = found
        out += [text[done:start], own]
        replaced, done, at = replaced + 1, end, end
    return "".join(out) + text[done:], replaced


def pseudonymise_texts(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of values.

    E-mail addresses, phone, card, account and social security numbers, IP
    addresses, full dates and hexadecimal secrets count if they are valid: a
    card number needs its check digit, a date must exist.  All else in the
    text stays as it is.  A null text stays null with 0 replaced.  An existing
    column ``n_replaced`` gives way to the new one.
    """
    docs = docs.drop("n_replaced")
    secret = key.encode()

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = batch.schema.get_field_index("text")
        texts = batch.column(at)
        hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_numpy(zero_copy_only=False)
        new, counts = texts.to_pylist(), [0] * batch.num_rows
        for i in hinted.nonzero()[0]:
            new[i], counts[i] = pseudonymise(new[i], secret)
        yield batch.set_column(at, batch.schema.field(at), pa.array(new, texts.type)) \
            .append_column("n_replaced", pa.array(counts, pa.int32()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, f"{fields}, n_replaced int", make)


def pseudonymise_documents(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The ``documents`` table with personal data pseudonymised; pass a secret ``key`` for real use."""
    docs = pseudonymise_texts(read_table(spark, data_dir, "documents"), key)
    return docs.withColumn("n_chars", F.length("text").cast("long"))
