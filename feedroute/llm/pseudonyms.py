"""Personal data replaced by pseudonyms of the same format.

Phone, card and account numbers, addresses of machines and mailboxes, and dates are
checked, then permuted within the set of valid values of their kind by a keyed Feistel
network. What is permuted is the number or date itself, which is then written in the form
found: a value has one pseudonym in all documents and spellings, no two values share
one, and no value keeps its own.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.tables import unused

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
# Dates by whether their day could be taken for a month; each date moves among its own kind.
DATES: dict[bool, list[int]] = {False: [], True: []}
for _n in range(FIRST_DAY, LAST_DAY + 1):
    DATES[date.fromordinal(_n).day > 12].append(_n)

# Country calling codes of one and two digits; all others have three.
CALLING_CODES = set(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
    "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)

# What stands before, in and after each form.
PARTS = {
    "mail": ("", r"[A-Za-z0-9._%+-]{1,64}", r"(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"),
    "host": (r"(?<![\w.])", r"\d{1,3}(?:\.\d{1,3}){3}", r"(?![\w]|\.\d)"),
    "account": (r"(?<!\w)", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", r"(?!\w)"),
    "day": (r"(?<![\w-])", r"\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}", r"(?![\w-])"),
    "person": (r"(?<![\w-])", r"\d{3}-\d\d-\d{4}", r"(?![\w-])"),
    "card": (r"(?<![\w.,-])", r"\d(?:[ -]?\d){12,18}", r"(?![\w-])"),
    "phone": (
        r"(?<!\w)",
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(?[2-9]\d\d\)?[ .-][2-9]\d\d[ .-]\d{4}",
        r"(?!\w)",
    ),
}
PERSONAL = re.compile("|".join(f"{before}(?:{form}){after}" for before, form, after in PARTS.values()))
WHOLE = {kind: re.compile(f"{before}(?:{form}){after}") for kind, (before, form, after) in PARTS.items()}
FORM = {kind: re.compile(form) for kind, (_, form, _) in PARTS.items()}
AFTER = {kind: re.compile(after) for kind, (_, _, after) in PARTS.items()}


def feistel(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    mix = lambda n, x: int.from_bytes(
        hashlib.blake2b(x.to_bytes(half // 8 + 1, "big"), key=key, salt=n.to_bytes(2, "big"), person=(size % (1 << 120)).to_bytes(16, "big"), digest_size=half // 8 + 1).digest(), "big"
    ) & low
    while True:  # a result beyond the range is permuted again until it lies within
        a, b = value >> half, value & low
        for n in reversed(range(ROUNDS)) if back else range(ROUNDS):
            a, b = (b ^ mix(n, a), a) if back else (b, a ^ mix(n, b))
        value = a << half | b
        if value < size:
            return value


def moved(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of ``range(size)`` that leaves no value in its place (size > 1)."""
    return feistel((feistel(value, size, key) + 1) % size, size, key, back=True)


def permute(chars: str, key: bytes, alphabets: list[str] | None = None) -> str:
    """Digits, small and capital letters permuted within their kinds or given alphabets."""
    sets = alphabets or [next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in chars]
    value, size = 0, 1
    for c, s in zip(chars, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    if size < 2:
        return chars
    value = moved(value, size, key)
    out = []
    for s in reversed(sets):
        value, k = divmod(value, len(s))
        out.append(s[k])
    return "".join(reversed(out))


def refill(form: str, chars: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    left = iter(chars)
    return "".join(next(left) if c.isalnum() else c for c in form)


def luhn_digit(body: str) -> str:
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(body)))
    return str(-total % 10)


def account_check(country: str, body: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


def mail(found: str, key: bytes) -> str | None:
    new = permute(found.lower(), key)
    return "".join(n.upper() if c.isupper() else n for c, n in zip(found, new))


def host(found: str, key: bytes) -> str | None:
    parts = found.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    ranges = {1: (0, 10), 2: (10, 100), 3: (100, 256)}
    value, size = 0, 1
    for p in parts:
        low, high = ranges[len(p)]
        value, size = value * (high - low) + int(p) - low, size * (high - low)
    value, out = moved(value, size, key), []
    for p in reversed(parts):
        low, high = ranges[len(p)]
        value, k = divmod(value, high - low)
        out.append(str(k + low))
    return ".".join(reversed(out))


def account(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    country, check, body = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(body) <= 30 or account_check(country, body) != check:
        return None
    body = permute(body, key)
    return refill(found, country + account_check(country, body) + body)


def day(found: str, key: bytes) -> str | None:
    year_first = found[4] == "-"
    a, b, c = map(int, re.split(r"\D", found))
    # month first only where day first is no date
    month_first = not year_first and b > 12
    try:
        at = (date(a, b, c) if year_first else date(c, a, b) if month_first else date(c, b, a)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    late = date.fromordinal(at).day > 12
    kind = DATES[late]
    new = date.fromordinal(kind[moved(bisect_left(kind, at), len(kind), key + bytes([late]))])
    if year_first:
        return new.isoformat()
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02d}{found[2]}{second:02d}{found[5]}{new.year:04d}"


def person(found: str, key: bytes) -> str | None:
    if found[:3] in ("000", "666") or found[0] == "9" or found[4:6] == "00" or found[7:] == "0000":
        return None
    # 1 to 8 first, 1 to 9 elsewhere: always valid but for one area number, which is passed over
    value = refill(found, permute(found.replace("-", ""), key))
    while value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000":
        value = refill(found, permute(value.replace("-", ""), key))
    return value


def card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if len(set(digits)) == 1 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + permute(digits[1:-1], key)
    return refill(found, body + luhn_digit(body))


def north_american(body: str) -> bool:
    return len(body) == 10 and body[0] > "1" and body[3] > "1"


def phone(found: str, key: bytes) -> str | None:
    """The number behind its country code is permuted. Numbers without a code are North
    American by their form; a zero in brackets is dialled only within the country and stays."""
    head, trunk, tail = found.partition("(0)") if found[0] == "+" else ("", "", found)
    digits = re.sub(r"\D", "", head + tail)
    if not 8 <= len(digits) <= 15:
        return None
    code = "" if found[0] != "+" else next((digits[:n] for n in (1, 2) if digits[:n] in CALLING_CODES), digits[:3])
    body = digits[len(code) :]
    own = hashlib.blake2b((code or "1").encode(), key=key, digest_size=32).digest()
    if code in ("", "1") and north_american(body):
        new = permute(body, own, [DIGITS[2:], DIGITS, DIGITS, DIGITS[2:], *[DIGITS] * 6])
    else:
        sets = ["0" if body[0] == "0" else DIGITS[1:], *[DIGITS] * (len(body) - 1)]
        new = permute(body, own, sets)
        while code == "1" and north_american(new):  # those are pseudonyms of valid numbers
            new = permute(new, own, sets)
    new = code + new
    at = sum(c.isdigit() for c in head)
    return refill(head, new[:at]) + trunk + refill(tail, new[at:])


FORMS: dict[str, Callable[[str, bytes], str | None]] = {
    "mail": mail, "host": host, "account": account, "day": day, "person": person, "card": card, "phone": phone,
}


def values_at(text: str, start: int, key: bytes) -> tuple[list[tuple[int, str, str]], int]:
    """The valid values ``(end, kind, pseudonym)`` of any form and length that start here, and
    where the longest match ends, valid or not."""
    found, last = [], start
    for kind, whole in WHOLE.items():
        if not (m := whole.match(text, start)):
            continue
        last, own = max(last, m.end()), hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
        for end in range(m.end(), start, -1):
            if AFTER[kind].match(text, end) and FORM[kind].fullmatch(text, start, end) and (new := FORMS[kind](text[start:end], own)) is not None:
                found.append((end, kind, new))
    return found, last


def covered_after(text: str, at: int, last: int, key: bytes) -> int:
    """Length of the next valid value that starts from ``at`` on and before ``last``."""
    while at < last and (m := PERSONAL.search(text, at)) and m.start() < last:
        if found := values_at(text, m.start(), key)[0]:
            return max(end for end, _, _ in found) - m.start()
        at = m.start() + 1
    return 0


def replace(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of what was replaced. What fails its
    form's check (such as a card number with a wrong last digit) stays.

    Where values follow each other, a match may run into the next one. Of all valid ends,
    the one counts that leaves the least of both in clear.
    """
    kinds, out, done, at = [], [], 0, 0
    while m := PERSONAL.search(text, at):
        start = m.start()
        found, last = values_at(text, start, key)
        if not found:
            at = start + 1
            continue
        end, kind, new = found[0] if len(found) == 1 else max(found, key=lambda x: (x[0] + covered_after(text, x[0], last, key), x[0]))
        out += text[done:start], new
        kinds.append(kind)
        done = at = end
    return "".join([*out, text[done:]]), kinds


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", kinds_col: str = "replaced") -> DataFrame:
    """``docs`` with personal data in the text column replaced, and ``replaced``, the kinds
    of what was replaced in each text, in order.

    A null text stays null and has no kinds. All other columns and rows stay as they are; a
    column named ``kinds_col`` is overwritten. Texts keep their length.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("struct<text:string,kinds:array<string>>")
    def masked(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else replace(t, secret) for t in texts]
        return pd.DataFrame(rows, columns=["text", "kinds"])

    # every form holds an at sign or a digit; other texts don't leave the JVM
    sought = F.when(F.col(text_col).rlike("[@0-9]"), F.col(text_col))
    none = F.array().cast("array<string>")
    both = unused(docs, "masked")
    done = docs.drop(kinds_col).withColumn(both, masked(sought))
    return done.withColumns(
        {text_col: F.coalesce(F.col(both)["text"], F.col(text_col)), kinds_col: F.coalesce(F.col(both)["kinds"], none)}
    ).drop(both)
