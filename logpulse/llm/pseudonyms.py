"""Replace personal data with pseudonyms of the same format.

Numbers and dates that pass a check (a calendar date, an IPv4 address, a card
number's or phone number's digits) are permuted within their format by a keyed
Feistel network.  Equal values get equal pseudonyms in every document, so they
stay linked, and different values stay different; without the key they can't
be turned back.  ``restore`` undoes it with the key.

A Feistel network permutes the numbers below ``a * b``; values outside the
format (a 31 April, a card number with a wrong check digit) cannot arise,
because the permuted number is an index into the valid values.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse.llm.tokens import bound_batches, whole_row

ROUNDS = 10
LETTERS = "0123456789abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73049  # to the end of 2099

#: Days that are only valid month first when written with two digits each, since there is no such month.
MONTH_FIRST = [d for d in range(FIRST_DAY, FIRST_DAY + DAYS) if date.fromordinal(d).day > 12]

#: What is looked for, by kind; the order settles overlaps.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+\-]*[A-Za-z0-9]@[A-Za-z0-9](?:[A-Za-z0-9\-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "date": r"(?<!\d)(?:(?:19|20)\d\d-\d\d-\d\d|\d\d[./\-]\d\d[./\-](?:19|20)\d\d)(?!\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<!\d)(?<!\d[.,\-])(?:\d{14,16}|\d{4}(?P<gap>[ \-])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ \-]\d{6}[ \-]\d{4,5})(?!\d)(?!-\d)",
    "social": r"(?<![\w\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w\-])",
    "french": r"(?<![\w+])(?:(?:\+|00)33[ .\-]?(?:\(0\)[ .\-]?)?|0)[1-9](?P<pair>[ .\-])\d\d(?:(?P=pair)\d\d){3}(?!\d)",
    "american": r"(?<![\w+])(?<!\d[.\-])(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .\-])[2-9]\d\d[ .\-]\d{4}(?!\d)(?!-\d)",
    "phone": r"(?<![\d\w])(?:\+\d{1,3}[ .\-]?(?:\(\d{2,4}\)[ .\-]?|\d{2,4}[ .\-])|\(0\d{1,3}\)[ .\-]?|0\d{1,3}[ .\-])\d{3,4}[ .\-]?\d{3,4}(?!\d)|(?<!\d)\+\d{8,15}(?!\d)",
}
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
#: First digits and length of the card numbers that issuers give out.
ISSUED = re.compile(r"(?:4|5[1-5]|2(?:22[1-9]|2[3-9]|[3-6]|7[01]|720)|6(?:011|2|4[4-9]|5)|35(?:2[89]|[3-8]))\d*(?<=^.{16})|3[47]\d{13}|3(?:0[0-5]|[689])\d*(?<=^.{14})")
#: Digits of a card number that name its issuer and stay.
ISSUER_DIGITS = 4
_HAS_SIGN = re.compile(r"[0-9@]|[a-f]{32}|[A-F]{32}")


class Feistel:
    """A keyed permutation of the numbers below any bound."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back

    def _mask(self, kind: str, turn: int, half: int, size: int) -> int:
        told = hashlib.blake2b(f"{kind}:{size}:{turn}:{half}".encode(), key=self.key[:64], digest_size=32).digest()
        return int.from_bytes(told, "big")

    def permute(self, kind: str, value: int, size: int) -> int:
        """The number below ``size`` that takes the place of ``value``."""
        side = max(2, int(size ** 0.5))
        while side * side < size:
            side += max(1, (size - side * side) // (2 * side + 1))
        kind = f"{kind}/{size}"
        while True:
            left, right = divmod(value, side)
            for turn in range(ROUNDS) if not self.back else reversed(range(ROUNDS)):
                if self.back:
                    left, right = (right - self._mask(kind, turn, left, side)) % side, left
                else:
                    left, right = right, (left + self._mask(kind, turn, right, side)) % side
            value = left * side + right
            if value < size:  # numbers past the bound are permuted on until they are within
                return value


def _check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """Put digits in the places of ``shape``'s digits."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), shape)


def _email(cipher: Feistel, text: str) -> str:
    name, domain = text.rsplit("@", 1)
    plain = [c for c in name.lower() if c in LETTERS]
    n = int("".join(plain), 36)
    n = cipher.permute("email@" + domain.lower(), n, 36 ** len(plain))
    out = []
    for _ in plain:
        n, k = divmod(n, 36)
        out.append(LETTERS[k])
    letters = iter(reversed(out))
    return "".join(next(letters) if c.lower() in LETTERS else c for c in name) + "@" + domain


def _secret(cipher: Feistel, text: str) -> str:
    out = f"{cipher.permute('secret', int(text, 16), 16 ** len(text)):0{len(text)}x}"
    return out.upper() if text.upper() == text and text.lower() != text else out


def _date(cipher: Feistel, text: str) -> str | None:
    a, b, c = re.split(r"[./\-]", text)
    try:
        if len(a) == 2 and int(b) > 12:
            place = bisect_left(MONTH_FIRST, date(int(c), int(a), int(b)).toordinal())
            new = date.fromordinal(MONTH_FIRST[cipher.permute("date month first", place, len(MONTH_FIRST))])
            return new.strftime(f"%m{text[2]}%d{text[5]}%Y")
        day = date(int(a), int(b), int(c)) if len(a) == 4 else date(int(c), int(b), int(a))
    except ValueError:
        return None
    new = date.fromordinal(FIRST_DAY + cipher.permute("date", day.toordinal() - FIRST_DAY, DAYS))
    return new.isoformat() if len(a) == 4 else new.strftime(f"%d{text[2]}%m{text[5]}%Y")


def _ip(cipher: Feistel, text: str) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    n = cipher.permute("ip", int.from_bytes(bytes(parts), "big"), 2 ** 32)
    return ".".join(map(str, n.to_bytes(4, "big")))


def _card(cipher: Feistel, text: str) -> str | None:
    """Card numbers with a right check digit; the issuer's digits stay."""
    digits = re.sub(r"\D", "", text)
    issuer, own = digits[:ISSUER_DIGITS], digits[ISSUER_DIGITS:-1]
    if not ISSUED.fullmatch(digits) or _check_digit(digits[:-1]) != digits[-1]:
        return None
    new = issuer + f"{cipher.permute('card' + issuer, int(own), 10 ** len(own)):0{len(own)}d}"
    return _refill(text, new + _check_digit(new))


def _social(cipher: Feistel, text: str) -> str:
    """US social security numbers; areas 000, 666 and from 900 on don't exist, nor do groups or serials of zeros."""
    area, group, serial = map(int, text.split("-"))
    n = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    n, serial = divmod(cipher.permute("social", n, 898 * 99 * 9999), 9999)
    area, group = divmod(n, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _french(cipher: Feistel, text: str) -> str:
    """French phone numbers: nine digits, the first not 0, after 0 or +33."""
    own = text[-13:]
    n = cipher.permute("french", int(re.sub(r"\D", "", own)) - 10 ** 8, 9 * 10 ** 8) + 10 ** 8
    return text[:-13] + _refill(own, str(n))


def _american(cipher: Feistel, text: str) -> str:
    """North American phone numbers: neither the area nor the exchange starts with 0 or 1."""
    digits = re.sub(r"\D", "", text)
    n = ((int(digits[:3]) - 200) * 800 + int(digits[3:6]) - 200) * 10 ** 4 + int(digits[6:])
    n, line = divmod(cipher.permute("american", n, 800 * 800 * 10 ** 4), 10 ** 4)
    area, exchange = divmod(n, 800)
    return _refill(text, f"{area + 200}{exchange + 200}{line:04d}")


def _phone(cipher: Feistel, text: str) -> str:
    """Phone numbers after a country code or the 0 that starts a national number; both stay."""
    kept = re.match(r"\+\d{1,3}(?=[ .\-(])|\(?0|", text)[0]
    digits = re.sub(r"\D", "", text[len(kept):])
    return kept + _refill(text[len(kept):], f"{cipher.permute('phone', int(digits), 10 ** len(digits)):0{len(digits)}d}")


REPLACE: dict[str, Callable] = {"email": _email, "secret": _secret, "date": _date, "ip": _ip, "card": _card,
                                "social": _social, "french": _french, "american": _american, "phone": _phone}


def replace_values(text: str | None, cipher: Feistel) -> tuple[str | None, int]:
    """The text with its values permuted, and how many there were."""
    if not text or not _HAS_SIGN.search(text):
        return text, 0
    found = 0

    def new(m: re.Match) -> str:
        nonlocal found
        out = REPLACE[m.lastgroup](cipher, m[0])
        found += out is not None
        return m[0] if out is None else out

    return _ANY.sub(new, text), found


def _replaced(key: str, back: bool) -> Callable[[Column], Column]:
    # The result type is given as a value, since annotations are text here.
    kind = StructType().add("text", "string").add("n_values", "long")

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cipher = Feistel(key.encode(), back)
        for texts in parts:
            yield pd.DataFrame([replace_values(t, cipher) for t in texts], columns=["text", "n_values"])

    return F.pandas_udf(run, kind, F.PandasUDFType.SCALAR_ITER)


def pseudonymise(documents: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Documents with personal values in ``text`` permuted, and their number as ``n_values``.

    ``key`` decides the permutation and must be kept secret; with ``back`` it
    is undone.  All other columns stay; one named ``n_values`` is replaced.
    Null stays null and text without such values stays as it is.  E-mail
    addresses keep their domain, phone numbers their country code.  Letters in
    e-mail names come back in small.
    """
    bound_batches(documents.sparkSession)
    names = [c for c in documents.columns if c != "n_values"]
    done = documents.select(whole_row(documents, ("n_values", "text")), _replaced(key, back)("text").alias("_new"))
    return done.select(*[F.col("_new.text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in names], F.col("_new.n_values").alias("n_values"))
