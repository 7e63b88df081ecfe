"""Pseudonyms for personal data that keep its format.

Phone numbers, card numbers, account numbers, social security numbers, IP
addresses and dates are permuted by a keyed Feistel network within the values
of their own format, e-mail names and secrets are replaced by keyed ones.
Equal values, however they are written, get equal pseudonyms in every
document, so texts stay linked; a permuted card or account number still passes
its check, and a permuted date is a date.  Numbers that fail the check of
their format, and impossible dates, are other numbers and stay as they are.

All of it is built from SQL functions.  A text is split at the values found,
and put together again with their pseudonyms.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.sources.tables import load

ROUNDS = 8

#: It begins where its run of characters begins, and repeats no group, so that long runs take no long search.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9])[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
CLOUD_KEY = r"A(?:KIA|SIA)[A-Z0-9]{16}"
SECRET = r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_/+-]{8,}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"(?:19|20)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:19|20)\d\d"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
#: In the order in which they are tried at a place.  No value begins or ends within a longer run of letters or digits.
FOUND = rf"(?<![A-Za-z0-9])(?:{EMAIL}|{SECRET}|{CLOUD_KEY}|{ACCOUNT}|{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD})(?![A-Za-z0-9])"


def _draw(key: str, *parts: Column) -> Column:
    """A keyed pseudorandom number under 2**60 for the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts), F.lit(key)), 256), 1, 15), 16, 10).cast("bigint")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits: a keyed permutation of the strings of that length (2 to 36 digits).

    A Feistel network over the string's halves: by turns, each half has a
    keyed function of the other added to it, modulo its size.
    """
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    right = size - left
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("decimal(20,0)")
    start = F.struct(F.substr(digits, F.lit(1), left).cast("decimal(20,0)").alias("a"), F.substr(digits, left + 1, right).cast("decimal(20,0)").alias("b"))

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        added = lambda x, y, n: F.pmod(x + _draw(key, F.lit(kind), size, i, y).cast("decimal(20,0)"), power(n)).cast("decimal(20,0)")
        even = i % 2 == 0
        return F.struct(F.when(even, added(a, b, left)).otherwise(a).alias("a"), F.when(even, b).otherwise(added(b, a, right)).alias("b"))

    halves = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return F.concat(F.lpad(halves["a"].cast("string"), left, "0"), F.lpad(halves["b"].cast("string"), right, "0"))


def permuted_number(value: Column, size: int, key: str, kind: str) -> Column:
    """Another whole number under `size`: a keyed permutation of the numbers under it.

    Numbers of a square at least as large are permuted by a Feistel network,
    again and again until one under `size` comes out.  As the square is
    hardly larger, 12 times are practically always enough; a value that still
    has none stays as it is, which leaves the whole a permutation.
    """
    side = int(size**0.5) + 1

    def turn(x: Column, i: Column) -> Column:
        a, b = F.floor(x / side), x % side
        return (b * side + F.pmod(a + _draw(key, F.lit(kind), i, b), F.lit(side))).cast("bigint")

    def walk(x: Column, _: Column) -> Column:
        return F.when((x >= 0) & (x < size), x).otherwise(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.when(x < 0, -x - 1).otherwise(x), turn))

    # A negative number stands for one that has to be permuted once more.
    out = F.aggregate(F.sequence(F.lit(0), F.lit(11)), (-value - 1).cast("bigint"), walk)
    return F.when((out >= 0) & (out < size), out).otherwise(value)


def _with_digits(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced, in order, by `digits`."""
    parts = F.split(shape, r"\d")
    return F.array_join(F.zip_with(parts, F.split(digits, ""), lambda part, d: F.concat(part, F.coalesce(d, F.lit("")))), "")


def _luhn(digits: Column) -> Column:
    """The sum of Luhn's check, for digits with the last one counted singly."""
    value = lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: value(d.cast("int"), i)), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def _account_remainder(account: Column) -> Column:
    """What an international account number, without blanks, leaves when divided by 97: 1 if its check digits are right."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    number = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """Another account number of the same country, layout and letters, with right check digits."""
    plain = F.regexp_replace(value, " ", "")
    body = permuted_digits(F.regexp_replace(F.substr(plain, F.lit(5)), r"\D", ""), key, "account")
    unchecked = _with_digits(plain, F.concat(F.lit("00"), body))
    check = F.lpad((98 - _account_remainder(unchecked)).cast("string"), 2, "0")
    return F.when(_account_remainder(plain) == 1, _with_digits(value, F.concat(check, body))).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that FOUND has found, in the value's own format."""
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits)
    plain = _with_digits(value, permuted_digits(digits, key, "number"))

    body = permuted_digits(F.substr(digits, F.lit(1), size - 1), key, "card")
    check = F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    card = F.when(_luhn(digits) % 10 == 0, _with_digits(value, F.concat(body, check))).otherwise(value)

    iso = value.rlike(r"^\d{4}-")
    written = F.when(iso, value).otherwise(F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2)))
    day = F.try_to_date(written, "yyyy-MM-dd")
    days = 73_049  # from 1900-01-01 to 2099-12-31
    moved = F.date_add(F.lit("1900-01-01").cast("date"), permuted_number(F.datediff(day, F.lit("1900-01-01").cast("date")), days, key, "date").cast("int"))
    date = F.when(day.isNull(), value).when(iso, F.date_format(moved, "yyyy-MM-dd")).otherwise(_with_digits(value, F.date_format(moved, "ddMMyyyy")))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda a, o: a * 256 + o)
    other = permuted_number(number, 1 << 32, key, "address")
    address = F.when(F.exists(octets, lambda o: o > 255), value).otherwise(F.concat_ws(".", *(F.shiftright(other, 8 * i).bitwiseAND(255).cast("string") for i in (3, 2, 1, 0))))

    mark = lambda text, kind, n: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), text, F.lit(key)), 256), 1, n)
    email = F.concat(F.lit("user-"), mark(F.lower(value), "email", 12), F.lit("@example.com"))
    secret_name = F.regexp_extract(value, r"^(\w+\s*[=:]\s*[\"']?)", 1)
    secret = F.concat(secret_name, mark(F.substr(value, F.length(secret_name) + 1), "secret", 16))
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(rf"^{SECRET}$"), secret)
        .when(value.rlike(rf"^{CLOUD_KEY}$"), F.concat(F.substring(value, 1, 4), F.upper(mark(value, "key", 16))))
        .when(value.rlike(r"^[A-Z]{2}\d{2}"), _account(value, key))
        .when(value.rlike(rf"^{ADDRESS}$"), address)
        .when(value.rlike(rf"^(?:{DATE})$"), date)
        .when(value.rlike(r"^\d") & (size >= 13), card)
        .otherwise(plain)
    )


def pseudonymized(text: Column, key: str) -> Column:
    """The text with every value that FOUND finds replaced by its pseudonym; null stays null."""
    found = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(F.split(text, FOUND), found, lambda part, p: F.concat(part, F.coalesce(p, F.lit("")))), "")
    return F.when(text.rlike(r"[0-9@]|(?i:password|passwd|secret|token|key)"), joined).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with pseudonyms in the text column.

    The key decides the pseudonyms: keep it secret, and the same for texts
    that are to stay linked.  Null and empty texts stay as they are.
    """
    return docs.select(*(pseudonymized(F.col(f"`{c}`"), key).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def session_key(spark: SparkSession) -> str:
    """The key that the session names in spark.tierlens.pseudonymKey.

    A session without one gets a random key, which it keeps until it ends:
    nobody can retrace the pseudonyms, and later sessions' texts aren't linked
    with them.
    """
    name = "spark.tierlens.pseudonymKey"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with pseudonyms for personal data."""
    return pseudonymize(load(spark, data_dir, "documents"), session_key(spark))
