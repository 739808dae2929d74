"""Personal data replaced by format-preserving pseudonyms, with built-in SQL functions only.

Every value that passes its kind's check is permuted within its own format by a
keyed Feistel network: a card number becomes another valid card number, a date
another date.  Equal values get equal pseudonyms in every document, so records
about one person stay linked, and only the key leads back.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read

_ROUNDS = 8
_DIGITS = string.digits
_FIRST_DAY = "1900-01-01"
_DAYS = (17, 4297)  # the product is the number of days from 1900 to 2099

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pad(key: str, step: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")).cast("binary"), 256)


def permute_text(value: Column, alphabet: str, key: str) -> Column:
    """Permute the strings of one length over ``alphabet``; other characters stay where they are."""
    size = len(alphabet)

    def shift(half: Column, pad: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(pad, i % 31 * 2 + 1, F.lit(3)), 16, 10).cast("int")
            at = F.instr(F.lit(alphabet), c)
            return F.when(at > 0, F.substring(F.lit(alphabet), (at - 1 + by) % size + 1, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.char_length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.char_length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), halves, lambda s, i: F.struct(
        s["b"].alias("a"), _let(_pad(key, i, s["b"]), lambda pad: shift(s["a"], pad)).alias("b")), lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, a: int, b: int, key: str) -> Column:
    """Permute the whole numbers from 0 to ``a * b - 1``."""
    def noise(i: Column, half: Column) -> Column:
        return F.conv(F.substring(_pad(key, i, half), 1, 12), 16, 10).cast("long")

    low = value % b
    halves = F.struct(((value - low) / b).cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), halves, lambda s, i: F.when(
        i % 2 == 1, F.struct(((s["a"] + noise(i, s["b"])) % a).alias("a"), s["b"].alias("b"))).otherwise(
        F.struct(s["a"].alias("a"), ((s["b"] + noise(i, s["a"])) % b).alias("b"))), lambda s: s["a"] * b + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, separators kept."""
    start = F.struct(F.lit(1).alias("i"), F.lit("").alias("text"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.when(
        F.instr(F.lit(_DIGITS), c) > 0, F.struct((s["i"] + 1).alias("i"), F.concat(s["text"], F.substring(digits, s["i"], F.lit(1))).alias("text")))
        .otherwise(F.struct(s["i"].alias("i"), F.concat(s["text"], c).alias("text"))), lambda s: s["text"])


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` and itself a number with a valid Luhn sum."""
    def add(total: Column, c: Column) -> Column:
        n = c.cast("int")
        return F.struct((1 - total["double"]).alias("double"), (total["sum"] + F.when(
            total["double"] == 1, F.floor(n * 2 / 10).cast("int") + n * 2 % 10).otherwise(n)).alias("sum"))

    start = F.struct(F.lit(1).alias("double"), F.lit(0).alias("sum"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda total: ((10 - total["sum"] % 10) % 10).cast("string"))


def _card(value: Column, key: str) -> Column:
    """A card number of the same network and length with a valid check digit; invalid numbers are no cards."""
    def renumber(digits: Column) -> Column:
        size = F.char_length(digits)
        body = F.concat(F.substring(digits, 1, 1), permute_text(F.substring(digits, F.lit(2), size - 2), _DIGITS, key))
        valid = F.call_function("luhn_check", digits)
        return F.when(valid, _refill(value, _let(body, lambda b: F.concat(b, _check_digit(b))))).otherwise(value)

    return _let(_digits(value), renumber)


def _mail_name(value: Column, key: str) -> Column:
    """Another e-mail name; spellings that differ only in case stay one address, and capitals stay where letters are."""
    def recase(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    permuted = permute_text(F.lower(value), _DIGITS + string.ascii_lowercase, key)
    return F.array_join(F.zip_with(F.split(value, ""), F.split(permuted, ""), recase), "")


def _phone(value: Column, key: str) -> Column:
    """A phone number with the same country code, first digit of the area and separators."""
    def renumber(digits: Column) -> Column:
        kept = F.char_length(digits) - 9
        return _refill(value, F.concat(F.substring(digits, F.lit(1), kept), permute_text(F.substring(digits, kept + 1, F.lit(9)), _DIGITS, key)))

    return _let(_digits(value), renumber)


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    return _let(permute_number(number, 1 << 16, 1 << 16, key), lambda n: F.concat_ws(
        ".", *(F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0))))


def _date(form: str) -> Callable[[Column, str], Column]:
    """Another date from 1900 to 2099, written alike; impossible dates are no dates."""
    def change(value: Column, key: str) -> Column:
        first = F.to_date(F.lit(_FIRST_DAY))
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
        inside = day.between(0, _DAYS[0] * _DAYS[1] - 1)
        return F.when(inside, F.date_format(F.date_add(first, permute_number(day, *_DAYS, key).cast("int")), form)).otherwise(value)

    return change


def _over(alphabet: str) -> Callable[[Column, str], Column]:
    return lambda value, key: permute_text(value, alphabet, key)


#: Kind of value, a cheap test that a text may have one, pattern, and how a match is replaced.
#: Lookarounds keep parts of longer words out.
KINDS: tuple[tuple[str, str, str, Callable[[Column, str], Column]], ...] = (
    ("email", "@", r"(?<![\w.+-])[\w.+-]++(?=@[\w-]+\.\w)", _mail_name),
    ("access key", "AKIA", r"(?<=\bAKIA)[0-9A-Z]{16}\b", _over(_DIGITS + string.ascii_uppercase)),
    ("secret", "[=:]", r"(?<=\b(?:password|passwd|secret|token|api_key) ?[=:] ?\"?)[0-9a-f]{8,}+\b", _over("0123456789abcdef")),
    ("password", "[=:]", r"(?<=\b(?:password|passwd|secret|token|api_key) ?[=:] ?\"?)(?![0-9a-f]{8,}+\b)[\w+/-]{6,}+", _over(_DIGITS + string.ascii_letters)),
    ("card", r"\d\d", r"(?<![\w.-])[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,4}(?![\w-])", _card),
    ("phone", r"\d\d", r"(?<![\w.-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", _phone),
    ("address", r"\d\.\d", rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)", _address),
    ("date", r"\d-\d", r"(?<![\w.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])", _date("yyyy-MM-dd")),
    ("date", r"\d\.\d", r"(?<![\w.-])[0-3]\d\.[01]\d\.(?:19|20)\d\d(?!\w)", _date("dd.MM.yyyy")),
    ("date", r"\d/\d", r"(?<![\w/])[0-3]\d/[01]\d/(?:19|20)\d\d(?![\w/])", _date("dd/MM/yyyy")),
)


def _replace(text: Column, hint: str, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` changed."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    between = F.split(text, pattern, -1)
    possible = text.rlike(hint) if set(hint) & set("\\[") else text.contains(hint)
    return F.when(possible & text.rlike(pattern), _let(found, lambda f: F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(f, i), F.lit("")))), ""))).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced; a null text stays null.

    All other columns stay, but for ``n_chars``, which follows the new text.
    """
    def changing(kind: str, change: Callable[[Column, str], Column]) -> Callable[[Column], Column]:
        return lambda match: change(match, f"{key}|{kind}")

    changed = docs
    for kind, hint, pattern, change in KINDS:  # a step each: the next one reads the text as the last one left it
        changed = changed.withColumn(text_column, _replace(F.col(text_column), hint, pattern, changing(kind, change)))
    return changed.withColumn("n_chars", F.char_length(text_column).cast("long")) if "n_chars" in docs.columns else changed


def session_key(spark: SparkSession) -> str:
    """The secret key, from the session's setting ``marquee.pseudonym.key``."""
    return spark.conf.get("marquee.pseudonym.key", "change this key in production")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder with personal data replaced."""
    return pseudonymise(read(spark, folder, "documents"), session_key(spark))
