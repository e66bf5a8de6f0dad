"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates
and the names in e-mail addresses are found, validated and replaced by a
keyed Feistel permutation of their own format: a valid card number becomes
another valid card number, a date another date, however it is spaced.  Equal values get equal
pseudonyms in every document, so records stay linked, different values of a
format stay apart, and only the holder of the key can turn them back.

Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: Characters that a masked place may hold: any digit, a digit from 2, one below 2, lower and upper case.
ALPHABETS = {"d": "0123456789", "n": "23456789", "o": "01", "l": "abcdefghijklmnopqrstuvwxyz",
             "u": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<!\w)[A-Za-z0-9][\w.%+-]{0,63}+@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": rf"(?<!\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "abroad": r"(?<![\w+])(?:\+[2-9]\d(?:[ .-]?\(0\))?[ .-]?\(?\d{1,5}\)?(?:[ ./-]?\d){5,11}|0[1-9](?:[ .-]\d\d){4})(?!\d)",
    "date": r"(?<![\d/-])(?<!\d\.)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-]|\.\d)",
    "security": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\d-])",
}
#: Dates from 1800-01-01 on, 400 times 365 days, are exchanged among themselves.
FIRST_DATE, CYCLES, CYCLE_DAYS = "1800-01-01", 400, 365
#: How dates are read; the first form that fits counts.
DATE_FORMS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _draw(key: str, *parts: Column) -> Column:
    """A number that depends on the key and ``parts``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256),
                              1, 15), 16, 10).cast("long")


def permuted_text(text: Column, mask: Column, key: str) -> Column:
    """``text`` with each character exchanged within the alphabet its ``mask`` character names.

    The halves of the text take turns: each is shifted by a keyed function
    of the other.  Places with another mask character stay as they are.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"),
                     F.substring(mask, F.lit(1), half).alias("ma"), F.substr(mask, half + 1).alias("mb"))

    def shifted(state: Column, turn: Column) -> Column:
        def one(i: Column) -> Column:
            own, kind = F.substr(state["a"], i, F.lit(1)), F.substr(state["ma"], i, F.lit(1))
            result = own
            for name, letters in ALPHABETS.items():
                place = F.instr(F.lit(letters), own) - 1 + _draw(key, turn, i, state["b"]) % len(letters)
                result = F.when(kind == name, F.substr(F.lit(letters), (place % len(letters) + 1).cast("int"),
                                                       F.lit(1))).otherwise(result)
            return result

        return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(state["a"]), F.lit(1))), one), "")

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, n: F.struct(
        s["b"].alias("a"), shifted(s, n).alias("b"), s["mb"].alias("ma"), s["ma"].alias("mb")),
        lambda end: F.concat(end["a"], end["b"]))


def permuted_pair(high: Column, low: Column, highs: int, lows: int, key: str) -> Column:
    """Another pair (a, b) with a below ``highs`` and b below ``lows``."""
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"),
                     F.lit(highs).cast("long").alias("na"), F.lit(lows).cast("long").alias("nb"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, n: F.struct(
        s["b"].alias("a"), ((s["a"] + _draw(key, n, s["b"]) % s["na"]) % s["na"]).alias("b"),
        s["nb"].alias("na"), s["na"].alias("nb")))


def _mask(value: Column) -> Column:
    plain = "".join(ALPHABETS[k] for k in "dlu")
    return F.translate(value, plain, "d" * 10 + "l" * 26 + "u" * 26)


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, those at even distance from the end (the last included) doubled."""
    def weight(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = (F.length(digits) - i) % 2 == 0
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weight), F.lit(0), lambda s, x: s + x)


def _laid_out(digits: Column, form: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, one after the other."""
    def one(i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substr(form, F.lit(1), i), r"\D", ""))
        own = F.substr(form, i, F.lit(1))
        return F.when(own.rlike(r"\d"), F.substr(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), one), "")


def _card(value: Column, key: str) -> Column:
    def exchanged(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        whole = _with(permuted_text(body, _mask(body), key), lambda other: F.concat(
            other, ((10 - _luhn_sum(other) % 10) % 10).cast("string")))
        valid = (_luhn_sum(body) + F.right(digits, F.lit(1)).cast("int")) % 10 == 0
        return F.when(valid, _with(whole, lambda other: _laid_out(other, value))).otherwise(value)

    return _with(F.regexp_replace(value, r"\D", ""), exchanged)


def _phone(value: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        # area and exchange codes in use begin with 2 to 9, and so do their pseudonyms
        area, exchange = (F.translate(F.substring(digits, at, 1), ALPHABETS["d"], "oonnnnnnnn") for at in (1, 4))
        return permuted_text(digits, F.concat(area, F.lit("dd"), exchange, F.lit("dddddd")), key)

    def exchanged(own: Column) -> Column:
        other = _with(F.regexp_replace(own, r"\D", ""), permuted)
        return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(own)),
                        _with(other, lambda digits: _laid_out(digits, own)))

    # without a country code
    return _with(F.regexp_extract(value, r"\(?\d{3}\D{1,2}\d{3}\D\d{4}\z", 0), exchanged)


def _phone_abroad(value: Column, key: str) -> Column:
    """Country code and first digit stay; the rest is the same with the country code as without."""
    head = F.regexp_extract(value, r"\A(?:0\d|\+\d\d(?:[ .-]?\(0\))?[ .-]?\(?\d)", 0)

    def exchanged(own: Column) -> Column:
        digits = _with(F.regexp_replace(own, r"\D", ""), lambda plain: permuted_text(plain, _mask(plain), key))
        return F.concat(head, _with(digits, lambda other: _laid_out(other, own)))

    return _with(F.substr(value, F.length(head) + 1), exchanged)


def _date(value: Column, key: str) -> Column:
    """Another date in the same form.

    Days of the month beyond 12 are exchanged among themselves: they decide
    how a date with slashes is read, so its pseudonym is read the same way.
    """
    first = F.lit(FIRST_DATE).cast("date")

    def moved(day: Column) -> Column:
        other = permuted_pair(F.floor(day / CYCLE_DAYS), day % CYCLE_DAYS, CYCLES, CYCLE_DAYS, key)
        return _with(other, lambda pair: (pair["a"] * CYCLE_DAYS + pair["b"]).cast("int"))

    def late(day: Column) -> Column:
        return F.day(F.date_add(first, day)) > 12

    def exchanged(date: Column) -> Column:
        # moved on until the day is of the same kind, mostly after one or two steps
        other = F.aggregate(F.sequence(F.lit(1), F.lit(100)), moved(date["day"]), lambda day, _: F.when(
            late(day) == late(date["day"]), day).otherwise(moved(day)))
        return F.when(date["day"].between(0, CYCLES * CYCLE_DAYS - 1), F.call_function(
            "date_format", F.date_add(first, other), date["form"])).otherwise(value)

    readings = [F.when(F.try_to_date(value, form).isNotNull(), F.struct(
        F.datediff(F.try_to_date(value, form), first).alias("day"), F.lit(form).alias("form"))) for form in DATE_FORMS]
    return F.coalesce(_with(F.coalesce(*readings), exchanged), value)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    other = permuted_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536, 65536, key)
    return _with(other, lambda pair: F.concat_ws(".", *[x.cast("string") for half in (pair["a"], pair["b"])
                                                        for x in (F.floor(half / 256), half % 256)]))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not valid."""
    name = F.substring_index(value, "@", 1)

    def fits(kind: str) -> Column:
        return value.rlike(rf"\A(?:{PATTERNS[kind]})\z")

    return (F.when(F.instr(value, "@") > 0, F.concat(permuted_text(name, _mask(name), f"{key}|email"),
                                                     F.substr(value, F.length(name) + 1)))
            .when(fits("address"), _address(value, f"{key}|address"))
            .when(fits("phone"), _phone(value, f"{key}|phone"))
            .when(fits("abroad"), _phone_abroad(value, f"{key}|abroad"))
            .when(fits("date"), _date(value, f"{key}|date"))
            .when(fits("security"), permuted_text(value, _mask(value), f"{key}|security"))
            .otherwise(_card(value, f"{key}|card")))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and all other columns as they are.

    Numbers that fail validation (a card's check digit, an impossible date)
    stay, as do null and empty texts and texts without personal data.
    Repeated rows stay repeated, and an empty table stays empty.
    """
    text, any_kind = F.col(text_col), "|".join(PATTERNS.values())
    found = F.regexp_extract_all(text, F.lit(any_kind), F.lit(0))
    others = F.array_append(F.transform(found, lambda value: pseudonym(value, key)), F.lit(""))
    replaced = F.array_join(F.zip_with(F.split(text, any_kind, -1), others, lambda a, b: F.concat(a, b)), "")
    # every kind has an @ or two digits with at most a dot between; other texts need no closer look
    return docs.withColumn(text_col, F.when(text.rlike(r"\d\.?\d|@") & text.rlike(any_kind), replaced).otherwise(text))
