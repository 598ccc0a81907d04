"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value found in a text is replaced with another valid value of the same
format, by a keyed permutation (a Feistel network). Equal values get equal
pseudonyms in every document, so links between documents stay; different values
get different ones; and who has the key can turn them back. The permutation
splits a value into two parts a and b and adds, in turns, a keyed digest of one
part to the other, modulo the number of values which that part can take. It
therefore works exactly on the valid values, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_EDGE = r"(?<![\w.+-])"
#: What may be personal; ``pseudonym`` validates it.
PATTERNS = {
    "email": _EDGE + r"[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    # In one piece, in pairs of digits, or in groups of which only the first two may have a space between them.
    "phone": r"(?<![\w+])\+(?:[0-9]{7,15}(?![0-9])|[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})[ .-]?"
    r"(?:[0-9]{2}(?:[ .-][0-9]{2}){2,4}|[0-9]{2,4}[ .-]?[0-9]{2,4}(?:[.-]?[0-9]{2,4}){0,2})(?![0-9]))",
    "date": _EDGE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w-])",
    "address": _EDGE + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w-]|\.[0-9])",
    "card": _EDGE + r"(?:[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7})(?![\w-])",
    "insurance": _EDGE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Country codes of phone numbers; all others have three digits.
COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_FIRST_DAY, _DAYS = "1900-01-01", (300, 250)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, *parts: Column) -> Column:
    """A keyed number below 2**60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256), 1, 15), 16, 10).cast("long")


def permuted(a: Column, b: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A struct (a, b) for the pair, where a and b are below their ``sizes``: a bijection that depends on key and kind."""
    state = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        left = F.pmod(s["a"] + F.pmod(_digest(key, F.lit(kind), i, sizes[0], s["b"]), sizes[0]), sizes[0])
        return _let(left, lambda x: F.struct(x.alias("a"), F.pmod(s["b"] + F.pmod(_digest(key, F.lit(kind), -i, sizes[1], x), sizes[1]), sizes[1]).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), state, turn)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long")


def _digits_permuted(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    a, b = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits))
    rest = F.length(digits) - half
    result = permuted(a, b, (_ten_to(half), _ten_to(rest)), key, kind)
    return _let(result, lambda r: F.concat(F.lpad(r["a"].cast("string"), half, "0"), F.lpad(r["b"].cast("string"), rest, "0")))


def _luhn_sum(digits: Column) -> Column:
    """The card checksum with the last digit at weight 1."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: _doubled(F.try_to_number(d, F.lit("9")).cast("int"), i % 2))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)))


def _doubled(d: Column, odd: Column) -> Column:
    return F.when(odd == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)


def _filled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order."""
    start = F.struct(F.lit("").alias("out"), digits.alias("rest"))

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(s["out"], F.when(is_digit, F.substring(s["rest"], 1, 1)).otherwise(c)).alias("out"),
            F.when(is_digit, F.substring(s["rest"], F.lit(2), F.length(s["rest"]))).otherwise(s["rest"]).alias("rest"),
        )

    return F.aggregate(F.split(template, ""), start, put, lambda s: s["out"])


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """Keeps the length and a valid check digit; other long numbers stay."""

    def changed(digits: Column) -> Column:
        body = _digits_permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _let(body, lambda b: _filled(value, F.concat(b, F.pmod(10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10, F.lit(10)).cast("string"))))

    return _let(_only_digits(value), lambda d: F.when(_luhn_sum(d) % 10 == 0, changed(d)).otherwise(value))


def _date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2105 in the same notation; other dates and no dates stay."""
    form = F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    day = F.coalesce(*(F.when(form == f, F.try_to_timestamp(value, F.lit(f))) for f in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy"))).cast("date")
    n = F.date_diff(day, F.lit(_FIRST_DAY).cast("date"))

    def changed(n: Column) -> Column:
        new = permuted(F.floor(n / _DAYS[1]), n % _DAYS[1], (F.lit(_DAYS[0]), F.lit(_DAYS[1])), key, "date")
        moved = _let(new, lambda r: F.date_add(F.lit(_FIRST_DAY).cast("date"), (r["a"] * _DAYS[1] + r["b"]).cast("int")))
        return _let(moved, lambda d: F.when(form == "yyyy-MM-dd", F.date_format(d, "yyyy-MM-dd")).when(form == "dd/MM/yyyy", F.date_format(d, "dd/MM/yyyy")).otherwise(F.date_format(d, "dd.MM.yyyy")))

    return _let(n, lambda n: F.when(n.between(0, _DAYS[0] * _DAYS[1] - 1), changed(n)).otherwise(value))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; with a part above 255 or a leading zero it is none and stays."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))

    def changed(p: Column) -> Column:
        new = permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], (F.lit(65536), F.lit(65536)), key, "address")
        return _let(new, lambda r: F.concat_ws(".", *(x.cast("string") for h in ("a", "b") for x in (F.floor(r[h] / 256), r[h] % 256))))

    return _let(parts, lambda p: F.when(F.forall(p, lambda x: x < 256) & (F.concat_ws(".", p.cast("array<string>")) == value), changed(p)).otherwise(value))


def _email(value: Column, key: str) -> Column:
    """Another name at the same host: letters and digits are shifted by a keyed digest of the other half of the name, in turns."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)

    def shifted(part: Column, other: Column, i: Column) -> Column:
        def move(c: Column, at: Column) -> Column:
            by = _digest(key, F.lit("email"), i, F.lower(host), at, other)
            letter = lambda first, n: F.chr(F.ascii(c) - ord(first) + F.pmod(by, F.lit(n)) - F.when(F.ascii(c) - ord(first) + F.pmod(by, F.lit(n)) >= n, n).otherwise(0) + ord(first))
            return F.when(c.between("a", "z"), letter("a", 26)).when(c.between("A", "Z"), letter("A", 26)).when(c.between("0", "9"), letter("0", 10)).otherwise(c)

        return F.array_join(F.transform(F.split(part, ""), move), "")

    half = F.ceil(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], i).alias("b"))
    return F.concat(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: F.concat(s["a"], s["b"])), F.lit("@"), host)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code and the punctuation. A number has one pseudonym however it is written."""

    def changed(digits: Column) -> Column:
        code = F.regexp_extract(digits, COUNTRY_CODE, 0)
        rest = F.substring(digits, F.length(code) + 1, F.length(digits))
        return _filled(value, F.concat(code, _digits_permuted(rest, key, "phone")))

    return _let(_only_digits(value), changed)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERNS``; what isn't valid stays as it is."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(f"^(?:{PATTERNS['date']})$"), _date(value, key))
        .when(value.contains("."), _address(value, key))
        .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _filled(value, _digits_permuted(_only_digits(value), key, "insurance")))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal values in whole texts: doc_id, text, and how many values were ``replaced``.

    Found are e-mail addresses, phone numbers with a country code, dates, IPv4
    addresses, card numbers with a valid check digit and insurance numbers.
    Texts without any are returned as they are, null ones as null. One row per
    input row; other columns are ignored.
    """
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(_ANY), 0))
    rows = docs.select("doc_id", "text", F.coalesce(found, F.array().cast("array<string>")).alias("_found"))
    rows = rows.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    between = F.split("text", _ANY, -1)
    joined = F.array_join(F.zip_with(between, "_new", lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    replaced = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda changed: changed))
    return rows.select("doc_id", F.when(F.size("_found") > 0, joined).otherwise(F.col("text")).alias("text"), replaced.alias("replaced"))
