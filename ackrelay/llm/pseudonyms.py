"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

Values are found by pattern, validated (check digits, octets, calendar), and permuted
within their format by a Feistel network keyed with a secret. The permutation is one to
one, so equal values get equal pseudonyms in every document and different values never
meet; the key's owner can undo it. Everything is made of SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ackrelay.llm.tables import let, read_table

#: Session setting that holds the secret key. Without it, a session draws a key of its own.
KEY_SETTING = "spark.ackrelay.pseudonym.key"

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
SECRET = r"(?<=[\"'=:])[0-9a-fA-F]{32,128}(?![0-9a-zA-Z])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
         r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}([-.])\d{3}[-.]\d{4}(?![\d-])")
CARD = r"(?<![\d-])(?:(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\d-])"
ANY = "|".join([EMAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD])


def _draw(key: str, *parts: Column) -> Column:
    """A non-negative number below 2 ** 48 from the key and the parts."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permuted_number(value: Column, high: int, low: int, key: str, kind: str) -> Column:
    """Permute the numbers from 0 to ``high * low - 1``: each part moves by a draw from the other."""
    def turn(parts: Column, i: Column) -> Column:
        top = (parts["a"] + _draw(key, F.lit(kind), i, F.lit("a"), parts["b"])) % high
        return let(top, lambda a: F.struct(
            a.alias("a"), ((parts["b"] + _draw(key, F.lit(kind), i, F.lit("b"), a)) % low).alias("b")))

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn), lambda x: x["a"] * low + x["b"])


def _moved(char: Column, by: Column, letters: int) -> Column:
    code = F.ascii(char)

    def within(first: int, size: int) -> Column:
        return F.char(first + (code - first + by) % size)

    return (F.when(code.between(48, 57), within(48, 10)).when(code.between(97, 96 + letters), within(97, letters))
            .when(code.between(65, 64 + letters), within(65, letters)).otherwise(char))


def permuted_text(value: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute the texts of one layout: digits stay digits and letters stay letters of their case."""
    def turn(halves: Column, i: Column) -> Column:
        moved = F.transform(F.split(halves["a"], ""),
                            lambda c, j: _moved(c, _draw(key, F.lit(kind), i, j, halves["b"]), letters))
        return F.struct(halves["b"].alias("a"), F.array_join(moved, "").alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.left(value, half).alias("a"), F.substr(value, half + 1).alias("b"))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn), lambda x: F.concat(x["a"], x["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(layout: Column, digits: Column) -> Column:
    """The layout with its digits replaced, in order."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(char)).alias("out"),
                        (done["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda x: x["out"])


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number that ends with its check digit."""
    def one(char: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, char.cast("int")).otherwise(char.cast("int") * 2 - F.when(char >= "5", 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), one), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    body = permuted_text(F.substr(_digits(value), F.lit(1), F.length(_digits(value)) - 1), key, "card")
    full = let(body, lambda b: F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(_luhn_sum(_digits(value)) % 10 == 0, let(full, lambda d: _refilled(value, d)))


def _phone(value: Column, key: str) -> Column:
    """The last ten digits move; what stands before them is a country code."""
    keep = F.greatest(F.length(_digits(value)) - 10, F.when(value.startswith("+"), 1).otherwise(0))
    moved = F.concat(F.left(_digits(value), keep), permuted_text(F.substr(_digits(value), keep + 1), key, "phone"))
    return F.when(F.length(_digits(value)).between(7, 15), let(moved, lambda d: _refilled(value, d)))


def _social(value: Column, key: str) -> Column:
    """Area 001-899 but 666, group 01-99 and serial 0001-9999, numbered without gaps."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    return F.when(valid, let(permuted_number(index, 898 * 99, 9999, key, "social"), lambda n: let(
        F.floor(n / (99 * 9999)), lambda a: F.format_string(
            "%03d-%02d-%04d", a + F.when(a >= 665, 2).otherwise(1), F.floor(n / 9999) % 99 + 1, n % 9999 + 1))))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    moved = let(permuted_number(number, 65536, 65536, key, "address"), lambda n: F.concat_ws(
        ".", *[(F.floor(n / 256 ** i) % 256).cast("string") for i in (3, 2, 1, 0)]))
    return F.when(F.forall(octets, lambda x: x <= 255), moved)


def _date(value: Column, key: str) -> Column:
    """A date of the twentieth or twenty-first century moves within its century, in its own layout."""
    def moved(layout: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")

        def within(first: str, high: int, low: int) -> Column:
            index = permuted_number(F.datediff(day, F.lit(first).cast("date")).cast("long"), high, low, key, f"date{first}")
            return F.date_format(F.date_add(F.lit(first).cast("date"), index.cast("int")), layout)

        return (F.when(F.year(day).between(1900, 1999), within("1900-01-01", 92, 397))
                .when(F.year(day).between(2000, 2099), within("2000-01-01", 75, 487)))

    return (F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("dd.MM.yyyy"))
            .otherwise(F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))))


def _email(value: Column, key: str) -> Column:
    """The part before the @ moves; the domain stays."""
    return F.concat(permuted_text(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


#: What each pattern finds, in the order in which a match is tried.
KINDS: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    "email": (EMAIL, _email), "secret": (r"[0-9a-fA-F]{32,128}", lambda v, key: permuted_text(v, key, "secret", 6)),
    "address": (ADDRESS, _address), "date": (DATE, _date), "social": (SOCIAL, _social),
    "card": (CARD, _card), "phone": (PHONE, _phone)}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails validation."""
    chosen = F
    for kind, (pattern, move) in KINDS.items():
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), F.coalesce(move(value, key), value))
    return chosen.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace personal values in ``text_col``; all rows and other columns stay as they are.

    Covers e-mail addresses, IPv4 addresses, payment cards, phone and social security
    numbers, full dates and long hexadecimal secrets. A number that fails its
    validation stays. A null text stays null. ``count_col``, if named, receives the
    number of values replaced and takes the place of a column of that name.
    """
    text = F.col(text_col)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
                        lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))

    def joined(values: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(F.split(text, ANY, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(values, i)["new"], F.lit("")))), "").alias("text"),
            F.size(F.filter(values, lambda v: v["old"] != v["new"])).cast("long").alias("n"))

    done = F.when(text.rlike(ANY), let(found, joined)).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n")))
    rows = docs.select("*", done.alias("_pseudonymised"))
    rows = rows.withColumn(text_col, F.col("_pseudonymised")["text"])
    return (rows.withColumn(count_col, F.col("_pseudonymised")["n"]) if count_col else rows).drop("_pseudonymised")


def session_key(spark: SparkSession) -> str:
    """The session's secret key. One that it drew itself links values only within the session."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms that link across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark), count_col="n_pseudonyms")
