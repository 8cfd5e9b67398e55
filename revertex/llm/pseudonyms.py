"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Card numbers (with a valid check digit), telephone numbers, IPv4 addresses, dates
and e-mail addresses are found and validated in whole texts.  Each value is a
number within its format's range, and a keyed Feistel network permutes that range:
two halves take turns in being shifted by a keyed hash of the other.  A
permutation gives equal values equal pseudonyms and different values different
ones, so values stay linked across documents, and a card number still has a valid
check digit.  Everything is a column expression; no row leaves its task.

Security codes, expiry dates and other numbers often stand beside a card number.
So the check digit is tested on every stretch of digits between separators that
may be a card, and only those that pass are taken: first those written as cards
usually are, then the rest of the text is searched for all other values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm.rows import column

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_START, _STOP = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
#: A domain has at most 127 parts; without a bound, a longer text would exhaust the matcher's stack.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
IPV4 = rf"(?<![A-Za-z0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[A-Za-z0-9])"
DATE = rf"{_START}(?:19|20)\d\d-[01]\d-[0-3]\d{_STOP}"
PHONE = rf"(?<![A-Za-z0-9+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_STOP}"
#: A further digit of a card number; a separator before an address or telephone number with dots ends it.
_NEXT = r"(?:(?:[ -](?!\d{1,3}\.\d{1,3}\.\d))?\d)"
CARD = rf"{_START}\d{_NEXT}{{12,18}}{_STOP}"
ANY = "|".join((EMAIL, IPV4, DATE, PHONE, CARD))
#: Card numbers as they are usually written: in one piece, or in groups of 4-4-4-4, 4-6-5 or 4-6-4 digits.
USUAL_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
#: Separators within a card number that has other digits beside it; with more, any list of small numbers would hold some.
MOST_SEPARATORS = 4
#: No value goes on beyond these characters, so each piece that ends with one is searched by itself.
PIECES = r"(?<=[\n,;|])"
#: Days from 1900-01-01 on within which dates are permuted.
DAYS = 1 << 16


def keyed_hash(key: str, *parts: Column) -> Column:
    """A number of 60 bits from the key and some values."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str) -> Column:
    """A struct ``l``, ``r``: the pair of numbers below ``lefts`` and ``rights``, permuted among all such pairs."""

    def turn(s: Column, k: Column) -> Column:
        moved = (s["l"] + keyed_hash(key, k, s["m"], s["n"], s["r"])) % s["m"]
        return F.struct(s["r"].alias("l"), moved.alias("r"), s["n"].alias("m"), s["m"].alias("n"))

    numbers = zip("lrmn", (left, right, lefts, rights))
    start = F.struct(*[F.coalesce(x.cast("long"), F.lit(0).cast("long")).alias(c) for c, x in numbers])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits, permuted among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    made = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(rest), key)
    return F.concat(F.lpad(made["l"].cast("string"), half, F.lit("0")), F.lpad(made["r"].cast("string"), rest, F.lit("0")))


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    return F.call_function("luhn_check", digits)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one after the other, by ``digits``."""

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(s["done"], F.when(is_digit, F.substr(s["left"], F.lit(1), F.lit(1))).otherwise(c)).alias("done"),
            F.when(is_digit, F.substr(s["left"], F.lit(2))).otherwise(s["left"]).alias("left"),
        )

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("done"), digits.alias("left")), put, lambda s: s["done"])


def card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit of the new ones."""
    digits = digits_of(value)
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    whole = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(body, c.cast("string")))
    return in_format(value, F.filter(whole, luhn)[0])


def phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code before them stays."""
    digits = digits_of(value)
    code = F.length(digits) - 10
    return in_format(value, F.concat(F.substr(digits, F.lit(1), code), permute_digits(F.substr(digits, code + 1), key)))


def ipv4(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    size = F.lit(1 << 16)
    made = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key)
    byte = lambda x: (F.floor(x / 256).cast("string"), (x % 256).cast("string"))
    return F.concat_ws(".", *byte(made["l"]), *byte(made["r"]))


def date(value: Column, key: str) -> Column:
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    made = permute(F.floor(day / 256), day % 256, F.lit(DAYS // 256), F.lit(256), key)
    return F.date_add(first, (made["l"] * 256 + made["r"]).cast("int")).cast("string")


def email(value: Column, key: str) -> Column:
    """The local part becomes a number of 18 digits after a letter; the domain stays.

    Local parts have no common range to permute, so they are hashed.
    """
    name = F.lower(F.substring_index(value, "@", 1))
    local = F.lpad((keyed_hash(key, name, F.lower(F.substring_index(value, "@", -1))) % 10**18).cast("string"), 18, "0")
    return F.concat(F.lit("u"), local, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` has found; a value that is not valid stays as it is."""
    day = F.try_to_date(value, "yyyy-MM-dd")
    return (
        F.when(value.contains("@"), email(value, key))
        .when(value.rlike(f"^{_OCTET}([.]{_OCTET}){{3}}$"), ipv4(value, key))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.when(day.between("1900-01-01", "2079-06-05"), date(value, key)).otherwise(value))
        .when(value.rlike(f"^(?:{PHONE})$"), phone(value, key))
        .when(luhn(digits_of(value)), card(value, key))
        .otherwise(value)
    )


def card_patterns(text: Column) -> Column:
    """A struct of two patterns, ``usual`` and ``other``, that match the text's valid card numbers and nothing else."""

    def starting(form: str) -> Column:
        """What has the form, from each start of a number on; these may overlap."""
        return F.regexp_extract_all(text, F.lit(f"{_START}(?=({form}){_STOP})"), F.lit(1))

    def pattern(values: Column) -> Column:
        valid = F.array_distinct(F.filter(values, lambda v: luhn(digits_of(v))))
        return F.concat(F.lit(f"{_START}(?:"), F.concat_ws("|", F.lit("(?!)"), valid), F.lit(f"){_STOP}"))

    few_separators = lambda v: F.length(v) - F.length(digits_of(v)) <= MOST_SEPARATORS
    parts = F.filter(F.concat(*[starting(rf"\d{_NEXT}{{{n - 1}}}") for n in range(19, 12, -1)]), few_separators)
    whole = F.regexp_extract_all(text, F.lit(CARD), F.lit(0))
    return F.struct(pattern(starting(USUAL_CARD)).alias("usual"), pattern(F.concat(whole, parts)).alias("other"))


def replaced(text: Column, pattern: Column, key: str, rest: Callable[[Column], Column] = lambda between: between) -> Column:
    """``text`` with pseudonyms for what the pattern finds, and ``rest`` of what stands between."""
    between, found = F.transform(F.split(text, pattern, -1), rest), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))
    return F.array_join(F.flatten(pairs), "")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns stay.

    A null text stays null, an empty one empty; repeated rows are treated alike, and an
    empty table gives an empty one.  Whoever has the key can find the
    pseudonym of a value, so it is to be kept like a password.
    """
    text = F.col("text").cast("string")

    def searched(piece: Column) -> Column:
        def without_values(cards: Column) -> Column:
            others = F.concat(F.lit("|".join((IPV4, DATE, PHONE, ""))), cards["other"])
            return replaced(piece, F.concat(F.lit(f"{EMAIL}|"), cards["usual"]), key, lambda between: replaced(between, others, key))

        found = F.transform(F.array(card_patterns(piece)), without_values)[0]  # the patterns are made once per piece
        return F.when(piece.rlike(ANY), found).otherwise(piece)

    made = F.when(text.rlike(r"[0-9@]") & text.rlike(ANY), F.array_join(F.transform(F.split(text, PIECES, -1), searched), "")).otherwise(text)
    return docs.select(*[made.alias(c) if c == "text" else column(c) for c in docs.columns])


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "revertex") -> DataFrame:
    """Every document's id and text, with personal numbers, dates and addresses replaced."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), key)
