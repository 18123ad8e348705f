"""Format-preserving pseudonyms for personal data in texts, in built-in functions only.

Card numbers, telephone numbers, network addresses and dates are validated and then
permuted within their own format by a keyed Feistel network: each value has exactly one
pseudonym of the same form, and no two values share one. Equal values therefore stay linked
across documents. E-mail addresses have no numeric form; a keyed digest takes their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

#: What personal data looks like. Each pattern is anchored so that longer numbers and words don't match in part.
EMAIL = r"(?<![\w.+-])[A-Za-z0-9_+-][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![\w-])"
ADDRESS = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])"
PHONE = r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
CARD = r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)"
PERSONAL = "|".join((EMAIL, DATE, ADDRESS, CARD, PHONE))

#: Dates from 1900 to 2099 are 17 * 4297 days.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")


def permuted(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``high * low - 1``.

    The number is split into two parts; each round adds a digest of the right part to the
    left one, modulo the size of that part, and changes sides.
    """

    def turned(state: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, state["left_size"], state["right"]), 256)
        added = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
        return F.struct(
            state["right"].alias("left"),
            ((state["left"] + added) % state["left_size"]).alias("right"),
            state["right_size"].alias("left_size"),
            state["left_size"].alias("right_size"),
        )

    high, low = high.cast("long"), low.cast("long")
    start = F.struct(
        F.call_function("div", value, low).alias("left"),
        (value % low).alias("right"),
        high.alias("left_size"),
        low.alias("right_size"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, lambda s: s["left"] * s["right_size"] + s["right"]
    )


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of up to 18 digits, permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    mixed = permuted(digits.cast("long"), F.pow(F.lit(10), half), F.pow(F.lit(10), size - half), key)
    return F.lpad(mixed.cast("string"), size, F.lit("0"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and everything between them kept."""
    places = F.sequence(F.lit(1), F.length(value))

    def sign(place: Column) -> Column:
        own = F.substring(value, place, F.lit(1))
        number = F.length(_digits(F.substring(value, F.lit(1), place)))
        return F.when(own.between("0", "9"), F.substring(digits, number, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(places, sign), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checks = F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: F.call_function("luhn_check", F.concat(body, d)))
    return F.when(F.call_function("luhn_check", digits), _refilled(value, F.concat(body, checks[0])))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = F.length(digits) - 10
    own = permuted_digits(F.substring(digits, country + 1, F.lit(10)), key)
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), country), own))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    mixed = permuted(number, F.lit(65536), F.lit(65536), key)
    octets = [F.shiftright(mixed, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda part: part < 256), F.concat_ws(".", *octets))


def _date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def moved(form: str, past_day: int = 0) -> Column:
        """The pseudonym among all dates in this form whose day of the month is past the given one.

        A result that isn't is permuted again. That ends in the set it started from, so still
        no two dates share a pseudonym. Two in five tries fail at most, so 64 are always enough.
        """
        day = F.date_diff(F.try_to_date(value, form), first).cast("long")
        step = lambda number: permuted(number, *map(F.lit, DAY_FACTORS), key)
        date = lambda number: F.date_add(first, number.cast("int"))
        other = step(day)
        if past_day:
            again = lambda number, _: F.when(F.dayofmonth(date(number)) > past_day, number).otherwise(step(number))
            other = F.aggregate(F.sequence(F.lit(1), F.lit(64)), other, again)
        return F.when(day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1), F.date_format(date(other), form))

    # With slashes, what can be read month first is; the others all have a day past 12.
    by_form = F.when(value.rlike("^[0-9]{4}-"), moved(DATE_FORMATS[0])).when(value.contains("."), moved(DATE_FORMATS[1]))
    month_first = F.try_to_date(value, DATE_FORMATS[2]).isNotNull()
    return by_form.when(month_first, moved(DATE_FORMATS[2])).otherwise(moved(DATE_FORMATS[3], past_day=12))


def _email(value: Column, key: str) -> Column:
    letters = F.translate(F.sha2(F.concat(F.lit(f"{key}:"), F.lower(value)), 256), "0123456789", "ghijklmnop")
    return F.concat(F.substring(letters, 1, 10), F.lit("@"), F.substring(letters, 11, 8), F.lit(".example"))


def pseudonymised(value: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL; the match itself if it is no valid number or date."""
    made = (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(_phone(value, key))
    )
    return F.coalesce(made, value)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by pseudonyms that depend on ``key``.

    All columns stay, and all text between the replaced values. Keep the key secret: who
    has it can undo the permutations. Null and empty texts stay as they are.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    values = F.concat(F.transform(found, lambda value: pseudonymised(value, key)), F.array(F.lit("")))
    pieces = F.zip_with(F.split("text", PERSONAL, -1), values, lambda between, value: F.concat(between, value))
    return documents.withColumn("text", F.when(F.col("text").rlike(PERSONAL), F.array_join(pieces, "")).otherwise(F.col("text")))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "tidewater") -> DataFrame:
    """``doc_id`` and pseudonymised ``text`` of all ``documents``; pass a key of your own for real data."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), key)
