"""Pseudonyms keep the format, stay linked and are permutations; other text is untouched."""

import re

from pyspark.sql import functions as F

from tidewater.llm.pseudonyms import permuted, permuted_digits, pseudonymise

SCHEMA = "doc_id long, text string, value string"


def luhn(number):
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in digits) % 10 == 0


#: Made-up personal data, each with the form that its pseudonym must have.
PERSONAL = {
    "jo.doe42@mail8.example.com": r"[a-p]+@[a-p]+\.example",
    "4041894974608795": r"\d{16}",
    "4041-8949-7460-8795": r"\d{4}-\d{4}-\d{4}-\d{4}",
    "+1 (988) 555-2485": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "(988) 555-2485": r"\(\d{3}\) \d{3}-\d{4}",
    "42.144.35.254": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}",
    "1984-02-29": r"\d{4}-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.\d{4}",
    "12/25/2020": r"\d\d/\d\d/\d{4}",
    "25/12/2020": r"\d\d/\d\d/\d{4}",
}

#: Numbers that are none of these.
PLAIN = ["3.14", "1234567890123456", "300.1.2.3", "2021-13-45", "x4041894974608795", "12", "CC BY-NC 4.0.", "a@b", "é 😀"]


def test_forms_links_and_other_text(spark):
    values = list(PERSONAL)
    rows = [(1, " | ".join(values), "x"), (2, "\n".join(reversed(values)) + "!", "x"), (3, " | ".join(PLAIN), "x")]
    rows += [(4, None, "x"), (5, "", "x"), (None, values[0], "x"), (6, "word " * 50_000 + values[1], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = pseudonymise(table, "k")
    assert found.columns == table.columns
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    made = dict(zip(values, texts[1].split(" | "), strict=True))
    for value, form in PERSONAL.items():
        assert re.fullmatch(form, made[value]) and made[value] != value, (value, made[value])
    assert texts[2] == "\n".join(made[v] for v in reversed(values)) + "!"
    assert texts[3] == rows[2][1] and texts[4] is None and texts[5] == "" and texts[None] == made[values[0]]
    assert texts[6] == "word " * 50_000 + made[values[1]]
    digits = lambda s: re.sub(r"\D", "", s)
    assert luhn(made[values[1]]) and digits(made[values[2]]) == made[values[1]]
    assert digits(made[values[3]]) == "1" + digits(made[values[4]])
    other = pseudonymise(table.limit(1), "another key").first()["text"].split(" | ")
    assert all(a != b for a, b in zip(other, made.values(), strict=True))
    assert pseudonymise(table.limit(0), "k").collect() == []


def test_permutations(spark):
    numbers = spark.range(17 * 43).select(permuted(F.col("id"), F.lit(17), F.lit(43), "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(17 * 43))
    strings = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("n"))
    found = [r["n"] for r in strings.collect()]
    assert sorted(found) == [f"{i:03}" for i in range(1000)] and found != sorted(found)


def test_plan_has_no_python(spark):
    plan = pseudonymise(spark.createDataFrame([], SCHEMA), "k")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_slash_dates_keep_apart(spark):
    days = spark.sql("SELECT explode(sequence(date'1900-01-01', date'2099-12-31')) AS day")
    forms = days.select(F.explode(F.array(F.date_format("day", "MM/dd/yyyy"), F.date_format("day", "dd/MM/yyyy"))).alias("text")).distinct()
    found = pseudonymise(forms.withColumn("own", F.col("text")), "a key").select("text", "own")
    total, different, unchanged = found.agg(F.count("*"), F.countDistinct("text"), F.count_if(F.col("text") == F.col("own"))).first()
    assert total == different == 73_049 + 73_049 - 12 * 12 * 200 and unchanged < 20
    assert found.where("text not rlike '^[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}$'").isEmpty()
