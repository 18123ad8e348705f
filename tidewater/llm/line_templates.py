"""Lines and passages that recur across documents, found with a log-template tree in built-in functions.

A line's place in the tree is fixed: the number of its words, then its leading words, then
the rest as a template in which variable fields are open, which are words with digits or
without letters. In longer lines one third of the rest may vary as well, so that a line
follows one template for each third. Where variable fields make up half of a line or more,
as in tables of figures, they tell lines apart, and lines are compared word for word.

A template that occurs in enough different texts is boilerplate: its lines are dropped from
every document but the first. The more words a template fixes, the fewer texts are enough,
as chance explains the repeat of a short line only.

The sentences of a line go through the same tree, and so do runs of them. A run can only
recur if each of its sentences does, so runs are made from those alone. Recurring ones are
dropped from within the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import for_join, new_folder, written
from tidewater.session import remove_folder

#: A word with a digit or without letters; possessive, so that each word is read once or twice.
VARIABLE_WORD = r"(?<![^ ])(?:[^ 0-9]*+[0-9][^ ]*+|[^ \p{L}]++(?![^ ]))"

#: Fixed words that a line has at least if its variable ones are open.
LEAST_FIXED = 3

#: Words that lead a line in the tree, and those from which on a third of the rest may vary.
LEADING_WORDS = 3
VARIABLE_FROM = 12

#: Lines with fewer words are left alone.
LEAST_WORDS = 3

#: The space after a sentence.
SENTENCE_END = " (?<=[.!?;:] )"

#: Fixed words of a passage within a line, at least; shorter sentences recur in anybody's prose.
LEAST_PASSAGE = 6

#: Different texts that a recurring template occurs in, at least, if it fixes few words.
LEAST_TEXTS = 10

#: Fixed words up to which that holds, and how many more make up for one text; two texts are always needed.
FEW_FIXED = 8
FIXED_PER_TEXT = 3

#: Exact copies of a text that get their shortened form from one row.
COPIES_PER_ROW = 100


def _parts(lines: DataFrame) -> DataFrame:
    """Each line of ``value`` as part 0, then its sentences if there are several: with their text and words, variable ones open.

    Words are opened once, sentence by sentence; the line's words are those of its sentences.
    """
    opened = lambda text: F.array_remove(F.split(F.regexp_replace(text, VARIABLE_WORD, "*"), " "), "")
    part = lambda text, words: F.struct(text.alias("value"), words.alias("words"))
    lines = lines.withColumn("sentences", F.split("value", SENTENCE_END))
    lines = lines.withColumn("words", F.transform("sentences", opened))
    whole = F.array(part(F.col("value"), F.flatten("words")))
    sentences = F.zip_with("sentences", "words", part)
    parts = F.when(F.size("sentences") > 1, F.concat(whole, sentences)).otherwise(whole)
    return lines.select("id", "hash", "line", F.posexplode(parts).alias("part", "p")).select("id", "hash", "line", "part", "p.*")


def _templates(parts: DataFrame) -> DataFrame:
    """``parts`` with their ``leaf``, and ``templates``: each a hash and how many words it fixes; the first covers all words.

    All templates of a part start with its leaf, the number of words and the leading ones.
    Each word is hashed once: the leaf and the thirds of the rest have hashes of their own,
    and templates combine those.
    """
    count, third = F.size("words"), F.ceil((F.size("words") - LEADING_WORDS) / 3).cast("int")
    section = lambda k: F.xxhash64(F.slice("words", F.lit(LEADING_WORDS + 1) + third * k, F.greatest(third, F.lit(1))))
    hashed = parts.select(
        "id", "hash", "line", "part", "value", count.alias("count"), third.alias("third"),
        F.size(F.array_remove("words", "*")).alias("fixed"),
        F.xxhash64(count, F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
        *(section(k).alias(f"third{k}") for k in range(3)),
    )
    template = lambda value, fixed: F.struct(value.alias("template"), fixed.alias("fixed"))
    open_third = F.col("fixed") - F.col("third")
    figures = (F.col("fixed") < LEAST_FIXED) | (2 * F.col("fixed") <= F.col("count"))
    found = F.array(
        template(F.when(figures, F.xxhash64(F.trim("value"))).otherwise(F.xxhash64("leaf", "third0", "third1", "third2")), F.col("fixed")),
        *(template(F.xxhash64("leaf", F.lit(k), f"third{(k + 1) % 3}", f"third{(k + 2) % 3}"), open_third) for k in range(3)),
    )
    # As a filter with a lambda, this step isn't fused with others into a method too long for the JVM to compile.
    kept = F.filter(found, lambda _, k: (k == 0) | (~figures & (F.col("count") >= VARIABLE_FROM)))
    return hashed.select("id", "hash", "line", "part", "leaf", kept.alias("templates"))


def _texts_needed(fixed: Column, least_texts: int) -> Column:
    """Different texts in which a template with so many fixed words recurs, at least."""
    fewer = F.floor((fixed - FEW_FIXED) / FIXED_PER_TEXT)
    return F.greatest(F.lit(2), least_texts - F.greatest(F.lit(0), fewer))


def _runs(sentences: DataFrame, enough: int) -> DataFrame:
    """Runs of two or more adjacent ``sentences`` of a line, each up to the one that brings ``enough`` fixed words.

    A sentence without fixed words counts as one word there. ``most`` bounds the texts that a
    run can occur in: the least that any of its sentences has. Runs without a sentence that is
    ``open`` are left out. ``but_last`` and ``but_first`` are the templates of the run without
    its last and first sentence, null if nothing in them is open.
    """
    runs = "array<struct<last: int, template: bigint, fixed: int, most: bigint, open: boolean, but_last: bigint, but_first: bigint>>"

    def longer(run: Column, sentence: Column) -> Column:
        value = F.xxhash64(run["template"], sentence["template"]).alias("template")
        step = sentence["part"].alias("last"), value, (run["fixed"] + sentence["fixed"]).alias("fixed")
        step = *step, F.least(run["most"], sentence["most"]).alias("most"), (run["open"] | sentence["open"]).alias("open")
        rest = F.when(run["rest"].isNull(), sentence["template"]).otherwise(F.xxhash64(run["rest"], sentence["template"]))
        rest_open = run["rest_open"] | sentence["open"]
        ends = F.when(run["open"], run["template"]).alias("but_last"), F.when(rest_open, rest).alias("but_first")
        longer_runs = F.concat(run["runs"], F.array(F.struct(*step, *ends)))
        grown = F.struct(*step, rest.alias("rest"), rest_open.alias("rest_open"), longer_runs.alias("runs"))
        return F.when(run["last"] + 1 == sentence["part"], grown).otherwise(run)

    itself = F.col("part").alias("last"), F.col("template"), F.col("fixed"), F.col("most"), F.col("open")
    rest = F.lit(None).cast("long").alias("rest"), F.lit(False).alias("rest_open")
    start = F.struct(*itself, *rest, F.array().cast(runs).alias("runs"))
    line = Window.partitionBy("id", "hash", "line")
    before = F.sum(F.greatest("fixed", F.lit(1))).over(line.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    following = line.orderBy("before").rangeBetween(1, enough - 1)
    return (
        sentences.select("id", "hash", "line", "part", "template", "fixed", "most", "open")
        .distinct()
        .withColumn("before", F.coalesce(before, F.lit(0)))
        .withColumn("following", F.collect_list(F.struct("part", "template", "fixed", "most", "open")).over(following))
        .where(F.size("following") > 0)
        .select("id", "hash", "line", "part", F.inline(F.aggregate("following", start, longer, lambda run: F.filter(run["runs"], lambda r: r["open"]))))
    )


def _recurring(passages: DataFrame, least_texts: int, *same: str) -> DataFrame:
    """Each ``template`` that occurs in enough different texts, the ``first`` document with it, and what is the ``same`` in all."""
    return (
        passages.groupBy("template", "hash")
        .agg(F.min("id").alias("id"), F.min("fixed").alias("fixed"), *(F.min(name).alias(name) for name in same))
        .groupBy("template")
        .agg(F.min(F.struct("id", "hash")).alias("first"), F.count("*").alias("texts"), F.min("fixed").alias("fixed"), *(F.min(name).alias(name) for name in same))
        .where(F.col("texts") >= _texts_needed(F.col("fixed"), least_texts))
        .select("template", "first", *same)
    )


def _telling(runs: DataFrame) -> DataFrame:
    """Recurring ``runs`` without those whose two ends recur as well.

    Who has a run has its ends, so the first document with an end comes no later than that with
    the run: wherever the run would be dropped, its ends are, and together they cover it.
    """
    ends = runs.select("template", "first", F.explode(F.array("but_last", "but_first")).alias("end")).where("end is not null")
    return ends.join(for_join(runs.select(F.col("template").alias("end"))), "end", "left_anti").select("template", "first").distinct()


def _shortened(rows: DataFrame) -> DataFrame:
    """``text`` from ``row.text`` without the places in ``dropped``: line number times 2^32, plus that of a sentence or 0 for all.

    Places left are told from dropped ones by their hashes, so the work grows with the text only.
    """
    changed = F.col("dropped").isNotNull()
    lines = F.transform(F.split("row.text", "\n"), lambda line: F.split(line, SENTENCE_END))
    rows = rows.withColumn("lines", F.when(changed, lines))
    line = lambda place: F.get("lines", F.shiftright(place, 32).cast("int"))
    numbered = F.transform("lines", lambda _, number: F.shiftleft(number.cast("long"), 32))
    rows = rows.withColumn("whole", F.array_except(numbered, "dropped"))
    within = F.flatten(F.transform("whole", lambda first: F.transform(line(first), lambda _, i: first + i + 1)))
    rows = rows.withColumn("places", F.array_except(within, "dropped"))

    def sentence(place: Column, i: Column) -> Column:
        before = F.shiftright(F.get("places", i - 1), 32)
        gap = F.when(i == 0, "").when(before == F.shiftright(place, 32), " ").otherwise("\n")
        return F.concat(gap, F.get(line(place), (place % (1 << 32)).cast("int") - 1))

    text = F.array_join(F.transform("places", sentence), "")
    return rows.withColumn("text", F.when(changed, text).otherwise(F.col("row.text")))


def drop_recurring_lines(documents: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``documents`` without the lines, and passages within lines, whose template recurs in enough different texts.

    Those are ``least_texts`` for short lines, fewer for longer ones and two from about 30 fixed words on.

    ``documents`` has ``doc_id`` and ``text``; all columns stay, with ``text`` shortened. Exact
    copies of a text count once. The document with the smallest id, then the smallest text
    hash, keeps its lines, so that no template is lost. Null and empty texts, and texts
    without such lines, stay as they are; a text of recurring lines only becomes empty.
    """
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    copied = keyed.groupBy("hash").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copied = for_join(written(copied))
    keyed = keyed.join(copied, "hash", "left").withColumn("copy", F.col("copies").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id")))
    texts = keyed.where("not copy").select("id", "hash", "row.text")
    lines = texts.select("id", "hash", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    parts = _parts(lines).where((F.col("part") > 0) | (F.size("words") >= LEAST_WORDS))
    folder = new_folder(documents.sparkSession)
    parts = written(_templates(parts), folder)

    several = (F.min("hash") < F.max("hash")).alias("repeated")
    leaves = written(parts.groupBy("leaf").agg(several).where("repeated").select("leaf"))
    found = parts.join(for_join(leaves), "leaf").select("id", "hash", "line", "part", F.posexplode("templates").alias("kind", "t"))
    found_folder = new_folder(documents.sparkSession)
    found = written(found.select("id", "hash", "line", "part", "kind", "t.*"), found_folder)
    remove_folder(documents.sparkSession, folder)
    counted = found.groupBy("template").agg(several, F.count("*").alias("most")).where("repeated").select("template", "most")
    shared = written(found.join(for_join(written(counted)), "template"))
    remove_folder(documents.sparkSession, found_folder)
    possible = F.col("most") >= _texts_needed(F.col("fixed"), least_texts)
    names = ["id", "hash", "line", "part", "last", "template", "fixed"]
    alone = shared.where(possible & ((F.col("part") == 0) | (F.col("fixed") >= LEAST_PASSAGE))).withColumn("last", F.col("part"))
    known = written(_recurring(alone, least_texts))

    # Where each sentence of a run recurs by itself, the run tells nothing new: who has the first run has the first of each.
    sure = for_join(known.select("template", F.lit(False).alias("open")))
    sentences = shared.where("part > 0 and kind = 0").join(sure, "template", "left").withColumn("open", F.coalesce("open", F.lit(True)))
    runs = _runs(sentences, FEW_FIXED + FIXED_PER_TEXT * (LEAST_TEXTS - 2))
    runs = written(runs.where(possible & (F.col("fixed") >= LEAST_PASSAGE)).select(*names, "but_last", "but_first"))
    passages = alone.select(names).union(runs.select(names))
    recurring = known.union(_telling(written(_recurring(runs, least_texts, "but_last", "but_first"))))
    place = F.shiftleft(F.col("line").cast("long"), 32) + F.col("part")
    is_first = F.struct("id", "hash").eqNullSafe(F.col("first")).alias("is_first")
    dropped = (
        passages.join(recurring, "template")
        .select("hash", "line", is_first, F.explode(F.sequence("part", "last")).alias("part"))
        .groupBy("hash")
        .agg(F.collect_set(F.when(~F.col("is_first"), place)).alias("dropped"), F.collect_set(place).alias("from_copies"))
    )
    # Copies keep no line that the first of them keeps. They are dealt to several rows, as one text may have very many.
    rows_for_copies = F.ceil(F.col("copies") / COPIES_PER_ROW)
    for_copies = F.transform(F.sequence(F.lit(1), rows_for_copies), lambda k: F.struct(k.alias("share"), F.col("from_copies").alias("dropped")))
    shares = F.concat(F.array(F.struct(F.lit(0).cast("long").alias("share"), "dropped")), F.coalesce(for_copies, F.array()))
    text_key = F.xxhash64("hash", "share").alias("text_key")
    dropped = dropped.join(copied, "hash", "left").select("hash", F.inline(shares)).where(F.size("dropped") > 0).select(text_key, "dropped")
    share = F.when(F.col("copy"), 1 + F.pmod(F.xxhash64("id"), rows_for_copies)).otherwise(F.lit(0).cast("long"))
    rows = keyed.withColumn("share", share).select("row", text_key)
    return _shortened(rows.join(dropped, "text_key", "left")).select(
        *(F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in documents.columns)
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_recurring_lines(documents.select("doc_id", "text"))
