"""Personal data in texts, and the terms beside it that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by pattern.  Each is
a protected value.  All other words of a text that holds the value are its context; over all
distinct texts of the corpus, the pointwise mutual information of a word and the value, as
a share of the value's own information, tells how much of the value the word discloses: 1 if no
text has the word but those with the value, 0 if it is just as common in all others.
A word that discloses more than the threshold is marked as well, wherever it stands in a text
with that value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarehouse.session import new_run_folder

# Patterns are written so that they need no backtracking over long runs: a match can only
# begin where its first run begins, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    # A longest row of digits with single blanks or hyphens between them, of 13 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
_WORD = r"\p{L}{3,}+"
# Words outside of email addresses; these are matched whole, so that no part of one counts as a word.
_WORD_OR_EMAIL = r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++|" + _WORD
# A word beside a value in fewer texts may be there by chance, unless at most this share of all texts has it.
MIN_CONTEXTS = 2
RARE = 0.01
DISCLOSURE = 0.7
_CHUNK = 256


def _starts(lengths: Column, base: Column) -> Column:
    """Running sums: where each of some adjoining parts starts, the first at base."""
    none = F.transform(F.slice(lengths, 1, 0), lambda n: n.cast("long"))
    return F.aggregate(lengths, F.struct(base.cast("long").alias("at"), none.alias("out")),
                       lambda done, n: F.struct((done["at"] + n).alias("at"), F.concat(done["out"], F.array(done["at"])).alias("out")), lambda done: done["out"])


def _located(text: Column, pattern: str, base: Column) -> Column:
    """Array of (value, start, end, before, after) of a pattern's matches, in characters from base on.

    before and after are the texts between neighbouring matches.  Running sums are taken
    in chunks, as an array is copied each time it grows.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def locate(part: Column) -> Column:
        sizes = F.zip_with(part["values"], F.slice(part["gaps"], 1, F.size(part["values"])), lambda value, gap: F.length(value) + F.length(gap))
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _CHUNK).cast("int")), lambda k: F.slice(sizes, k * _CHUNK + 1, _CHUNK))
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0).cast("long"), lambda a, n: a + n))
        starts = F.flatten(F.zip_with(chunks, _starts(totals, base), _starts))
        rows = F.arrays_zip(part["values"].alias("value"), starts.alias("from"), F.slice(part["gaps"], 1, F.size(part["values"])).alias("before"),
                            F.slice(part["gaps"], 2, F.size(part["values"])).alias("after"))
        return F.transform(rows, lambda row: F.struct(
            row["value"].alias("value"), (row["from"] + F.length(row["before"])).alias("start"),
            (row["from"] + F.length(row["before"]) + F.length(row["value"])).alias("end"), row["before"].alias("before"), row["after"].alias("after")))

    # transform() gives the shared arrays a name, so that each is made once.
    return F.flatten(F.transform(F.array(parts), lambda part: F.when(F.size(part["values"]) > 0, locate(part)).otherwise(
        F.slice(locate(F.struct(F.array(F.lit("")).alias("values"), F.array(F.lit(""), F.lit("")).alias("gaps"))), 1, 0))))


def _passes(kind: str, value: Column) -> Column:
    """Checks beyond the pattern: parts of an address up to 255, the Luhn sum of a card, 9 to 15 digits of a phone number."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        def double(place: Column) -> Column:
            digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * (2 - place % 2)
            return F.when(digit > 9, digit - 9).otherwise(digit)
        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + double(place)) % 10 == 0
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """Array of (kind, value, start, end) by kind, then start.

    Positions are in characters, ends exclusive.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))

    def found(kind: str, needs: Column) -> Column:
        matches = F.filter(_located(F.when(needs, text).otherwise(""), PATTERNS[kind], F.lit(0)), lambda row: _passes(kind, row["value"]))
        return F.transform(matches, lambda row: F.struct(F.lit(kind).alias("kind"), row["value"].alias("value"), row["start"].alias("start"), row["end"].alias("end")))

    return F.concat(found("email", text.contains("@")), found("ip", text.rlike("[0-9][.][0-9]")), found("card", text.rlike("[0-9][0-9 -]{11}")), found("phone", text.contains("+")))


def context_words(text: Column) -> Column:
    """Array of (term, start, end) of all words of a text but those in email addresses, in lower case."""
    words = F.filter(_located(text, _WORD_OR_EMAIL, F.lit(0)), lambda row: ~row["value"].contains("@"))
    return F.transform(words, lambda row: F.struct(F.lower(row["value"]).alias("term"), row["start"].alias("start"), row["end"].alias("end")))


def disclosing_terms(values: DataFrame, terms: DataFrame, texts: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """(copy, term) pairs where the term discloses at least that share of a value in the text.

    values: (copy, value), terms: (copy, term), texts: (copy, text).  Equal texts have the same copy, and count once.
    """
    # Words are shuffled as one string, as an array takes 16 bytes or more for each.
    words = F.array_join(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.lower)), " ")
    every = texts.select("copy").distinct().count()
    by_term = texts.select("copy", words.alias("words")).distinct().where(F.col("words") != "").select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    values = values.distinct()
    by_value = values.groupBy("value").agg(F.count("*").alias("of_value"))
    # No term in more texts than this can disclose enough, even if it is in every text with the value.
    most = F.pow(F.lit(float(every)), F.lit(1 - threshold)) * F.pow("of_value", F.lit(threshold)) * 1.000001
    known = values.join(by_value, "value").join(terms.distinct().join(by_term, "term"), "copy").where(F.col("of_term") <= most)
    shared = F.log2(F.lit(float(every)) * F.col("together") / (F.col("of_value") * F.col("of_term")))
    own = F.log2(F.lit(float(every)) / F.col("of_value"))
    disclosing = known.groupBy("value", "term", "of_value", "of_term").agg(F.count("*").alias("together")).where(
        (F.col("together") >= MIN_CONTEXTS) | (F.col("of_term") <= RARE * every)).where((own > 0) & (shared >= threshold * own))
    return known.select("copy", "value", "term").join(disclosing.select("value", "term"), ["value", "term"]).select("copy", "term").distinct()


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = DISCLOSURE) -> DataFrame:
    """(key, spans) for every row; spans are (kind, start, end), by kind and start, disclosing terms last."""
    folder = new_run_folder(docs.sparkSession, "personal-data")
    # Rows get a number here, as keys may be null or repeated.
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), identifiers(F.col(text)).alias("found"), F.xxhash64(text).alias("copy"), F.monotonically_increasing_id().alias("row"))
    found.select("key", "found", "copy", "row", context_words(F.when(F.size("found") > 0, F.col("text")).otherwise("")).alias("words")).write.parquet(f"{folder}/found")
    rows = docs.sparkSession.read.parquet(f"{folder}/found")
    words = rows.select("row", "copy", F.explode("words").alias("word")).select("row", "copy", "word.*")
    texts = docs.select(F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    disclosing = disclosing_terms(rows.select("copy", F.explode("found.value").alias("value")), words.select("copy", "term"), texts, threshold)
    marked = words.join(disclosing, ["copy", "term"]).groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    base = F.transform("found", lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return rows.join(marked, "row", "left").select(F.col("key").alias(key), F.concat(base, F.coalesce("terms", F.slice(base, 1, 0))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(F.concat(done["out"], kept, F.lit("["), span["kind"], F.lit("]")).alias("out"), span["end"].alias("at"))).otherwise(done)

    return F.aggregate(ordered, start, replace, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
