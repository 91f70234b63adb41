"""Find and replace personal data in texts, with the terms that give people away.

Four kinds of personal data have a form of their own: e-mail addresses, IP addresses,
payment cards and phone numbers. Other terms can give away whom a text is about, because
they occur next to one address or number and hardly anywhere else. Co-occurrence in the
whole corpus tells how much: the information that a term carries about an entity is the
logarithm of how much likelier the entity is once the term is known. A term is disclosed
if it occurs beside an entity in several different texts, makes that entity likely, and
carries enough information about it. Copies of a text count as one. Such terms are treated like personal data
wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassbox.llm.documents import packed
from glassbox.llm.text_columns import words_of
from glassbox.session import fresh_dir

# In this order. Quantifiers are possessive: a long run of digits or letters is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPAN = "struct<start:int,kind:int,stop:int>"
CONTEXT_CHARACTERS = 60
CONTEXT_WORDS = 5
LEAST_TEXTS = 3
LEAST_SHARE = 0.5
LEAST_BITS = 8.0


def matches(text: Column, pattern: Column, holds=None) -> Column:
    """Start and stop, in code points, of the successive matches for which ``holds``."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    # The position of a match is the length of all that lies before it.
    parts = F.transform(found, lambda m, k: F.struct(F.char_length(F.get(between, k)).alias("gap"), F.char_length(m).alias("size"), (holds(m) if holds else F.lit(True)).alias("holds")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + part["gap"]
        end = begin + part["size"]
        span = F.array(F.struct(begin.alias("start"), end.alias("stop")))
        return F.struct(end.alias("at"), F.when(part["holds"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda seen: seen["spans"])


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 3) | ((F.length(F.ltrim(part, F.lit("0"))) == 3) & (F.ltrim(part, F.lit("0")) <= "255")))


def _is_card(match: Column) -> Column:
    digits = F.reverse(F.translate(match, " -", ""))
    doubled = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + F.when(
        k % 2 == 1, F.substring(digits, k, 1).cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, k, 1).cast("int") + 1)))
    return F.when(F.length(digits).between(14, 19), doubled % 10 == 0).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(F.translate(match, "+ ().-", "")).between(10, 15)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["stop"].alias("stop")))


def pattern_spans(text: Column) -> Column:
    """All spans with a form of their own, by start and then kind."""
    tests = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
    needed = {"email": "@", "phone": "+"}
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in PATTERNS.items():
        spans = _of_kind(matches(text, F.lit(pattern), tests.get(kind)), kind)
        found.append(F.when(F.contains(text, F.lit(needed[kind])), spans).otherwise(none) if kind in needed else spans)
    return F.sort_array(F.concat(*found))


def _words_before(text: Column, at: Column) -> Column:
    """The last ``CONTEXT_WORDS`` words before a place, the nearest first."""
    few = F.reverse(words_of(F.substring(text, F.greatest(at - CONTEXT_CHARACTERS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARACTERS)))))
    return _whole_words(few, at <= CONTEXT_CHARACTERS, F.reverse(words_of(F.substring(text, F.lit(1), at))))


def _words_after(text: Column, at: Column) -> Column:
    """The first ``CONTEXT_WORDS`` words after a place."""
    rest = F.char_length(text) - at
    return _whole_words(words_of(F.substring(text, at + 1, F.lit(CONTEXT_CHARACTERS))), rest <= CONTEXT_CHARACTERS, words_of(F.substring(text, at + 1, rest)))


def _whole_words(few: Column, complete: Column, every: Column) -> Column:
    """The nearest words of ``few``, whose last one may be cut; of ``every`` if that one would be needed."""
    return F.slice(F.when(complete | (F.size(few) > CONTEXT_WORDS), few).otherwise(every), 1, CONTEXT_WORDS)


def find_personal_data(docs: DataFrame, least_texts: int = LEAST_TEXTS, least_share: float = LEAST_SHARE, least_bits: float = LEAST_BITS) -> DataFrame:
    """``doc_id``, ``id_key``, ``text_key``, ``base`` and ``spans`` for each different row of ``docs``, with ``copies``.

    ``base`` holds the spans with a form of their own, ``spans`` those and the disclosed terms, as
    structs of ``start``, ``kind`` (place in ``KINDS``) and ``stop``. A null text counts as empty.
    Repeated rows are one row here; ``copies`` says how many there are.
    """
    folder = fresh_dir(docs.sparkSession, "personal")
    keyed = docs.select("doc_id", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    near = F.transform("base", lambda s: F.struct(
        F.substring("text", s["start"] + 1, s["stop"] - s["start"]).alias("entity"),
        F.concat(_words_before(F.col("text"), s["start"]), _words_after(F.col("text"), s["stop"])).alias("terms")))
    (keyed.withColumn("base", pattern_spans(F.col("text"))).select("doc_id", "id_key", "text_key", "base", near.alias("near")).write.parquet(f"{folder}/base"))
    base = docs.sparkSession.read.parquet(f"{folder}/base")

    words = keyed.select("id_key", "text_key", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    texts = keyed.dropDuplicates(["text_key"]).select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    _disclosed_terms(base, texts, least_texts, least_share, least_bits).write.parquet(f"{folder}/terms")
    terms = docs.sparkSession.read.parquet(f"{folder}/terms")
    words.join(terms, "term").groupBy("id_key", "text_key").agg(F.collect_set("term").alias("terms")).write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")

    quoted = F.array_join(F.transform(F.reverse(F.array_sort("terms")), lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), "|")
    whole = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), quoted, F.lit(r")(?![^\x20\x09-\x0D])"))
    placed = keyed.join(found, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"]).withColumn("pattern", whole)
    placed = placed.select("id_key", "text_key", _of_kind(matches(F.col("text"), F.col("pattern")), "term").alias("more"))
    rows = base.groupBy("doc_id", "id_key", "text_key").agg(F.first("base").alias("base"), F.count(F.lit(1)).alias("copies"))
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    return (rows.join(placed, ["id_key", "text_key"], "left")
            .withColumn("spans", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", F.filter("more", lambda s: ~overlaps(s)))))).drop("more"))


def _disclosed_terms(base: DataFrame, words: DataFrame, least_texts: int, least_share: float, least_bits: float) -> DataFrame:
    """Terms beside an entity that give it away, judged by the different texts of the whole corpus.

    ``words`` has a row for each different word of each different text.
    """
    near = base.select("text_key", F.explode("near").alias("near")).select("text_key", "near.entity", "near.terms")
    together = (near.select("text_key", "entity", F.explode("terms").alias("term")).groupBy("entity", "term")
                .agg(F.count_distinct("text_key").alias("of_both")).where(F.col("of_both") >= least_texts))
    entities = near.groupBy("entity").agg(F.count_distinct("text_key").alias("of_entity"))
    terms = words.groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    share = F.col("of_both") / F.col("of_term")
    bits = F.log2(share * base.select("text_key").distinct().count() / F.col("of_entity"))
    return together.join(entities, "entity").join(terms, "term").where((share >= least_share) & (bits >= least_bits)).select("term").distinct()


def replace_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by the name of its kind, such as ``<email>``; disclosed terms are removed."""
    found = find_personal_data(docs).where(F.size("spans") > 0).select("id_key", "text_key", "spans")
    keyed = packed(docs).join(found, ["id_key", "text_key"], "left").select("row", "spans", "row.text")
    names = F.array(*[F.lit("" if kind == "term" else f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda seen, s: F.when(s["start"] >= seen["at"], F.struct(s["stop"].alias("at"), F.concat(seen["parts"], F.array(
        F.substring("text", seen["at"] + 1, s["start"] - seen["at"]), F.get(names, s["kind"]))).alias("parts"))).otherwise(F.struct(F.greatest(seen["at"], s["stop"]).alias("at"), seen["parts"].alias("parts")))
    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring("text", seen["at"] + 1, F.char_length("text")))
    cleaned = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.aggregate("spans", start, step, rest))
    return keyed.select(*(cleaned.alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns))
