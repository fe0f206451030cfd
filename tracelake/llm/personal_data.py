"""Personal data: patterns find e-mail addresses, IP addresses, card and phone numbers; corpus statistics find
the words that give them away.

Values that belong together are one protected entity: addresses of a mail domain, machines of a network, numbers that
differ in their last four digits. A word discloses an entity if seeing the word tells much about it. That is their
pointwise mutual information over all documents, log2(N n(entity, word) / (n(entity) n(word))), measured against the
information that the entity itself carries, log2(N / n(entity)). The quotient is 1 if the word occurs with the entity
only, and near 0 if the word is common elsewhere. Words around a value are generalised from one threshold on and removed from a second one on.

All of it is DataFrame work: the patterns run in the JVM, and the counts are aggregations that are combined before
each shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import stored

# The patterns, in the order in which spans with the same start are listed. Runs are matched possessively and start
# where a run starts, so that long runs take linear time; what they match stays the same.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}  # a text without this character has no match
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]|)"
_MARK = "\x01"
_WORD = r"[\p{L}]{3,}+"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _found(text: Column, pattern: str, keep) -> Column:
    """Places of the matches for which ``keep(match)`` holds, as an array of struct(start, end, value) in code points.

    Every match is put between marks; the parts between marks are then gaps and matches in turn.
    """
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    first = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"] & keep(part), F.concat(state["found"], F.array(span)))
                         .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, first, step, lambda s: s["found"])).otherwise(none)


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"),
                                                 s["value"].alias("value")))


def pattern_spans(text: Column) -> Column:
    """Sorted array of struct(start, kind, end, value) of all patterns; ``kind`` is the place in ``KINDS``."""
    clean = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, "\x02")).otherwise(text)
    by_kind = []
    for kind, pattern in PATTERNS.items():
        found = _of_kind(_found(clean, pattern, partial(_valid, kind)), KINDS.index(kind))
        if kind in _NEEDS:
            none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
            found = F.when(F.contains(clean, F.lit(_NEEDS[kind])), found).otherwise(none)
        by_kind.append(found)
    return F.array_sort(F.concat(*by_kind))


def entity(span: Column) -> Column:
    """The protected entity that a pattern's match belongs to."""
    kind, value = span["kind"], span["value"]
    digits = _digits(value)
    return (F.when(kind == KINDS.index("email"), F.lower(F.substring_index(value, "@", -1)))
             .when(kind == KINDS.index("ip"), F.substring_index(value, ".", 3))
             .otherwise(F.substring(digits, F.lit(1), F.length(digits) - 4)))


def _nearby_words(text: Column, span: Column, reach: int) -> Column:
    """Words of three letters or more within ``reach`` characters before and after a span, as struct(start, end, value)."""
    size = F.length(text)
    start, end = F.greatest(span["start"] - reach, F.lit(0)), F.least(span["end"] + reach, size)

    def words(a: Column, b: Column) -> Column:
        """Words between two places; one that the places may have cut is left out."""
        found = _found(F.substring(text, a + 1, b - a), _WORD, lambda m: F.lit(True))
        found = F.filter(found, lambda w: ((w["start"] > 0) | (a == 0) | (a == span["end"]))
                         & ((w["end"] < b - a) | (b == size) | (b == span["start"])))
        return F.transform(found, lambda w: F.struct((w["start"] + a).alias("start"), (w["end"] + a).alias("end"),
                                                     F.lower(w["value"]).alias("value")))

    return F.concat(words(start, span["start"]), words(span["end"], end))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 80, min_docs: int = 3,
         generalise: float = 0.5, remove: float = 0.9) -> DataFrame:
    """Spans of personal data in every whole text.

    Output: doc_id, text_key (a hash that tells rows with a repeated id apart), base and terms: sorted arrays of
    struct(start, kind, end, ...) in code points, the end exclusive; terms have their disclosure (0 to 1) and whether
    they are to be removed. A word counts as disclosing only if it stands within ``reach`` characters of values
    of the same entity in at least ``min_docs`` different texts. Null texts count as empty. Rows come out as they go in.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spanned = rows.withColumn("base", pattern_spans(F.col("text")))
    near = F.flatten(F.transform("base", lambda s: F.transform(
        _nearby_words(F.col("text"), s, reach),
        lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("word"), entity(s).alias("entity")))))
    found = stored(spanned.select("doc_id", "text_key", "base", F.when(F.size("base") > 0, near).alias("near")))

    texts = found.where(F.size("base") > 0).dropDuplicates(["text_key"])  # copies of a text are no further evidence
    entities = (texts.select(F.explode(F.array_distinct(F.transform("base", entity))).alias("entity"))
                     .groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")))
    pairs = (texts.select(F.explode(F.array_distinct(F.transform("near", lambda w: F.struct(w["word"], w["entity"])))).alias("p"))
                  .groupBy("p.word", "p.entity").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_docs))
    words = (rows.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]++"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    ratio = F.log2(F.col("n") * F.col("n_both") / (F.col("n_entity") * F.greatest("n_word", "n_both"))) \
        / F.log2(F.greatest(F.col("n") / F.col("n_entity"), F.lit(1.0001)))
    telling = (pairs.join(entities, "entity").join(words, "word").join(F.broadcast(total))  # one row
                    .select("word", "entity", F.least(ratio, F.lit(1.0)).alias("disclosure"))
                    .where(F.col("disclosure") >= generalise))
    terms = (found.where(F.size("base") > 0).select("doc_id", "text_key", F.explode("near").alias("w"))
                  .select("doc_id", "text_key", "w.start", "w.end", "w.word", "w.entity").join(telling, ["word", "entity"])
                  .groupBy("doc_id", "text_key", "start", "end").agg(F.max("disclosure").alias("disclosure"))
                  .groupBy("doc_id", "text_key")
                  .agg(F.sort_array(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosure",
                                                            (F.col("disclosure") >= remove).alias("removed")))).alias("terms")))
    terms = terms.select(F.col("doc_id").alias("term_id"), F.col("text_key").alias("term_key"), "terms")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,disclosure:double,removed:boolean>>")
    return (found.join(terms, F.col("doc_id").eqNullSafe(F.col("term_id")) & (F.col("text_key") == F.col("term_key")), "left")
                 .select("doc_id", "text_key", "base", F.coalesce("terms", none).alias("terms")))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def report(found: DataFrame) -> DataFrame:
    """Counts and places per document from ``find``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    def plain(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat(plain("base"), plain("terms")))).alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars", **options) -> DataFrame:
    """The rows of ``docs`` with personal data replaced in the text.

    Pattern matches become [EMAIL], [IP], [CARD] or [PHONE]; disclosing words become [TERM] or nothing. Where spans
    overlap, the first one's replacement stands for all. ``size_col``, if present, gets the new length.
    """
    found = find(docs, id_col, text_col, **options)
    keys = ["doc_id", "text_key"]

    def spans_of(column: str, removed) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                                      removed(s).alias("removed")))

    spans = F.concat(spans_of("base", lambda s: F.lit(False)), spans_of("terms", lambda s: s["removed"]))
    some = (found.where((F.size("base") > 0) | (F.size("terms") > 0)).select(*keys, F.array_sort(spans).alias("spans"))
                 .dropDuplicates(keys).select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans"))
    text = F.coalesce(docs[text_col], F.lit(""))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        sign = F.when(s["removed"], F.lit("")).otherwise(F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], gap, sign)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(some["spans"], start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(some, docs[id_col].eqNullSafe(some["span_id"]) & (F.xxhash64(text) == some["span_key"]), "left")
    new = F.when(some["spans"].isNull(), docs[text_col]).otherwise(clean)
    out = [new.alias(c) if c == text_col else
           F.when(some["spans"].isNull(), docs[c]).otherwise(F.length(clean).cast(docs.schema[c].dataType)).alias(c) if c == size_col else
           docs[c] for c in docs.columns]
    return joined.select(*out)
