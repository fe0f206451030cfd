"""Code audit over procedure source text, and read/write extraction from SQL text.

Everything is string and regex expressions evaluated per row in the JVM;
occurrence counts of literal keywords use the length difference after
``replace`` (non-overlapping, left to right) rather than a regex engine.
Aggregates (totals, risk counts, percentile, term counts) combine partially
on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm
from tracelake.functions.stats import histogram, one_row_join, top_k

# Control-flow keywords counted as decision points (lower-case, as matched).
CONTROL_KEYWORDS = ["if ", "else", "case ", "when ", "while ", "cursor ", "waitfor "]
# Statements that destroy data or objects.
DESTRUCTIVE_KEYWORDS = ["truncate table", "drop table", "delete from"]
# Stop words of SQL text, removed before counting terms (a default; callers pass their own).
SQL_STOP_WORDS = ["select", "from", "where", "and", "or", "as", "on", "join", "into", "insert",
                  "update", "set", "begin", "end", "declare", "null", "not", "the"]


def count_literal(text: Column, word: str) -> Column:
    """Non-overlapping occurrences of ``word`` in ``text``."""
    return ((F.char_length(text) - F.char_length(F.replace(text, F.lit(word), F.lit(""))))
            / F.lit(len(word))).cast("int")


def code_metrics(code: DataFrame) -> DataFrame:
    """Per procedure: lines, characters, control points, dynamic SQL, destructive
    commands, temp-table references, CRUD flags and loops (on the lower-cased body,
    comments included)."""
    s = F.lower(F.col("body"))
    control = None
    for kw in CONTROL_KEYWORDS:
        c = count_literal(s, kw)
        control = c if control is None else control + c
    destructive = None
    for kw in DESTRUCTIVE_KEYWORDS:
        c = count_literal(s, kw)
        destructive = c if destructive is None else destructive + c
    has_insert = s.contains("insert into")
    has_update = s.contains("update ")
    has_delete = s.contains("delete ")
    return code.select(
        "object_id", "object_name",
        (count_literal(F.col("body"), "\n") + 1).cast("int").alias("n_lines"),
        F.char_length("body").cast("int").alias("n_chars"),
        control.cast("int").alias("control_points"),
        s.contains("exec").alias("dynamic_sql"),
        destructive.cast("int").alias("destructive"),
        F.regexp_count(s, F.lit(r"(?U)#\w+")).cast("int").alias("temp_refs"),
        has_insert.alias("has_insert"), has_update.alias("has_update"),
        has_delete.alias("has_delete"),
        (~(has_insert | has_update | has_delete)).alias("read_only"),
        (s.contains("cursor ") | s.contains("while ")).alias("has_loop"))


def _counts_to_rows(one_row: DataFrame, label_col: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn one row of named counts into one row per label (no extra scan)."""
    arr = F.array(*[F.struct(F.lit(lbl).alias(label_col), F.col(c).cast("bigint").alias("n"))
                    for lbl, c in pairs])
    return one_row.select(F.explode(arr).alias("r")).select(f"r.{label_col}", "r.n")


def code_risks(metrics: DataFrame) -> DataFrame:
    """Procedures carrying each risk: dynamic SQL, destructive commands, temp tables, loops."""
    agg = metrics.agg(F.count_if("dynamic_sql").alias("a"),
                      F.count_if(F.col("destructive") > 0).alias("b"),
                      F.count_if(F.col("temp_refs") > 0).alias("c"),
                      F.count_if("has_loop").alias("d"))
    return _counts_to_rows(agg, "risk", [("dynamic_sql", "a"), ("destructive", "b"),
                                         ("temp_tables", "c"), ("loops", "d")])


def crud_profile(metrics: DataFrame) -> DataFrame:
    """Procedures that insert, update, delete, or only read."""
    agg = metrics.agg(F.count_if("has_insert").alias("a"), F.count_if("has_update").alias("b"),
                      F.count_if("has_delete").alias("c"), F.count_if("read_only").alias("d"))
    return _counts_to_rows(agg, "operation", [("insert", "a"), ("update", "b"),
                                              ("delete", "c"), ("read_only", "d")])


def god_objects(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest procedures by lines."""
    return top_k(metrics, [F.col("n_lines").desc(), F.col("object_name").asc(),
                           F.col("object_id").asc()], k) \
        .select("rank", "object_id", "object_name", "n_lines", "n_chars", "control_points")


def complexity_outliers(metrics: DataFrame, q: float = 0.95) -> DataFrame:
    """Exact ``q`` quantile (linear interpolation) of control points and the count above it."""
    stats = metrics.agg(F.percentile(F.col("control_points").cast("double"), F.lit(q)).alias("threshold"),
                        F.avg(F.col("control_points").cast("double")).alias("mean_control"))
    above = one_row_join(metrics.select("control_points"), stats) \
        .agg(F.count_if(F.col("control_points") > F.col("threshold")).alias("n_above"))
    return one_row_join(stats, above).select("threshold", "n_above", "mean_control")


def code_totals(metrics: DataFrame) -> DataFrame:
    """Procedures analysed, total and mean lines, share with dynamic SQL."""
    agg = metrics.agg(F.count(F.lit(1)).alias("n_objects"),
                      F.sum(F.col("n_lines").cast("bigint")).alias("total_lines"),
                      F.count_if("dynamic_sql").alias("_dyn"))
    return agg.select(
        "n_objects", F.coalesce("total_lines", F.lit(0)).cast("bigint").alias("total_lines"),
        F.try_divide(F.col("total_lines").cast("double"), F.col("n_objects")).alias("avg_lines"),
        F.try_divide(F.col("_dyn") * F.lit(100.0), F.col("n_objects")).alias("pct_dynamic"))


TOKEN = r"[\p{L}\p{N}_]+"


def term_frequency(code: DataFrame, stop_words: Sequence[str] = SQL_STOP_WORDS, k: int = 100,
                   min_chars: int = 3) -> DataFrame:
    """Most frequent terms of procedure text (runs of letters, digits and '_'), stop words removed."""
    terms = code.select(F.explode(F.regexp_extract_all(F.lower("body"), F.lit(TOKEN), 0)).alias("term"))
    terms = terms.where((F.char_length("term") >= min_chars) & ~F.col("term").isin(list(stop_words)))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("term").asc()], k).select("rank", "term", "n")


def code_length_histogram(metrics: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(metrics, "n_lines", bins)


# --- comment/literal stripping and flags ------------------------------------------------

# One left-to-right lexer pass: whichever of line comment, block comment or
# string literal starts first is consumed whole, so '--' inside a literal or a
# quote inside a comment is handled right. Possessive loops keep the regex
# engine iterative on long literals.
_LEX = r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'[^']*+(?:''[^']*+)*+(?:'|\z)"


def strip_comments_and_literals(body) -> Column:
    """Body with comments and single-quoted literals replaced by one blank each."""
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(b, _LEX, " ")


def clean_sql(body) -> Column:
    """Lower-cased body without comments and literals, white-space runs collapsed to one blank."""
    return F.trim(F.regexp_replace(F.lower(strip_comments_and_literals(body)), r"\s+", " "))


def code_flags(code: DataFrame) -> DataFrame:
    """External loads (bulk insert, openrowset, openquery), table creation and dynamic SQL."""
    t = clean_sql("body")
    return code.select(
        "object_id", "object_name",
        (t.contains("bulk insert") | t.contains("openrowset") | t.contains("openquery"))
        .alias("external_sources"),
        t.contains("create table").alias("creates_tables"),
        (t.contains("sp_executesql") | t.rlike(r"exec[ (]")).alias("dynamic_sql"))


# --- read/write extraction ----------------------------------------------------------------

_W = r"[\p{L}\p{N}_#$]"
_NAME = rf"((?:{_W}++\.){{0,3}}+{_W}++)"  # possessive: a name is never cut short to make a pattern fit
# Words that can follow FROM/INTO/UPDATE but are not table names.
_NOT_NAMES = ["select", "set", "where", "on", "as", "values", "default", "exec", "execute",
              "table", "into", "from", "join", "inner", "left", "right", "full", "outer",
              "cross", "group", "order", "having", "union", "with", "output", "top", "openrowset",
              "openquery", "opendatasource", "when", "then", "matched", "statistics", "next"]
_TOP = r"(?:top ?\([^()]*\) ?(?:percent )?|top \d+ (?:percent )?)?"
# Patterns are tried at every character, so each begins with a cheap look at the word that must follow. Written names
# are only looked at, not taken, so that a name which is a keyword too can begin the next match.
_WRITE_PATTERN = (
    r"(?=[iudcmt])\b(?:into "               # INSERT INTO, SELECT .. INTO, MERGE INTO
    rf"|insert {_TOP}(?!into\b)"            # INSERT t, BULK INSERT t
    rf"|(?=update )(?<!\bon )update {_TOP}"
    rf"|(?=delete )(?<!\bon )delete {_TOP}(?:from )?"
    r"|create table |merge (?!into\b)|truncate table )"
    rf"(?={_NAME})")
# FROM after DELETE names a written table, after FETCH a cursor.
_NOT_READ = r"(?<!\bdelete )(?<!\btop ?\(\) ?)(?<!\b(?:next|prior|first|last|fetch) )"
# One entry of a FROM list: a table, a function call or a subquery, with or without an alias and its columns.
_ITEM = rf"(?:{_NAME}(?: ?\(\))?|\(\))(?: (?:as )?{_W}++(?: ?\(\))?)?+".replace(_NAME, f"(?:{_NAME[1:-1]})")
_READ_PATTERN = rf"(?=from|join|using){_NOT_READ}\b(?:from|join|using)(?: | ?(?=\())({_ITEM}(?: ?, ?{_ITEM})*+)"
_CALL = rf"^(?:(?:{_NAME[1:-1]}) ?)?\(\)"
_ALIASED = rf"(?:\b(?:from|join|using|update|into)|,) ?({_NAME[1:-1]} (?:as )?{_W}++)"
_CTE_PATTERN = rf"(?:\bwith|,) ?({_W}++) ?(?:\(\) ?)?as ?\(\)"
# Aliases and names of common table expressions hold within one statement; these words start one.
_STATEMENT = (r";|(?=[iudmtewfocb])(?=\b(?:insert|update|delete|merge|truncate|declare|exec|execute|while|fetch|open|create"
              r"|bulk) )(?<!\bon )(?<!\bthen )|(?=with )(?<=[)\w] )(?=with [\p{L}\p{N}_]++ ?(?:\([^()]*\) ?)?as ?\()")
_LOCK = r"(?:nolock|rowlock|updlock|holdlock|tablockx?|paglock|xlock|readpast|readuncommitted)"
_HINTS = rf" ?\bwith ?\([^()]*(?:\([^()]*\)[^()]*)*\)| ?\( ?{_LOCK}(?: ?, ?{_LOCK})* ?\)"


def _last_part(c: Column) -> Column:
    return F.element_at(F.split(c, r"\."), -1)


def _scopes(text: Column) -> Column:
    """The text with every pair of parentheses taken out and put in front, innermost first, closed by ';'.

    '()' stays in its place. What a subquery reads then stands beside no word of the query around it.
    """
    def peel(state: Column, _: Column) -> Column:
        inner = F.regexp_extract_all(state["rest"], F.lit(r"\(([^()]*)\)"), 1)
        more = F.struct(F.regexp_replace(state["rest"], r"\([^()]*\)", "\x01").alias("rest"),
                        F.concat(state["out"], inner).alias("out"), F.size(state["out"]).alias("before"))
        return F.when(F.size(state["out"]) > state["before"], more).otherwise(state)  # nothing new: all pairs are out

    start = F.struct(text.alias("rest"), F.array().cast("array<string>").alias("out"), F.lit(-1).alias("before"))
    flat = F.aggregate(F.sequence(F.lit(1), count_literal(text, "(")), start, peel,
                       lambda s: F.concat(F.array_join(s["out"], " ; "), F.lit(" ; "), s["rest"]))
    return F.when(F.contains(text, F.lit("(")), F.replace(flat, F.lit("\x01"), F.lit("()"))).otherwise(text)


def _statement_names(text: Column) -> Column:
    """Names in one statement: written and read tables, tables with their aliases, common table expressions."""
    none = F.array().cast("array<string>")
    writes = F.regexp_extract_all(text, F.lit(_WRITE_PATTERN), 1)
    lists = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_READ_PATTERN), 1), lambda x: F.split(x, " ?, ?")))
    tables = F.filter(lists, lambda x: ~x.rlike(_CALL))
    return F.struct(F.transform(writes, _last_part).alias("w"), F.transform(tables, lambda x: _last_part(F.split(x, " ")[0])).alias("r"),
                    F.regexp_extract_all(text, F.lit(_ALIASED), 1).alias("aliased"),
                    F.when(text.contains("()"), F.regexp_extract_all(text, F.lit(_CTE_PATTERN), 1)).otherwise(none).alias("ctes"),
                    text.rlike(r"as ?\(\) ?$").alias("goes_on"))


def extract_edges(code: DataFrame) -> DataFrame:
    """Tables each procedure reads (FROM, JOIN, USING, subqueries) and writes
    (INSERT, SELECT INTO, UPDATE, DELETE, TRUNCATE, CREATE TABLE, MERGE targets), from its text.

    Comments, literals and table hints are removed first, brackets and schema
    prefixes dropped, cursors and variables left out. The name of a common table
    expression hides a table in its own statement only, and UPDATE/DELETE targets
    given by alias are resolved to the table that the same statement gives this alias.
    Output: object_id, process_name, table_name (normalised), relation ('LEE' read /
    'ESCRIBE' write), is_temp.
    """
    text = F.regexp_replace(F.regexp_replace(clean_sql("body"), r"[\[\]\"\x01]", ""), r" ?\. ?", ".")
    base = code.select("object_id", F.col("object_name").alias("process_name"), F.regexp_replace(text, _HINTS, "").alias("_t"))
    # one step a projection, so that no step is computed again for every use of its result
    base = base.select("object_id", "process_name", F.transform(F.split("_t", _STATEMENT), _scopes).alias("_t"))
    base = base.select("object_id", "process_name", F.transform("_t", _statement_names).alias("_n"))

    def tables(s: Column, i: Column) -> Column:
        before = F.get("_n", i - 1)  # WITH .. AS (..) belongs to the statement after it
        hidden = F.concat(s["ctes"], F.when(before["goes_on"], before["ctes"]).otherwise(F.array().cast("array<string>")))

        def resolve(x: Column) -> Column:
            given = F.get(F.filter(s["aliased"], lambda t: t.endswith(F.concat(F.lit(" "), x))), F.lit(0))
            return F.coalesce(F.when(~x.isin(_NOT_NAMES), _last_part(F.split(given, " ")[0])), x)

        return F.struct(F.array_except(F.transform(s["w"], resolve), hidden).alias("w"), F.array_except(s["r"], hidden).alias("r"))

    base = base.select("object_id", "process_name", F.transform("_n", tables).alias("_s"))

    def keep(x: Column) -> Column:
        return (~x.isin(_NOT_NAMES)) & (~x.startswith("@")) & x.rlike(r"[\p{L}_#]")

    def related(part: str, relation: str) -> Column:
        found = F.filter(F.array_distinct(F.flatten(F.col(f"_s.{part}"))), keep)
        return F.transform(found, lambda x: F.struct(x.alias("t"), F.lit(relation).alias("rel")))

    rows = base.select("object_id", "process_name", F.explode(F.concat(related("w", "ESCRIBE"), related("r", "LEE"))).alias("e"))
    return (rows.select("object_id", "process_name", norm("e.t").alias("table_name"),
                        F.col("e.rel").alias("relation"))
                .withColumn("is_temp", F.col("table_name").startswith("#"))
                .dropDuplicates(["object_id", "table_name", "relation"]))


def extraction_accuracy(extracted: DataFrame, knowledge: DataFrame) -> DataFrame:
    """How well the text extractor recovers reviewed knowledge, per procedure.

    Compares the (table, relation) pairs of ``extract_edges`` with those of
    reviewed knowledge rows (inputs read 'LEE', outputs written 'ESCRIBE'),
    for procedures that have both a reviewed row and extracted code. Output:
    object_id, process_name, n_extracted, n_known, n_both, precision, recall
    (null when the denominator is 0).
    """
    reviewed = knowledge.where(F.col("reviewed"))
    known = reviewed.select("object_id", F.explode(F.concat(
        F.transform("inputs", lambda x: F.struct(x.alias("table_name"), F.lit("LEE").alias("relation"))),
        F.transform("outputs", lambda x: F.struct(x.alias("table_name"), F.lit("ESCRIBE").alias("relation")))
    )).alias("k")).select("object_id", "k.table_name", "k.relation", F.lit(0).alias("_e"), F.lit(1).alias("_k"))
    # both sides are stacked and counted, so the extraction runs once
    pairs = (extracted.select("object_id", "table_name", "relation", F.lit(1).alias("_e"), F.lit(0).alias("_k")).unionByName(known)
                      .groupBy("object_id", "table_name", "relation").agg(F.max("_e").alias("_e"), F.max("_k").alias("_k"))
                      .groupBy("object_id")
                      .agg(F.sum("_e").alias("n_extracted"), F.sum("_k").alias("n_known"),
                           F.sum(F.col("_e") * F.col("_k")).alias("n_both"))
                      .where("n_extracted > 0"))
    return (pairs.join(reviewed.select("object_id", "process_name"), "object_id")
                 .select("object_id", "process_name", "n_extracted", "n_known", "n_both")
                 .withColumn("precision", F.try_divide(F.col("n_both").cast("double"), F.col("n_extracted")))
                 .withColumn("recall", F.try_divide(F.col("n_both").cast("double"), F.col("n_known"))))
