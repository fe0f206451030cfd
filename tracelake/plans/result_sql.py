"""SQL (DuckDB dialect) stating the expected result of queries, used by the tests.

Each statement reads the extract tables registered as views under their own
names (sys_objects, sys_columns, sys_types, sys_dependencies, sys_modules,
proc_knowledge, extract_replies). The shared steps are written once as common
table expressions and composed; the statements are plain SQL with no engine
specifics beyond DuckDB's list functions.
"""

from __future__ import annotations

# N(x): white space trimmed at both ends, then lower-cased.
_N = "lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def _n(expr: str) -> str:
    return _N.format(x=expr)


def _n_strip(expr: str) -> str:
    """White space trimmed at both ends (case kept)."""
    return "regexp_replace(" + expr + ", '^\\s+|\\s+$', '', 'g')"


def _clean(lst: str) -> str:
    """Distinct, sorted, normalised, non-empty items of a list (null list -> empty)."""
    return ("list_sort(list_distinct(list_filter(list_transform(coalesce(" + lst + ", []::VARCHAR[]), "
            "lambda x: " + _n("x") + "), lambda x: x IS NOT NULL AND x <> '')))")


# Current knowledge: latest row per procedure with cleaned lists.
KNOWLEDGE_CURRENT_CTE = f"""
k AS (
  SELECT object_id, process_name, {_clean('inputs')} AS inputs, {_clean('outputs')} AS outputs,
         external_sources, creates_tables, reviewed, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC) AS rn
        FROM proc_knowledge) WHERE rn = 1
)"""

# Roles: generator when the table is written, else user.
ROLES_CTE = KNOWLEDGE_CURRENT_CTE + """,
touch AS (
  SELECT object_id, unnest(outputs) AS table_name, 1 AS w FROM k
  UNION ALL SELECT object_id, unnest(inputs), 0 FROM k
),
roles AS (
  SELECT table_name, object_id, CASE WHEN max(w) = 1 THEN 'generador' ELSE 'usuario' END AS role
  FROM touch GROUP BY table_name, object_id
)"""

PROCESS_CLASS_CTE = """
pc AS (
  SELECT object_id, process_name,
         CASE WHEN len(outputs) > 0 THEN 'generador' ELSE 'usuario' END AS process_type,
         CAST(len(inputs) AS INTEGER) AS inputs_count, CAST(len(outputs) AS INTEGER) AS outputs_count,
         external_sources, creates_tables, reviewed
  FROM k
)"""

# Declared dependencies of procedures on business entities.
DECLARED_DEPS_CTE = """
dd AS (
  SELECT o.name AS process, d.referenced_entity_name AS table_name, o.type_desc AS object_type,
         'DEPENDENCY' AS action
  FROM sys_dependencies d JOIN sys_objects o ON o.object_id = d.referencing_id
  WHERE trim(o.type) = 'P'
    AND (lower(d.referenced_entity_name) LIKE 'od_%' OR lower(d.referenced_entity_name) LIKE 'xtmp_%')
)"""

TABLE_MASTER_CTE = DECLARED_DEPS_CTE + """,
tmaster AS (
  SELECT printf('tb_%05d', row_number() OVER (ORDER BY table_name)) AS table_id, table_name
  FROM (SELECT DISTINCT table_name FROM dd WHERE table_name IS NOT NULL)
)"""

TABLE_ID_LOOKUP_CTE = """
names AS (SELECT DISTINCT unnest(inputs) AS table_name FROM k
          UNION SELECT DISTINCT unnest(outputs) FROM k),
hit AS (SELECT """ + _n("table_name") + """ AS key, min(table_id) AS table_id FROM tmaster GROUP BY 1),
tid AS (
  SELECT n.table_name, coalesce(h.table_id, 'T_' || left(n.table_name, 10)) AS table_id,
         h.table_id IS NOT NULL AS in_master
  FROM names n LEFT JOIN hit h ON h.key = n.table_name
)"""

TABLE_CLASS_CTE = """
pcnt AS (
  SELECT r.table_name,
         count(*) FILTER (WHERE r.role = 'generador') AS n_generators,
         count(*) FILTER (WHERE r.role = 'usuario') AS n_users,
         count(*) FILTER (WHERE r.role = 'generador' AND k.external_sources) AS n_external,
         count(*) FILTER (WHERE r.role = 'generador' AND k.creates_tables) AS n_creators
  FROM roles r JOIN k USING (object_id) GROUP BY r.table_name
),
tc AS (
  SELECT p.table_name, t.table_id, CASE WHEN n_generators > 0 THEN 'generada' ELSE 'origen' END AS table_type,
         n_generators, n_users, n_external, n_creators
  FROM pcnt p JOIN tid t USING (table_name)
)"""

_CLASS = ("WITH " + ROLES_CTE + "," + PROCESS_CLASS_CTE + "," + TABLE_MASTER_CTE + ","
          + TABLE_ID_LOOKUP_CTE + "," + TABLE_CLASS_CTE)

# Decoded knowledge: table-id items replaced by their (normalised) table names.
KNOWLEDGE_DECODED_CTE = """
idmap AS (SELECT lower(table_id) AS key, """ + _n("table_name") + """ AS name FROM tmaster),
kx AS (
  SELECT k.object_id, 'i' AS side, x.item FROM k, unnest(k.inputs) AS x(item)
  UNION ALL SELECT k.object_id, 'o', x.item FROM k, unnest(k.outputs) AS x(item)
),
kdec AS (
  SELECT kx.object_id, kx.side, coalesce(m.name, kx.item) AS item
  FROM kx LEFT JOIN idmap m ON m.key = lower(kx.item)
),
kd AS (
  SELECT k.object_id, k.process_name,
         coalesce((SELECT list_sort(list_distinct(list(item))) FROM kdec WHERE kdec.object_id = k.object_id
                   AND side = 'i'), []::VARCHAR[]) AS inputs,
         coalesce((SELECT list_sort(list_distinct(list(item))) FROM kdec WHERE kdec.object_id = k.object_id
                   AND side = 'o'), []::VARCHAR[]) AS outputs,
         k.external_sources, k.creates_tables, k.reviewed
  FROM k
)"""

PAIRS_CTE = """
pd AS (SELECT DISTINCT """ + _n("process") + """ AS process_name, """ + _n("table_name") + """ AS table_name
       FROM dd),
pi AS (SELECT DISTINCT """ + _n("process_name") + """ AS process_name, item AS table_name
       FROM (SELECT process_name, unnest(list_concat(inputs, outputs)) AS item FROM kd)),
cp AS (
  SELECT coalesce(pd.process_name, pi.process_name) AS process_name,
         coalesce(pd.table_name, pi.table_name) AS table_name,
         CASE WHEN pd.process_name IS NOT NULL AND pi.process_name IS NOT NULL THEN 'both'
              WHEN pd.process_name IS NOT NULL THEN 'declared' ELSE 'inferred' END AS side
  FROM pd FULL OUTER JOIN pi ON pd.process_name = pi.process_name AND pd.table_name = pi.table_name
)"""

_COVER = ("WITH " + KNOWLEDGE_CURRENT_CTE + "," + TABLE_MASTER_CTE + "," + KNOWLEDGE_DECODED_CTE + ","
          + PAIRS_CTE)

GRAPH_EDGES_CTE = """
cand AS (
  SELECT """ + _n("process") + """ AS src, """ + _n("table_name") + """ AS dst, 'USA' AS relation, 1 AS p FROM dd
  UNION ALL
  SELECT x.item, """ + _n("o.name") + """, 'LEE', 2 FROM k JOIN sys_objects o USING (object_id),
         unnest(k.inputs) AS x(item)
  UNION ALL
  SELECT """ + _n("o.name") + """, x.item, 'ESCRIBE', 3 FROM k JOIN sys_objects o USING (object_id),
         unnest(k.outputs) AS x(item)
),
ge AS (SELECT src, dst, arg_max(relation, p) AS relation FROM cand GROUP BY src, dst),
gn AS (
  SELECT name, CASE WHEN max(proc) = 1 THEN 'StoredProcedure'
                    WHEN name LIKE '%xtmp%' THEN 'Temporal' ELSE 'Tabla' END AS node_type
  FROM (SELECT src AS name, CASE WHEN relation IN ('USA', 'ESCRIBE') THEN 1 ELSE 0 END AS proc FROM ge
        UNION ALL SELECT dst, CASE WHEN relation = 'LEE' THEN 1 ELSE 0 END FROM ge)
  GROUP BY name
)"""

_GRAPH = "WITH " + KNOWLEDGE_CURRENT_CTE + "," + DECLARED_DEPS_CTE + "," + GRAPH_EDGES_CTE

RESULT_SQL: dict[str, str] = {
    "knowledge_current": "WITH " + KNOWLEDGE_CURRENT_CTE + " SELECT * FROM k",
    "process_class": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + PROCESS_CLASS_CTE + " SELECT * FROM pc",
    "generators_by_table": "WITH " + KNOWLEDGE_CURRENT_CTE + """
        SELECT x.table_name, k.object_id, k.process_name, k.inputs, k.external_sources, k.creates_tables
        FROM k, unnest(k.outputs) AS x(table_name)""",
    "table_process_roles": "WITH " + ROLES_CTE + " SELECT table_name, object_id, role FROM roles",
    "process_complexity": "WITH " + ROLES_CTE + "," + PROCESS_CLASS_CTE + """
        SELECT object_id, process_name, process_type, inputs_count, outputs_count, creates_tables
        FROM pc WHERE object_id IN (SELECT object_id FROM roles)""",
    "table_id_lookup": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + TABLE_MASTER_CTE + "," + TABLE_ID_LOOKUP_CTE
                       + " SELECT table_name, table_id, in_master FROM tid",
    "table_class": _CLASS + " SELECT * FROM tc",
}

# The counts of system_stats (its generated_at column is the run's own stamp).
SYSTEM_STATS_COUNTS_SQL = _CLASS + """
        SELECT (SELECT count(*) FROM tc) AS total_tables, (SELECT count(*) FROM pc) AS total_processes,
               (SELECT count(*) FROM tc WHERE table_type = 'generada') AS generated_tables,
               (SELECT count(*) FROM tc WHERE table_type = 'origen') AS origin_tables,
               (SELECT count(*) FROM pc WHERE process_type = 'generador') AS generators,
               (SELECT count(*) FROM pc WHERE process_type = 'usuario') AS users"""

RESULT_SQL.update({
    "risk_flags": _CLASS + """
        SELECT 'hot_table' AS kind, table_name AS ref, table_name AS name, n_users AS metric
        FROM tc WHERE n_users > 20
        UNION ALL
        SELECT 'complex_process', CAST(object_id AS VARCHAR), process_name, inputs_count
        FROM pc WHERE inputs_count > 8""",
    "top_used_tables": _CLASS + """
        SELECT CAST(row_number() OVER (ORDER BY n_users DESC, table_name) AS INTEGER) AS rank,
               table_name, n_users FROM tc ORDER BY n_users DESC, table_name LIMIT 10""",
    "top_generated_tables": _CLASS + """
        SELECT CAST(row_number() OVER (ORDER BY n_generators DESC, table_name) AS INTEGER) AS rank,
               table_name, n_generators, n_users, n_external, n_creators
        FROM tc WHERE n_generators > 0 ORDER BY n_generators DESC, table_name LIMIT 10""",
    "top_complex_processes": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + PROCESS_CLASS_CTE + """
        SELECT CAST(row_number() OVER (ORDER BY inputs_count DESC, process_name, object_id) AS INTEGER) AS rank,
               object_id, process_name, inputs_count, outputs_count
        FROM pc ORDER BY inputs_count DESC, process_name, object_id LIMIT 10""",
    "top_origin_tables": _CLASS + """
        SELECT CAST(row_number() OVER (ORDER BY n_users DESC, table_name) AS INTEGER) AS rank,
               table_name, n_users
        FROM tc WHERE table_type = 'origen' AND n_users > 0 ORDER BY n_users DESC, table_name LIMIT 15""",
    "external_processes": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + PROCESS_CLASS_CTE + """
        SELECT CAST(row_number() OVER (ORDER BY object_id) AS INTEGER) AS rank, object_id, process_name,
               inputs_count, outputs_count, count(*) OVER () AS n_total
        FROM pc WHERE external_sources ORDER BY object_id LIMIT 10""",
    "catalog_columns": """
        SELECT o.object_id, o.name AS table_name, c.column_id, c.name AS column_name, t.name AS data_type,
               c.max_length, c.is_nullable
        FROM sys_objects o JOIN sys_columns c ON c.object_id = o.object_id
             JOIN sys_types t ON t.user_type_id = c.user_type_id
        WHERE trim(o.type) = 'U' AND (lower(o.name) LIKE 'od_%' OR lower(o.name) LIKE 'xtmp_%')""",
    "declared_deps": "WITH " + DECLARED_DEPS_CTE + " SELECT * FROM dd",
    "latest_module_text": """
        SELECT object_id, arg_max_null(definition, captured_at) AS definition, max(captured_at) AS captured_at,
               count(DISTINCT captured_at) AS n_captures
        FROM sys_modules GROUP BY object_id""",
    "procedure_code": """
        WITH lm AS (SELECT object_id, arg_max_null(definition, captured_at) AS definition
                    FROM sys_modules GROUP BY object_id)
        SELECT o.object_id, o.name AS object_name, o.type_desc AS object_type, lm.definition AS body
        FROM sys_objects o JOIN lm USING (object_id)
        WHERE trim(o.type) = 'P' AND lm.definition IS NOT NULL
          AND (lower(lm.definition) LIKE '%od_%' OR lower(lm.definition) LIKE '%xtmp_%'
               OR lower(lm.definition) LIKE '%insert into%')""",
    "table_master": "WITH " + TABLE_MASTER_CTE + " SELECT table_id, table_name FROM tmaster",
    "name_flags": """
        SELECT object_id, name AS process_name,
               lower(name) LIKE '%cargar%' OR lower(name) LIKE '%importar%' AS external_sources,
               lower(name) LIKE '%crear%' OR lower(name) LIKE '%generar%' AS creates_tables
        FROM sys_objects WHERE trim(type) = 'P'""",
    "knowledge_seed": """
        SELECT object_id, name AS process_name, []::VARCHAR[] AS inputs, []::VARCHAR[] AS outputs,
               lower(name) LIKE '%cargar%' OR lower(name) LIKE '%importar%' AS external_sources,
               lower(name) LIKE '%crear%' OR lower(name) LIKE '%generar%' AS creates_tables,
               false AS reviewed
        FROM sys_objects WHERE trim(type) = 'P'""",
    "pending_processes": "WITH " + KNOWLEDGE_CURRENT_CTE + """,
        lm AS (SELECT object_id, arg_max_null(definition, captured_at) AS definition
               FROM sys_modules GROUP BY object_id)
        SELECT o.object_id, o.name AS process_name, lm.definition AS body
        FROM sys_objects o LEFT JOIN lm USING (object_id)
        WHERE trim(o.type) = 'P' AND o.object_id NOT IN (SELECT object_id FROM k WHERE reviewed)""",
    "knowledge_decoded": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + TABLE_MASTER_CTE + "," + KNOWLEDGE_DECODED_CTE
                         + " SELECT * FROM kd",
    "pairs_declared": _COVER + " SELECT * FROM pd",
    "pairs_inferred": _COVER + " SELECT * FROM pi",
    "coverage_pairs": _COVER + " SELECT * FROM cp",
    "coverage_summary": _COVER + """
        SELECT (SELECT count(*) FROM pd) AS declared, (SELECT count(*) FROM pi) AS inferred,
               count(*) FILTER (WHERE side = 'declared') AS only_declared,
               count(*) FILTER (WHERE side = 'both') AS both,
               count(*) FILTER (WHERE side = 'inferred') AS only_inferred,
               count(*) AS universe,
               CASE WHEN (SELECT count(*) FROM pd) = 0 THEN 0.0
                    ELSE 100.0 * count(*) FILTER (WHERE side = 'inferred') / (SELECT count(*) FROM pd) END
                 AS uplift_pct
        FROM cp""",
    "graph_edges": _GRAPH + " SELECT src, dst, relation FROM ge",
    "graph_nodes": _GRAPH + " SELECT name, node_type FROM gn",
    "graph_roots": _GRAPH + " SELECT name, node_type FROM gn WHERE name NOT IN (SELECT dst FROM ge)",
    "graph_leaves": _GRAPH + " SELECT name, node_type FROM gn WHERE name NOT IN (SELECT src FROM ge)",
    "graph_counts": _GRAPH + """
        SELECT (SELECT count(*) FROM gn) AS n_nodes, (SELECT count(*) FROM ge) AS n_edges,
               (SELECT count(*) FROM ge WHERE relation = 'USA') AS n_usa,
               (SELECT count(*) FROM ge WHERE relation = 'LEE') AS n_lee,
               (SELECT count(*) FROM ge WHERE relation = 'ESCRIBE') AS n_escribe,
               (SELECT count(*) FROM dd) AS n_declared_rows,
               (SELECT count(*) FROM (SELECT DISTINCT """ + _n("process") + ", " + _n("table_name")
                   + """ FROM dd)) AS n_declared_pairs""",
})

# --- code audit ---------------------------------------------------------------------

_PROC_CODE_CTE = """
lm AS (SELECT object_id, arg_max_null(definition, captured_at) AS definition FROM sys_modules GROUP BY object_id),
pcode AS (
  SELECT o.object_id, o.name AS object_name, o.type_desc AS object_type, lm.definition AS body
  FROM sys_objects o JOIN lm USING (object_id)
  WHERE trim(o.type) = 'P' AND lm.definition IS NOT NULL
    AND (lower(lm.definition) LIKE '%od_%' OR lower(lm.definition) LIKE '%xtmp_%'
         OR lower(lm.definition) LIKE '%insert into%')
)"""


def _count(s: str, kw: str) -> str:
    """Non-overlapping occurrences of the literal ``kw`` in ``s``."""
    return f"((length({s}) - length(replace({s}, '{kw}', ''))) // {len(kw)})"


# Control keywords of the complexity score, counted in the lower-cased body.
CONTROL_KEYWORDS = ["if ", "else", "case ", "when ", "while ", "cursor ", "waitfor "]

CODE_METRICS_CTE = _PROC_CODE_CTE + """,
cm AS (
  SELECT object_id, object_name,
         CAST(""" + _count("s", "\n") + """ + 1 AS INTEGER) AS n_lines,
         CAST(length(body) AS INTEGER) AS n_chars,
         CAST(""" + " + ".join(_count("s", k) for k in CONTROL_KEYWORDS) + """ AS INTEGER) AS control_points,
         contains(s, 'exec') AS dynamic_sql,
         CAST(""" + " + ".join(_count("s", k) for k in ["truncate table", "drop table", "delete from"]) + """
              AS INTEGER) AS destructive,
         CAST(len(regexp_extract_all(s, '#[\\p{L}\\p{Nd}\\p{M}_]+')) AS INTEGER) AS temp_refs,
         contains(s, 'insert into') AS has_insert, contains(s, 'update ') AS has_update,
         contains(s, 'delete ') AS has_delete,
         NOT (contains(s, 'insert into') OR contains(s, 'update ') OR contains(s, 'delete ')) AS read_only,
         contains(s, 'cursor ') OR contains(s, 'while ') AS has_loop
  FROM (SELECT *, lower(body) AS s FROM pcode)
)"""

_CODE = "WITH " + CODE_METRICS_CTE


def _histogram(source: str, x: str, bins: int) -> str:
    return f"""
        , xs AS (SELECT CAST({x} AS DOUBLE) AS x FROM {source}),
        mm AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins} AS w FROM xs),
        b AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})),
        placed AS (SELECT CASE WHEN mm.w = 0 THEN 0
                               ELSE least(CAST(floor((x - mm.lo) / mm.w) AS INTEGER), {bins} - 1) END AS bin
                   FROM xs, mm)
        SELECT b.bin, mm.lo + b.bin * mm.w AS bin_lo, mm.lo + b.bin * mm.w + mm.w AS bin_hi,
               (SELECT count(*) FROM placed p WHERE p.bin = b.bin) AS n
        FROM b, mm"""


# Stop words of the term-frequency test.
TEST_STOP_WORDS = ["select", "from", "where", "and", "or", "as", "on", "join", "into", "insert", "update",
                   "set", "begin", "end", "declare", "null", "not", "the"]


def term_frequency_sql(stop_words: list[str], k: int = 100) -> str:
    words = ", ".join(f"'{w}'" for w in stop_words)
    return "WITH " + _PROC_CODE_CTE + f""",
        tok AS (SELECT unnest(regexp_extract_all(lower(body), '[\\p{{L}}\\p{{Nd}}_]+')) AS term FROM pcode),
        cnt AS (SELECT term, count(*) AS n FROM tok
                WHERE length(term) >= 3 AND term NOT IN ({words}) GROUP BY term)
        SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
        FROM cnt ORDER BY n DESC, term LIMIT {k}"""


RESULT_SQL.update({
    "code_metrics": _CODE + " SELECT * FROM cm",
    "code_risks": _CODE + """
        SELECT 'dynamic_sql' AS risk, count(*) FILTER (WHERE dynamic_sql) AS n FROM cm
        UNION ALL SELECT 'destructive', count(*) FILTER (WHERE destructive > 0) FROM cm
        UNION ALL SELECT 'temp_tables', count(*) FILTER (WHERE temp_refs > 0) FROM cm
        UNION ALL SELECT 'loops', count(*) FILTER (WHERE has_loop) FROM cm""",
    "crud_profile": _CODE + """
        SELECT 'insert' AS operation, count(*) FILTER (WHERE has_insert) AS n FROM cm
        UNION ALL SELECT 'update', count(*) FILTER (WHERE has_update) FROM cm
        UNION ALL SELECT 'delete', count(*) FILTER (WHERE has_delete) FROM cm
        UNION ALL SELECT 'read_only', count(*) FILTER (WHERE read_only) FROM cm""",
    "god_objects": _CODE + """
        SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, object_name, object_id) AS INTEGER) AS rank,
               object_id, object_name, n_lines, n_chars, control_points
        FROM cm ORDER BY n_lines DESC, object_name, object_id LIMIT 20""",
    "complexity_outliers": _CODE + """
        , q AS (SELECT quantile_cont(control_points, 0.95) AS threshold, avg(control_points) AS mean_control
                FROM cm)
        SELECT q.threshold, (SELECT count(*) FROM cm WHERE control_points > q.threshold) AS n_above,
               q.mean_control
        FROM q""",
    "code_totals": _CODE + """
        SELECT count(*) AS n_objects, CAST(sum(n_lines) AS BIGINT) AS total_lines,
               sum(n_lines) / count(*) AS avg_lines,
               100.0 * count(*) FILTER (WHERE dynamic_sql) / count(*) AS pct_dynamic
        FROM cm""",
    "histogram_code_length": _CODE + _histogram("cm", "n_lines", 50),
    "histogram_users": _CLASS + _histogram("tc", "n_users", 20),
    "term_frequency": term_frequency_sql(TEST_STOP_WORDS),
})

# --- structure ----------------------------------------------------------------------

_CATALOG_COLUMNS_CTE = """
cc AS (
  SELECT o.object_id, o.name AS table_name, c.column_id, c.name AS column_name, t.name AS data_type,
         c.max_length, c.is_nullable
  FROM sys_objects o JOIN sys_columns c ON c.object_id = o.object_id
       JOIN sys_types t ON t.user_type_id = c.user_type_id
  WHERE trim(o.type) = 'U' AND (lower(o.name) LIKE 'od_%' OR lower(o.name) LIKE 'xtmp_%')
)"""


def _category(name: str) -> str:
    low = f"lower({name})"
    return (f"CASE WHEN contains({low}, 'xtmp') OR contains({low}, '#') THEN 'Temporal (XTMP)' "
            f"WHEN contains({low}, 'od_') THEN 'Operacional (OD)' WHEN contains({low}, 'dim') THEN 'Dimensión' "
            f"WHEN contains({low}, 'fact') THEN 'Hechos' ELSE 'Otro' END")


TABLE_PROFILE_CTE = _CATALOG_COLUMNS_CTE + """,
tp AS (
  SELECT object_id, any_value(table_name) AS table_name, count(*) AS n_columns,
         count(*) FILTER (WHERE is_nullable) AS n_nullable, count(DISTINCT data_type) AS n_types,
         100.0 * count(*) FILTER (WHERE is_nullable) / count(*) AS pct_nullable,
         """ + _category("any_value(table_name)") + """ AS category
  FROM cc GROUP BY object_id
)"""

_STRUCT = "WITH " + TABLE_PROFILE_CTE

# Business domains by keyword, first match wins, on the lower-cased table name.
TEST_DOMAIN_RULES = [
    ("VENTA", ["venta", "pedido", "liquidado"]),
    ("CLIENTE", ["cliente", "cartera"]),
    ("PRODUCTO", ["producto", "inventario"]),
    ("PROGRAMACION", ["programacion", "visita"]),
    ("REPORTE", ["reporte", "avance"]),
    ("TEMPORAL", ["xtmp", "tmp"]),
    ("FUERZA_VENTA", ["fuerza_venta", "vendedor", "supervisor"]),
    ("CIUDAD", ["ciudad", "ruta"]),
]


def _domain(name: str) -> str:
    parts = []
    for label, words in TEST_DOMAIN_RULES:
        cond = " OR ".join(f"contains(lower({name}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " ELSE 'OTROS' END"


RESULT_SQL.update({
    "table_profile": _STRUCT + " SELECT * FROM tp",
    "table_category": """
        SELECT """ + _category("name") + """ AS category, count(*) AS n
        FROM sys_objects WHERE trim(type) = 'U' GROUP BY 1""",
    "type_counts": "WITH " + _CATALOG_COLUMNS_CTE + " SELECT data_type, count(*) AS n FROM cc GROUP BY data_type",
    "type_counts_topn": "WITH " + _CATALOG_COLUMNS_CTE + """,
        tcn AS (SELECT data_type, count(*) AS n FROM cc GROUP BY data_type),
        r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, data_type) AS INTEGER) AS rank, data_type, n FROM tcn)
        SELECT rank, data_type, n FROM r WHERE rank <= 10
        UNION ALL SELECT 11, 'OTROS', CAST(sum(n) AS BIGINT) FROM r WHERE rank > 10 HAVING count(*) > 0""",
    "type_shares": "WITH " + _CATALOG_COLUMNS_CTE + """
        SELECT count(*) AS n_columns,
               CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE contains(data_type, 'char'))
                    / count(*) END AS pct_text,
               CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE contains(data_type, 'date'))
                    / count(*) END AS pct_date,
               CASE WHEN count(*) = 0 THEN false ELSE 100.0 * count(*) FILTER (WHERE contains(data_type, 'char'))
                    / count(*) > 70 END AS text_alert
        FROM cc""",
    "wide_tables": _STRUCT + """
        SELECT CAST(row_number() OVER (ORDER BY n_columns DESC, table_name, object_id) AS INTEGER) AS rank,
               object_id, table_name, n_columns, n_columns > 50 AS over_50,
               (SELECT count(*) FROM tp WHERE n_columns > 50) AS n_over_50
        FROM tp ORDER BY n_columns DESC, table_name, object_id LIMIT 20""",
    "histogram_width": _STRUCT + _histogram("tp", "n_columns", 30),
    "prefix_counts": _CLASS + """
        , pf AS (SELECT split_part(table_name, '_', 1) AS prefix, count(*) AS n FROM tc
                 WHERE contains(table_name, '_') GROUP BY 1)
        SELECT prefix, n, CASE WHEN r <= 10 THEN CAST(r AS INTEGER) END AS rank
        FROM (SELECT *, row_number() OVER (ORDER BY n DESC, prefix) AS r FROM pf)""",
    "domain_counts": _CLASS + " SELECT " + _domain("table_name") + " AS domain, count(*) AS n FROM tc GROUP BY 1",
    "label_shorten": _CLASS + """
        SELECT table_name AS name,
               CASE WHEN length(table_name) > 30 THEN left(table_name, 30) || '...' ELSE table_name END AS label,
               regexp_replace(table_name, '[^A-Za-z0-9_\\-]', '_', 'g') AS file_name
        FROM tc""",
})

# --- analysis network -----------------------------------------------------------------

DEPENDENCY_EDGES_CTE = """
dcand AS (
  SELECT x.item AS src, """ + _n("k.process_name") + """ AS dst, 'usa' AS relation, 1 AS p
  FROM roles r JOIN k USING (object_id), unnest(k.inputs) AS x(item) WHERE r.role = 'generador'
  UNION ALL
  SELECT """ + _n("k.process_name") + """, r.table_name, 'genera', 2
  FROM roles r JOIN k USING (object_id) WHERE r.role = 'generador'
  UNION ALL
  SELECT """ + _n("k.process_name") + """, r.table_name, 'usa', 1
  FROM roles r JOIN k USING (object_id) WHERE r.role = 'usuario'
),
de AS (SELECT src, dst, arg_max(relation, p) AS relation FROM dcand GROUP BY src, dst),
nn AS (SELECT src AS name FROM de UNION SELECT dst FROM de UNION SELECT table_name FROM tc),
nd AS (
  SELECT nn.name, CASE WHEN nn.name IN (SELECT table_name FROM tc) THEN 'tabla' ELSE 'sp' END AS node_kind,
         (SELECT count(*) FROM de WHERE de.dst = nn.name) AS in_degree,
         (SELECT count(*) FROM de WHERE de.src = nn.name) AS out_degree
  FROM nn
)"""

_NET = _CLASS + "," + DEPENDENCY_EDGES_CTE

RESULT_SQL.update({
    "dependency_edges": _NET + " SELECT src, dst, relation FROM de",
    "node_degree": _NET + " SELECT name, node_kind, in_degree, out_degree, in_degree + out_degree AS degree FROM nd",
    "degree_centrality": _NET + """
        , c AS (SELECT name, CASE WHEN (SELECT count(*) FROM nd) = 1 THEN 0.0
                                  ELSE (in_degree + out_degree) / ((SELECT count(*) FROM nd) - 1) END AS centrality
                FROM nd)
        SELECT name, centrality,
               CASE WHEN r <= 10 THEN CAST(r AS INTEGER) END AS rank
        FROM (SELECT *, row_number() OVER (ORDER BY centrality DESC, name) AS r FROM c)""",
    "histogram_degree": _NET + _histogram("nd", "in_degree + out_degree", 30).replace(
        "AS n\n        FROM b, mm", "AS n, (SELECT avg(x) FROM xs) AS mean\n        FROM b, mm"),
})

# --- lineage (acyclic table graphs: the walk below ends only when no cycle exists) ------------

_LINEAGE = "WITH RECURSIVE " + KNOWLEDGE_CURRENT_CTE + """,
e AS (SELECT DISTINCT o.item AS src, i.item AS dst FROM k, unnest(k.outputs) AS o(item), unnest(k.inputs) AS i(item)
      WHERE o.item <> i.item),
w(root, node, d) AS (SELECT src, dst, 1 FROM e
                     UNION SELECT w.root, e.dst, w.d + 1 FROM w JOIN e ON e.src = w.node),
closure AS (SELECT root, node, CAST(min(d) AS INTEGER) AS min_depth, CAST(max(d) AS INTEGER) AS max_depth
            FROM w GROUP BY root, node),
gens AS (SELECT t AS table_name, count(*) FILTER (WHERE w) AS n_generators
         FROM (SELECT unnest(outputs) AS t, true AS w FROM k UNION ALL SELECT unnest(inputs), false FROM k)
         GROUP BY t),
ls AS (
  SELECT g.table_name, g.n_generators = 0 AS is_origin, g.n_generators,
         (SELECT count(*) FROM closure c JOIN gens o ON o.table_name = c.node
          WHERE c.root = g.table_name AND o.n_generators = 0) AS n_origins,
         coalesce((SELECT list_sort(list(c.node)) FROM closure c JOIN gens o ON o.table_name = c.node
                   WHERE c.root = g.table_name AND o.n_generators = 0), []::VARCHAR[]) AS origins,
         coalesce((SELECT max(c.max_depth) FROM closure c WHERE c.root = g.table_name), 0) AS max_depth,
         false AS has_cycle, []::VARCHAR[] AS cycle_nodes
  FROM gens g
),
gb AS (SELECT x.table_name, k.object_id, k.process_name, k.inputs
       FROM k, unnest(k.outputs) AS x(table_name))"""

RESULT_SQL.update({
    "lineage_closure": _LINEAGE + " SELECT * FROM closure",
    "lineage_summary": _LINEAGE + " SELECT * FROM ls",
    "process_contribution": _LINEAGE + """
        SELECT gb.table_name, gb.object_id, gb.process_name,
               CAST(CASE WHEN len(list_filter(gb.inputs, lambda x: x <> gb.table_name)) = 0 THEN 0
                    ELSE 1 + (SELECT max(ls.max_depth) FROM ls
                              WHERE list_contains(gb.inputs, ls.table_name) AND ls.table_name <> gb.table_name)
                    END AS INTEGER) AS contribution_depth
        FROM gb""",
    "lineage_stats": _LINEAGE + """
        SELECT count(*) AS n_tables, count(*) FILTER (WHERE is_origin) AS n_origins,
               count(*) FILTER (WHERE NOT is_origin) AS n_generated,
               (SELECT count(*) FROM gb) AS n_generator_relations,
               CAST(coalesce(max(max_depth), 0) AS INTEGER) AS max_depth,
               count(*) FILTER (WHERE has_cycle) AS n_cyclic
        FROM ls""",
    "top_origin_fanin": _LINEAGE + """
        SELECT CAST(row_number() OVER (ORDER BY n_origins DESC, table_name) AS INTEGER) AS rank,
               table_name, n_origins, CAST(max_depth AS INTEGER) AS max_depth
        FROM ls WHERE NOT is_origin ORDER BY n_origins DESC, table_name LIMIT 5""",
})

# --- extractor replies and knowledge refresh ---------------------------------------------------

REPLY_PARSE_CTE = """
rp0 AS (SELECT DISTINCT * FROM extract_replies),
rp1 AS (
  SELECT *, """ + _n_strip("CASE WHEN contains(reply, '```') THEN regexp_extract(reply, "
                           "'```[^\\n]*\\n([\\s\\S]*?)(```|$)', 1) ELSE reply END") + """ AS p
  FROM rp0
),
rp2 AS (
  SELECT *, CASE WHEN reply IS NULL OR """ + _n_strip("reply") + """ = '' THEN 'empty'
                 WHEN NOT (regexp_matches(p, '^\\{[\\s\\S]*\\}$') AND coalesce(json_valid(p), false))
                 THEN 'malformed' END AS error
  FROM rp1
),
rp AS (
  SELECT reply_id, object_id, received_at,
         CASE WHEN error IS NULL THEN """ + _clean("try_cast(json_extract(p, '$.inputs') AS VARCHAR[])") + """
              ELSE []::VARCHAR[] END AS inputs,
         CASE WHEN error IS NULL THEN """ + _clean("try_cast(json_extract(p, '$.outputs') AS VARCHAR[])") + """
              ELSE []::VARCHAR[] END AS outputs,
         CASE WHEN error IS NULL THEN coalesce(try_cast(json_extract(p, '$.external_sources') AS BOOLEAN), false)
              ELSE false END AS external_sources,
         CASE WHEN error IS NULL THEN coalesce(try_cast(json_extract(p, '$.creates_tables') AS BOOLEAN), false)
              ELSE false END AS creates_tables,
         error, process_name
  FROM rp2
),
upd AS (
  SELECT object_id, arg_max(rp, (received_at, reply_id)) AS u FROM rp WHERE error IS NULL GROUP BY object_id
)"""

RESULT_SQL.update({
    "reply_parse": "WITH " + REPLY_PARSE_CTE + """
        SELECT reply_id, object_id, received_at, inputs, outputs, external_sources, creates_tables, error
        FROM rp""",
    "knowledge_upsert": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + REPLY_PARSE_CTE + """
        SELECT coalesce(k.object_id, upd.object_id) AS object_id,
               coalesce(k.process_name, """ + _n_strip("upd.u.process_name") + """) AS process_name,
               CASE WHEN upd.object_id IS NULL THEN k.inputs ELSE upd.u.inputs END AS inputs,
               CASE WHEN upd.object_id IS NULL THEN k.outputs ELSE upd.u.outputs END AS outputs,
               CASE WHEN upd.object_id IS NULL THEN k.external_sources ELSE upd.u.external_sources END
                 AS external_sources,
               CASE WHEN upd.object_id IS NULL THEN k.creates_tables ELSE upd.u.creates_tables END
                 AS creates_tables,
               CASE WHEN upd.object_id IS NULL THEN k.reviewed ELSE true END AS reviewed,
               CASE WHEN upd.object_id IS NULL THEN k.updated_at ELSE upd.u.received_at END AS updated_at
        FROM k FULL OUTER JOIN upd ON k.object_id = upd.object_id""",
    "reply_stream_upsert": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + REPLY_PARSE_CTE + """,
        j AS (SELECT k.*, upd.object_id AS uid, upd.u,
                     upd.object_id IS NOT NULL AND (k.object_id IS NULL OR upd.u.received_at > k.updated_at)
                       AS take
              FROM k FULL OUTER JOIN upd ON k.object_id = upd.object_id)
        SELECT coalesce(object_id, uid) AS object_id,
               coalesce(process_name, """ + _n_strip("u.process_name") + """) AS process_name,
               CASE WHEN take THEN u.inputs ELSE inputs END AS inputs,
               CASE WHEN take THEN u.outputs ELSE outputs END AS outputs,
               CASE WHEN take THEN u.external_sources ELSE external_sources END AS external_sources,
               CASE WHEN take THEN u.creates_tables ELSE creates_tables END AS creates_tables,
               CASE WHEN take THEN true ELSE reviewed END AS reviewed,
               CASE WHEN take THEN u.received_at ELSE updated_at END AS updated_at
        FROM j""",
})

_PENDING_CTE = """
pend AS (SELECT o.object_id, o.name AS pname FROM sys_objects o
         WHERE trim(o.type) = 'P' AND o.object_id NOT IN (SELECT object_id FROM k WHERE reviewed)),
pupd AS (SELECT upd.* FROM upd JOIN pend USING (object_id)),
refreshed AS (
  SELECT coalesce(k.object_id, pupd.object_id) AS object_id,
         CASE WHEN pupd.object_id IS NULL THEN k.process_name ELSE pend.pname END AS process_name,
         CASE WHEN pupd.object_id IS NULL THEN k.inputs ELSE pupd.u.inputs END AS inputs,
         CASE WHEN pupd.object_id IS NULL THEN k.outputs ELSE pupd.u.outputs END AS outputs,
         CASE WHEN pupd.object_id IS NULL THEN k.external_sources ELSE pupd.u.external_sources END
           AS external_sources,
         CASE WHEN pupd.object_id IS NULL THEN k.creates_tables ELSE pupd.u.creates_tables END AS creates_tables,
         CASE WHEN pupd.object_id IS NULL THEN k.reviewed ELSE true END AS reviewed,
         CASE WHEN pupd.object_id IS NULL THEN k.updated_at ELSE pupd.u.received_at END AS updated_at
  FROM k FULL OUTER JOIN pupd ON k.object_id = pupd.object_id
       LEFT JOIN pend ON pend.object_id = pupd.object_id
)"""

_PROCESS_MASTER_CTE = """
pnames AS (SELECT DISTINCT process AS process_name FROM dd WHERE process IS NOT NULL),
pbody AS (SELECT object_name, arg_max(body, object_id) AS body FROM pcode GROUP BY object_name),
pm AS (
  SELECT printf('SP_%05d', row_number() OVER (ORDER BY n.process_name)) AS process_id, n.process_name,
         coalesce(b.body, 'CÓDIGO NO DISPONIBLE') AS body,
         CAST(length(coalesce(b.body, 'CÓDIGO NO DISPONIBLE')) AS INTEGER) AS body_length,
         b.body IS NOT NULL AS has_code
  FROM pnames n LEFT JOIN pbody b ON b.object_name = n.process_name
),
dn AS (
  SELECT pm.process_id, pm.process_name, tmaster.table_id, tmaster.table_name, dd.object_type, dd.action
  FROM dd JOIN pm ON pm.process_name = dd.process JOIN tmaster ON tmaster.table_name = dd.table_name
)"""

_MASTERS = "WITH " + TABLE_MASTER_CTE + "," + _PROC_CODE_CTE + "," + _PROCESS_MASTER_CTE

RESULT_SQL.update({
    "knowledge_refresh": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + REPLY_PARSE_CTE + "," + _PENDING_CTE
                         + " SELECT * FROM refreshed",
    "incremental_summary": "WITH " + KNOWLEDGE_CURRENT_CTE + "," + REPLY_PARSE_CTE + "," + _PENDING_CTE + """,
        per AS (SELECT object_id, count(*) AS n, count(*) FILTER (WHERE error IS NULL) AS ok
                FROM rp WHERE object_id IN (SELECT object_id FROM pend) GROUP BY object_id)
        SELECT (SELECT count(*) FROM pend) AS n_pending,
               (SELECT count(*) FROM per WHERE ok > 0) AS n_done,
               (SELECT count(*) FROM per WHERE ok = 0) AS n_failed,
               (SELECT count(*) FROM pend WHERE object_id NOT IN (SELECT object_id FROM per)) AS n_without_reply,
               (SELECT count(*) FROM refreshed) AS n_knowledge""",
    "process_master": _MASTERS + " SELECT * FROM pm",
    "deps_normalized": _MASTERS + " SELECT * FROM dn",
    "masters_build": _MASTERS + """
        SELECT 'processes' AS master, count(*) AS n_rows FROM pm
        UNION ALL SELECT 'processes_with_code', count(*) FILTER (WHERE has_code) FROM pm
        UNION ALL SELECT 'tables', count(*) FROM tmaster
        UNION ALL SELECT 'dependencies', count(*) FROM dn""",
    "catalog_ingest": "WITH " + _CATALOG_COLUMNS_CTE + "," + DECLARED_DEPS_CTE + "," + _PROC_CODE_CTE + """
        SELECT 'columns' AS layer, (SELECT count(*) FROM cc) AS n_rows
        UNION ALL SELECT 'dependencies', (SELECT count(*) FROM dd)
        UNION ALL SELECT 'code', (SELECT count(*) FROM pcode)""",
    "graph_build": _GRAPH + " SELECT src, dst, relation FROM ge",
})

RESULT_SQL.update({
    "stale_knowledge": "WITH " + KNOWLEDGE_CURRENT_CTE + """,
        lt AS (SELECT object_id, max(captured_at) AS captured_at, count(DISTINCT captured_at) AS n_captures
               FROM sys_modules GROUP BY object_id)
        SELECT k.object_id, k.process_name, k.reviewed, k.updated_at, lt.captured_at, lt.n_captures
        FROM k JOIN lt USING (object_id)
        WHERE lt.captured_at > k.updated_at
          AND k.object_id IN (SELECT object_id FROM sys_objects WHERE trim(type) = 'P')""",
})

# Probe tables of the parameterised lineage queries: the two tables with most users and the two with most
# generators (ties by name), plus one absent name.
_PROBE_TABLES_CTE = """
probe AS (
  SELECT table_name AS name FROM (SELECT table_name FROM tc ORDER BY n_users DESC, table_name LIMIT 2)
  UNION SELECT table_name FROM (SELECT table_name FROM tc ORDER BY n_generators DESC, table_name LIMIT 2)
  UNION SELECT 'objeto_inexistente_000'
)"""

RESULT_SQL.update({
    "impact_closure": _CLASS.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _PROBE_TABLES_CTE + """,
        e AS (SELECT DISTINCT o.item AS src, i.item AS dst FROM k, unnest(k.outputs) AS o(item),
              unnest(k.inputs) AS i(item) WHERE o.item <> i.item),
        down(name, affected, d) AS (
          SELECT e.dst, e.src, 1 FROM e WHERE e.dst IN (SELECT name FROM probe)
          UNION SELECT down.name, e.src, down.d + 1 FROM down JOIN e ON e.dst = down.affected)
        SELECT name, affected, CAST(min(d) AS INTEGER) AS min_depth FROM down GROUP BY name, affected""",
})

_LINEAGE_BODY = _LINEAGE[len("WITH RECURSIVE " + KNOWLEDGE_CURRENT_CTE) + 1:]

RESULT_SQL.update({
    "lineage_of": _CLASS.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _PROBE_TABLES_CTE + "," + _LINEAGE_BODY + """,
        contrib AS (
          SELECT gb.table_name, gb.object_id,
                 CAST(CASE WHEN len(list_filter(gb.inputs, lambda x: x <> gb.table_name)) = 0 THEN 0
                      ELSE 1 + (SELECT max(ls.max_depth) FROM ls
                                WHERE list_contains(gb.inputs, ls.table_name) AND ls.table_name <> gb.table_name)
                      END AS INTEGER) AS contribution_depth
          FROM gb)
        SELECT ls.table_name, ls.is_origin, ls.n_origins, ls.origins, ls.max_depth, ls.has_cycle,
               contrib.object_id, contrib.contribution_depth
        FROM ls LEFT JOIN contrib ON contrib.table_name = ls.table_name
        WHERE ls.table_name IN (SELECT name FROM probe)""",
})

RESULT_SQL.update({
    "upstream_levels": _CLASS.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _PROBE_TABLES_CTE + """,
        formers AS (SELECT DISTINCT """ + _n("dd.table_name") + """ AS t, o.object_id
                    FROM dd JOIN sys_objects o ON """ + _n("o.name") + " = " + _n("dd.process") + """
                    WHERE trim(o.type) = 'P'),
        steps AS (SELECT DISTINCT f.t AS src, x.item AS dst FROM formers f JOIN k USING (object_id),
                  unnest(k.inputs) AS x(item)),
        lv(root, table_name, level) AS (
          SELECT name, name, 0 FROM probe
          UNION SELECT lv.root, s.dst, lv.level + 1 FROM lv JOIN steps s ON s.src = lv.table_name
          WHERE lv.level < 10)
        SELECT root, table_name, CAST(min(level) AS INTEGER) AS level FROM lv GROUP BY root, table_name""",
})

_LEVELS = RESULT_SQL["upstream_levels"].rsplit("SELECT root, table_name, CAST(min(level)", 1)[0] + """,
        levels AS (SELECT root, table_name, CAST(min(level) AS INTEGER) AS level FROM lv GROUP BY root, table_name),
        tf AS (SELECT l.root, l.table_name, l.level, f.object_id
               FROM levels l JOIN formers f ON f.t = l.table_name WHERE l.level < 10)"""

RESULT_SQL.update({
    "tree_summary": _LEVELS + """
        SELECT l.root, CAST(max(l.level) AS INTEGER) AS max_level, count(*) AS n_tables,
               count(DISTINCT l.level) AS n_levels,
               (SELECT count(DISTINCT object_id) FROM tf WHERE tf.root = l.root) AS n_processes,
               count(*) FILTER (WHERE l.table_name NOT IN (SELECT t FROM formers)) AS n_origins,
               (SELECT count(DISTINCT object_id) FROM tf WHERE tf.root = l.root
                  AND object_id NOT IN (SELECT object_id FROM k)) AS n_without_knowledge
        FROM levels l GROUP BY l.root""",
    "critical_points": _LEVELS + """,
        named AS (SELECT tf.root, tf.level, """ + _n("o.name") + """ AS name, k.external_sources, k.creates_tables
                  FROM tf JOIN k USING (object_id) JOIN sys_objects o USING (object_id))
        SELECT root, 'external' AS kind, name, CAST(min(level) AS INTEGER) AS level FROM named
        WHERE external_sources GROUP BY root, name
        UNION ALL SELECT root, 'creator', name, CAST(min(level) AS INTEGER) FROM named
        WHERE creates_tables GROUP BY root, name
        UNION ALL SELECT root, 'origin', table_name, level FROM levels
        WHERE table_name NOT IN (SELECT t FROM formers)""",
})

RESULT_SQL.update({
    "procedure_impact": RESULT_SQL["impact_closure"].rsplit("SELECT name, affected, CAST(min(d)", 1)[0] + """,
        present AS (SELECT name FROM probe WHERE name IN (SELECT unnest(list_concat(inputs, outputs)) FROM k)),
        reach AS (SELECT name, name AS affected, 0 AS d FROM present UNION ALL SELECT name, affected, d FROM down),
        readers AS (SELECT k.object_id, k.process_name, x.item AS affected FROM k, unnest(k.inputs) AS x(item))
        SELECT reach.name, readers.object_id, any_value(readers.process_name) AS process_name,
               CAST(min(reach.d) AS INTEGER) AS min_depth
        FROM reach JOIN readers USING (affected) GROUP BY reach.name, readers.object_id""",
})

# The hub of the read/write graph: the node with the most incident edges (ties: smallest name).
_HUB_CTE = """,
hub AS (SELECT name FROM (SELECT src AS name FROM ge UNION ALL SELECT dst FROM ge)
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)"""

RESULT_SQL.update({
    "incident_edges": _GRAPH + _HUB_CTE + """
        SELECT 'in' AS side, src, dst, relation FROM ge WHERE dst = (SELECT name FROM hub)
        UNION ALL SELECT 'out', src, dst, relation FROM ge WHERE src = (SELECT name FROM hub)""",
    "ego_subgraph": _GRAPH + _HUB_CTE + """,
        v AS (SELECT name FROM hub UNION SELECT src FROM ge WHERE dst = (SELECT name FROM hub)
              UNION SELECT dst FROM ge WHERE src = (SELECT name FROM hub))
        SELECT src, dst, relation FROM ge WHERE src IN (SELECT name FROM v) AND dst IN (SELECT name FROM v)""",
})
