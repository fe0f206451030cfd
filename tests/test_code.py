"""Text extraction of read/write edges on made-up procedure bodies, and the extractor accuracy."""

from __future__ import annotations

import pytest

from tracelake.operators import code as code_ops

CSCHEMA = "object_id bigint, object_name string, object_type string, body string"
KSCHEMA = ("object_id bigint, process_name string, inputs array<string>, outputs array<string>, "
           "external_sources boolean, creates_tables boolean, reviewed boolean, updated_at timestamp")


def body_from_edges(name, inputs, output):
    """A made-up procedure body that reads ``inputs`` and writes ``output``, with distracting comments."""
    lines = [f"CREATE PROCEDURE {name} AS BEGIN", "-- FROM ghost_table", "/* JOIN other_ghost */"]
    if inputs:
        joins = " ".join(f"JOIN [dbo].[{t}] t{i} ON t{i}.id = t0.id" for i, t in enumerate(inputs[1:], 1))
        lines.append(f"INSERT INTO dbo.{output} (a) SELECT t0.x FROM {inputs[0]} t0 {joins}")
    else:
        lines.append(f"INSERT INTO {output} (a) VALUES (1)")
    lines.append("SELECT 'FROM not_a_table' AS s")
    lines.append("END")
    return "\r\n".join(lines)


CASES = [
    (1, "sp_one", ["od_a", "od_b"], "od_c"),
    (2, "sp_two", ["od_c"], "xtmp_d"),
    (3, "sp_three", [], "od_e"),
    (4, "sp_four", ["od_a", "od_b", "od_f"], "od_g"),
]


def test_round_trip_of_synthesised_code(spark):
    code = spark.createDataFrame([(i, n, "SQL_STORED_PROCEDURE", body_from_edges(n, ins, out))
                                  for i, n, ins, out in CASES], CSCHEMA)
    got = {(r.object_id, r.table_name, r.relation) for r in code_ops.extract_edges(code).collect()}
    want = {(i, t, "LEE") for i, _, ins, _ in CASES for t in ins} | {(i, out, "ESCRIBE") for i, _, _, out in CASES}
    assert got == want


@pytest.mark.parametrize("body, writes, reads", [
    ("SELECT * FROM od_compañía", set(), {"od_compañía"}),
    ("SELECT * FROM OPENROWSET('x', 'y') AS r", set(), set()),
    ("SELECT * FROM od_a d; UPDATE d SET x = 1 FROM od_b d", {"od_b"}, {"od_a", "od_b"}),
    ("SELECT a FROM od_a d UPDATE d SET x = CASE WHEN 1 = 1 THEN 2 END FROM od_b d", {"od_b"}, {"od_a", "od_b"}),
    ("DECLARE c CURSOR FOR SELECT a FROM od_a OPEN c FETCH NEXT FROM c INTO @x", set(), {"od_a"}),
    ("SELECT * FROM od_a x, dbo.od_b AS y, od_c WHERE 1 = 1", set(), {"od_a", "od_b", "od_c"}),
    ("DELETE TOP (10) FROM od_a", {"od_a"}, set()),
    ("SELECT * FROM od_a WITH (NOLOCK), od_b b with (index(ix), nolock) JOIN od_c with(nolock) ON 1 = 1", set(), {"od_a", "od_b", "od_c"}),
    ("SELECT * FROM od_a (NOLOCK), od_b b (nolock) WHERE 1 = 1", set(), {"od_a", "od_b"}),
    ("SELECT * FROM (SELECT x, max(y) m FROM od_a GROUP BY x) d, od_b b WHERE d.x IN (SELECT x FROM od_c)", set(), {"od_a", "od_b", "od_c"}),
    ("SELECT * FROM(SELECT 1 i) AS d (i), od_b", set(), {"od_b"}),
    ("SELECT * FROM dbo.fn_split(upper(@a), ',') f, od_b JOIN fn_y(1) y ON 1 = 1", set(), {"od_b"}),
    ("WITH od_x AS (SELECT * FROM od_a), z (i) AS (SELECT count(*) FROM od_x) INSERT INTO od_t SELECT * FROM od_x, z; SELECT * FROM od_x",
     {"od_t"}, {"od_a", "od_x"}),
    ("WITH od_x AS (SELECT * FROM od_a) SELECT * FROM od_x; DELETE FROM od_x WHERE i IN (SELECT i FROM od_x)", {"od_x"}, {"od_a", "od_x"}),
    ("CREATE TABLE od_a (i int REFERENCES od_b ON UPDATE CASCADE ON DELETE CASCADE)", {"od_a"}, set()),
])
def test_exact_tables_of_statements(spark, body, writes, reads):
    code = spark.createDataFrame([(1, "sp_x", "SQL_STORED_PROCEDURE", body)], CSCHEMA)
    got = {(r.table_name, r.relation) for r in code_ops.extract_edges(code).collect()}
    assert got == {(t, "ESCRIBE") for t in writes} | {(t, "LEE") for t in reads}


@pytest.mark.parametrize("body, table, relation", [
    ("UPDATE c SET x = 1 FROM od_clientes c JOIN od_zonas z ON z.id = c.z", "od_clientes", "ESCRIBE"),
    ("DELETE FROM od_viejos WHERE id IN (SELECT id FROM od_borrar)", "od_viejos", "ESCRIBE"),
    ("MERGE INTO od_destino USING od_fuente ON 1 = 1", "od_destino", "ESCRIBE"),
    ("WITH cte AS (SELECT * FROM od_base) SELECT * INTO #tmp_x FROM cte", "#tmp_x", "ESCRIBE"),
    ("WITH cte AS (SELECT * FROM od_base) SELECT * INTO #tmp_x FROM cte", "od_base", "LEE"),
])
def test_statement_shapes(spark, body, table, relation):
    code = spark.createDataFrame([(1, "sp_x", "SQL_STORED_PROCEDURE", body)], CSCHEMA)
    got = {(r.table_name, r.relation) for r in code_ops.extract_edges(code).collect()}
    assert (table, relation) in got
    assert ("cte", "LEE") not in got


def test_extraction_accuracy_counts(spark):
    extracted = spark.createDataFrame([
        (1, "sp_a", "od_x", "LEE", False), (1, "sp_a", "od_y", "ESCRIBE", False), (1, "sp_a", "od_z", "LEE", False),
        (2, "sp_b", "od_q", "LEE", False), (3, "sp_c", "od_w", "LEE", False),
    ], "object_id bigint, process_name string, table_name string, relation string, is_temp boolean")
    knowledge = spark.createDataFrame([
        (1, "sp_a", ["od_x", "od_v"], ["od_y"], False, False, True, None),
        (2, "sp_b", [], [], False, False, True, None),
        (3, "sp_c", ["od_w"], [], False, False, False, None),
    ], KSCHEMA)
    rows = {r.object_id: r for r in code_ops.extraction_accuracy(extracted, knowledge).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].n_extracted, rows[1].n_known, rows[1].n_both) == (3, 3, 2)
    assert rows[1].precision == pytest.approx(2 / 3) and rows[1].recall == pytest.approx(2 / 3)
    assert (rows[2].n_extracted, rows[2].n_known, rows[2].n_both) == (1, 0, 0) and rows[2].recall is None


def test_extraction_accuracy_extracts_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for f in frames:
            seen.add(len(f))
            yield f

    schema = "object_id bigint, process_name string, table_name string, relation string, is_temp boolean"
    extracted = spark.createDataFrame([(1, "sp_a", "od_x", "LEE", False), (2, "sp_b", "od_y", "LEE", False)], schema).mapInPandas(count, schema)
    knowledge = spark.createDataFrame([(1, "sp_a", ["od_x"], [], False, False, True, None)], KSCHEMA)
    rows = code_ops.extraction_accuracy(extracted, knowledge).collect()
    assert [(r.object_id, r.n_extracted, r.n_known, r.n_both) for r in rows] == [(1, 1, 1, 1)]
    assert seen.value == 2
