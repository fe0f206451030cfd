"""Compact lineage branches against a plain search, and what they leave on disk."""

from pathlib import Path
from urllib.parse import urlparse

from tracelake.operators.lineage import lineage_branches
from tracelake.session import checkpoint_dir


def branches(generators, root, most=20, depth=10):
    """The first branches of a table in path order, one after the other."""
    def walk(last, path, level):
        for process, inputs in sorted(generators[last]):
            read = sorted(set(inputs) - {last})
            if not read:
                yield path + [process], "no_inputs"
            for t in read:
                longer = path + [process, t]
                if t in path or t == root:
                    yield longer, "cycle"
                elif t not in generators:
                    yield longer, "origin"
                elif level == depth:
                    yield longer, "depth_limit"
                else:
                    yield from walk(t, longer, level + 1)

    found = []
    for branch in walk(root, [], 1):
        found.append(branch)
        if len(found) == most:
            break
    return found


def test_branches_are_those_of_a_plain_search_and_stay_small(spark):
    name = "od_" + "x" * 60 + "_{:03}"
    made = {name.format(i): [(f"sp_{i:03}_a", [name.format(i + k) for k in (1, 2, 3)]), (f"sp_{i:03}_b", [name.format(i // 2)])]
            for i in range(300)}
    made[name.format(7)].append(("sp_007_c", []))
    rows = [(t, process, inputs) for t, gens in made.items() for process, inputs in gens]
    tables = [(t, False) for t in made] + [(name.format(i), True) for i in (300, 301, 302)]
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    before = {f for f in folder.rglob("*") if f.is_file()}
    got = lineage_branches(spark.createDataFrame(rows, "table_name string, process_name string, inputs array<string>"),
                           spark.createDataFrame(tables, "table_name string, is_origin boolean")).collect()
    size = sum(f.stat().st_size for f in folder.rglob("*") if f.is_file() and f not in before)
    found = {}
    for r in sorted(got, key=lambda r: (r["root"], r["rank"])):
        found.setdefault(r["root"], []).append((r["path"], r["end"]))
    assert found == {t: branches(made, t) for t in made} | {t: [([], "origin")] for t, origin in tables if origin}
    assert size < 700_000


def test_procedures_of_one_name_give_equal_branches(spark):
    rows = [("od_b", "sp_x", ["od_a", "od_c"]), ("od_b", "sp_x", ["od_a"]), ("od_d", "sp_y", ["od_b"]), ("od_d", "sp_y", ["od_b"])]
    tables = [("od_a", True), ("od_b", False), ("od_c", True), ("od_d", False)]
    got = lineage_branches(spark.createDataFrame(rows, "table_name string, process_name string, inputs array<string>"),
                           spark.createDataFrame(tables, "table_name string, is_origin boolean"), per_root=5).where("root = 'od_d'").collect()
    long = ["sp_y", "od_b", "sp_x"]
    assert [r["path"] for r in sorted(got, key=lambda r: r["rank"])] == [long + ["od_a"]] * 4 + [long + ["od_c"]]
