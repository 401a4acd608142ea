"""Cross-table reports checked against a brute-force computation on collected rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from tidemark.operators import history as hist
from tidemark.plans import catalogs


def _current_payloads(history):
    return [json.loads(r["payload"]) for r in hist.current_rows(history).select("payload").collect()]


def test_region_tree_paths_brute_force(spark, small_dir):
    from tidemark.plans import history_reports

    trees = _current_payloads(catalogs.catalog_result(spark, small_dir, "regiones").history)
    expected = []

    def walk(node, parent, root, depth, path):
        here = node["descripcion"] if not path else path + " > " + node["descripcion"]
        kids = node.get("children") or []
        expected.append((node["id"], parent, root, depth, here, not kids))
        for kid in kids:
            walk(kid, node["id"], root, depth + 1, here)

    for tree in trees:
        walk(tree, None, tree["id"], 0, "")
    got = [tuple(r) for r in history_reports.region_tree_paths(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _day(text):
    try:
        return dt.date(*map(int, text.split("-")))
    except (AttributeError, TypeError, ValueError):
        return None


def _money(value):
    return Decimal(0) if value is None else Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _sanctioned_beneficiaries(spark, data_dir, folder):
    """The landed grants beside made-up sanctions of their beneficiaries, names written in other ways."""
    grants = spark.read.parquet(f"{data_dir}/grant_extracts.parquet")
    grants.write.parquet(f"{folder}/grant_extracts.parquet")
    runs = spark.read.parquet(f"{data_dir}/extract_runs.parquet")
    runs.write.parquet(f"{folder}/extract_runs.parquet")
    snapshot = runs.where("endpoint = 'sanciones_busqueda'").orderBy("requested_at").first()["extract_id"]
    names = [r[0] for r in grants.where("beneficiario is not null").groupBy("beneficiario").count().orderBy("count", "beneficiario").select("beneficiario").collect()]
    lines = []
    for i, name in enumerate([*names[-12:], *names[-4:], "", None, "nobody"]):
        days = {"fechaSancion": f"2024-{i % 12 + 1}-5", "inicioInhabilitacion": "2024-03-01", "finInhabilitacion": [None, "2024-12-31", "soon"][i % 3]}
        lines.append(json.dumps({"numeroConvocatoria": str(i), "sancionado": name and f"  {name.lower()}\t".replace(" ", "  "), **days}))
    rows = [(snapshot, "sanciones_busqueda", None, 1, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "extract_id long, endpoint string, sweep_value string, page_no int, line_no int, raw string").write.parquet(f"{folder}/catalog_pages.parquet")
    # Later snapshots would close the made-up sanctions.
    return runs.where(f"endpoint <> 'sanciones_busqueda' or extract_id = {snapshot}")
