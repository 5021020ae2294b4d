from decimal import Decimal

from drillyard.operators import bom
from tests.builders import table, ts


def _item(i, asset, parent=None, name=None, q="1.000", cost="2.00"):
    return {"id": i, "bom_id": f"B-{i}", "asset_id": asset, "parent_id": parent,
            "name": name or f"n{i}", "quantity": Decimal(q), "unit_cost_usd": Decimal(cost),
            "lead_time_days": 0, "item_type": "Bulk", "uom": "EA", "status": "Active",
            "created_at": ts(1), "updated_at": ts(1)}


# a small forest with the awkward cases: shared sibling names, a deep chain, an
# item under another asset's item, a missing parent, a two-item cycle with a
# child hanging off it
ITEMS = [
    _item("r1", "A", None, "Pump"), _item("c1", "A", "r1", "Valve"),
    _item("c2", "A", "r1", "Valve"), _item("c3", "A", "r1", "Seal"),
    _item("g1", "A", "c2", "Bolt", q="0.500", cost="3.33"), _item("g2", "A", "g1", "Nut"),
    _item("r2", "A", None, "Frame"), _item("r3", "B", None, "Pump"),
    _item("f1", "B", "c1", "Foreign"), _item("m1", "B", "zz", "Missing"),
    _item("y1", "B", "y2", "Loop1"), _item("y2", "B", "y1", "Loop2"),
    _item("y3", "B", "y1", "UnderLoop"), _item("f2", "B", "f1", "UnderForeign"),
]


def _python_tree(items):
    by_id = {i["id"]: i for i in items}
    rows = {}
    for asset in sorted({i["asset_id"] for i in items}):
        order = []

        def walk(node, depth, path, parent_name):
            order.append(node["id"])
            rows[node["id"]] = (depth, path + [node["bom_id"]], parent_name)
            kids = [c for c in items if c["parent_id"] == node["id"] and c["asset_id"] == asset]
            for k in sorted(kids, key=lambda c: (c["name"], c["id"])):
                walk(k, depth + 1, path + [node["bom_id"]], node["name"])

        roots = [i for i in items if i["asset_id"] == asset and i["parent_id"] is None]
        for r in sorted(roots, key=lambda c: (c["name"], c["id"])):
            walk(r, 0, [], None)
        for pos, i in enumerate(order, 1):
            rows[i] = rows[i] + (pos,)
    return rows, by_id


def test_tree_matches_depth_first_walk(spark):
    items = table(spark, "bom_items", ITEMS)
    got = {r.id: (r.depth, list(r.path), r.parent_name, r.pre_order)
           for r in bom.bom_tree(items).collect()}
    want, _ = _python_tree(ITEMS)
    assert got == {k: (v[0], v[1], v[2], v[3]) for k, v in want.items()}
    cost = {r.id: r.total_cost for r in bom.bom_tree(items).collect()}
    assert cost["g1"] == Decimal("1.66500")


def test_detached_items_have_reasons_and_partition_the_table(spark):
    items = table(spark, "bom_items", ITEMS)
    tree = bom.bom_tree(items)
    got = {r.id: r.reason for r in bom.bom_integrity(items, tree).collect()}
    assert got == {"f1": "foreign_parent", "m1": "missing_parent", "y1": "cycle",
                   "y2": "cycle", "y3": "detached_ancestor", "f2": "detached_ancestor"}
    assert tree.count() + len(got) == len(ITEMS)
