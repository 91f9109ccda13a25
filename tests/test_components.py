"""Transitive grouping must not depend on how long a chain of links is."""

from loadbid.operators.components import connected_components
from loadbid.operators.registry import element_link_groups


def test_long_chain_of_elements_is_one_group(spark):
    rows = [(k, "Z", f"E{k + d:03d}", "C", "M") for k in range(150) for d in (0, 1)] + [(900, "Z", "X", "C", "M")]
    registry = spark.createDataFrame(rows, "client_id long, zone string, element string, client string, meter string")
    found = {r["element"]: r for r in element_link_groups(registry).collect()}
    assert {r["group_id"] for name, r in found.items() if name != "X"} == {"E000"}
    assert found["E075"]["group_size"] == 151 and found["E075"]["n_shared_points"] == 150
    assert found["X"]["group_id"] == "X" and found["X"]["n_shared_points"] == 0


def test_components_ignore_nulls_and_loops(spark):
    links = spark.createDataFrame([(3, 1), (3, 2), (7, 7), (None, 4), (9, 8)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}
