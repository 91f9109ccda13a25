"""The golden case: bids, report, submissions and withheld elements checked by hand."""

import json
import xml.etree.ElementTree as ET

import pytest

from loadbid.operators import bids as B
from loadbid.operators import load as L
from tests import golden as G


@pytest.fixture(scope="module")
def inputs(spark):
    return G.frames(spark)


@pytest.fixture(scope="module")
def day_bids(inputs):
    readings, registry, prices = inputs
    return B.day_ahead_bids(readings, registry, prices, G.D, G.SETTINGS).cache()


def test_bids_match_hand_computed_values(day_bids):
    rows = day_bids.collect()
    got = {(r.zone, r.element, r.hour): (r.baseline_mwh, r.bid_mwh) for r in rows}
    assert set(got) == set(G.EXPECTED_BIDS)
    for key, (base, bid) in G.EXPECTED_BIDS.items():
        assert got[key][0] == pytest.approx(base, abs=1e-9), key
        assert got[key][1] == pytest.approx(bid, abs=1e-9), key
    assert {r.weekday for r in rows} == {0}
    assert {r.bid_date for r in rows} == {G.D}


def test_report_totals(day_bids):
    report = {r.zone: r for r in B.zone_report(day_bids).collect()}
    assert report["NORTH"].baseline_mwh == pytest.approx(5.5)
    assert report["NORTH"].bid_mwh == pytest.approx(6.3)
    assert report["SOUTH"].baseline_mwh == pytest.approx(5.0)
    assert report["SOUTH"].bid_mwh == pytest.approx(4.5)
    assert [r.total_mwh for r in report.values()] == pytest.approx([10.8, 10.8])


def test_submissions_withhold_elements_without_hour_23(day_bids):
    out = {r.element: r for r in B.bid_submissions(day_bids, G.SETTINGS).collect()}
    assert set(out) == {"N1", "U1"}
    assert [s.hora for s in out["N1"].steps] == [1, 24]
    assert [s.hora for s in out["U1"].steps] == [1, 2, 3, 4, 24]
    withheld = B.withheld_elements(day_bids).collect()
    assert [(r.element, r.n_steps, r.last_hour) for r in withheld] == [("N2", 1, 0)]


def test_json_and_xml_parse_back_to_the_bids(day_bids):
    for r in B.bid_submissions(day_bids, G.SETTINGS).collect():
        steps = json.loads(r.bid_json)["ofertaEconomica"]
        assert [s["hora"] for s in steps] == [s.hora for s in r.steps]
        assert [s["demandaFijaMw"] for s in steps] == pytest.approx([s.demandaFijaMw for s in r.steps])
        assert all(s["idSubInt"] == 1 and s["oiMw01"] == 0 and s["oiPrecio03"] == 0 for s in steps)
        root = ET.fromstring(r.request_xml)
        assert root.tag == "enviarOfertaCompraEnergia"
        assert [c.tag for c in root] == [
            "clvParticipante", "fechaInicial", "fechaFinal", "clvCarga", "clvSistema", "jsonOE",
        ]
        assert root.findtext("fechaInicial") == "22/01/2024" == root.findtext("fechaFinal")
        assert root.findtext("clvCarga") == r.element
        assert root.findtext("clvSistema") == "SIN"
        assert json.loads(root.findtext("jsonOE")) == json.loads(r.bid_json)


def test_energy_is_conserved_across_levels(inputs):
    readings, registry, _ = inputs
    meter = L.meter_hourly_load(readings, registry, G.SETTINGS)
    client = L.client_hourly_load(meter)
    element = L.element_hourly_load(readings, registry, G.SETTINGS)
    total_meter = meter.agg({"kwh": "sum"}).first()[0] / 1000.0
    total_client = client.agg({"mwh": "sum"}).first()[0]
    total_element = element.agg({"mwh": "sum"}).first()[0]
    assert total_meter == pytest.approx(total_client) == pytest.approx(total_element)
