"""Decoding and features over the stored details, against plain-Python versions of the rules."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from carledger import jobs

EDGE = "".join(chr(i) for i in range(33))


def repair(s):
    s = s.replace("|", "").strip(EDGE)
    m = re.fullmatch(r'"(\{.*\}|\[.*\])"', s, re.S)
    return m.group(1) if m else s


def props(s):
    try:
        v = json.loads(repair(s))
    except ValueError:
        return None
    if not isinstance(v, dict) or v in ({"NULL": "NULL"}, {"MissingKeys": "MissingValues"}):
        return None
    return {k: x if isinstance(x, str) else json.dumps(x) for k, x in v.items()}


def equipment(s):
    try:
        v = json.loads(repair(s))
    except ValueError:
        return None
    if not isinstance(v, list) or v in (["NULL"], ["MissingValues"]):
        return None
    return sorted(set(v))


def information(s):
    t = repair(s)
    if re.fullmatch(r'".*"', t, re.S):
        try:
            d = json.loads(t)
            t = d if isinstance(d, str) else t
        except ValueError:
            pass
    return None if t in ("NULL", "MissingValues") else t


def decode_row(r):
    if r["deleted"]:
        return None, None, None
    return tuple(None if r[c] is None else f(r[c])
                 for c, f in (("properties", props), ("equipment", equipment), ("information", information)))


def int_or_none(s, pattern=r"[+-]?[0-9]+"):
    if s is None or not re.fullmatch(pattern, s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def features(p, e, info):
    p = p or {}
    e = set(e or [])
    info = info or ""
    strip = lambda v: re.sub(r"[A-Za-z\t\n\x0b\f\r ]", "", v)
    litre = None
    if "Sylindervolum" in p:
        t = strip(p["Sylindervolum"]).replace(",", ".")
        litre = float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None
    owners = p.get("Antall eiere")
    owners = int_or_none(owners.strip(), r"[+-]?[0-9]+") if owners is not None else None
    weight = p.get("Vekt")
    weight = None if weight is None or weight == "-1" else int_or_none(re.sub(r"[^0-9]", "", weight), r"[0-9]+")
    return {
        "automatgir": p.get("Girkasse") == "Automat",
        "hengerfeste": bool(e & {"Hengerfeste", "Tilhengarfeste", "Tilhengerfeste"}),
        "skinninterior": "Skinnseter" if e & {"Skinninteriør", "Skinnseter"} else
                         ("Delskinn" if "Delskinn" in e else "Tøyseter"),
        "drivstoff": p.get("Drivstoff"),
        "sylindervolum": litre,
        "effekt": int_or_none(strip(p["Effekt"])) if "Effekt" in p else None,
        "regnsensor": "Regnsensor" in e,
        "farge": p.get("Farge"),
        "cruisekontroll": "Cruisekontroll" in e,
        "parkeringsensor": bool(e & {"Parkeringsensor", "Parkeringsensor bak", "Parkeringsensor foran"}),
        "antall_eiere": owners,
        "xenon": "Xenon" in e,
        "navigasjon": "Navigasjonssystem" in e,
        "servicehefte": any(w in info for w in ("servicehefte", "Servicehefte", "service hefte")),
        "sportsseter": "Sportsseter" in e,
        "tilstandsrapport": "Tilstandsrapport" in p,
        "vekt": weight,
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _canon(p, e, i):
    return repr((None if p is None else sorted(p.items()), e, i))


def test_decode_details_matches_python(spark, folder):
    rows = pq.read_table(f"{folder}/raw_detail.parquet").to_pylist()
    want = sorted(_canon(*decode_row(r)) for r in rows)
    got = sorted(_canon(r.properties, r.equipment, r.information)
                 for r in jobs.decode_details(spark, folder).collect())
    assert got == want


def test_vehicle_features_match_python(spark, folder):
    rows = pq.read_table(f"{folder}/raw_detail.parquet").to_pylist()
    newest = {}
    for r in rows:
        k = r["finnkode"]
        if k not in newest or (r["load_date"], r["load_time"]) > (newest[k]["load_date"], newest[k]["load_time"]):
            newest[k] = r
    want = {k: features(*decode_row(r)) for k, r in newest.items()}
    got = {r.listing_id: {c: r[c] for c in r.asDict() if c != "listing_id"}
           for r in jobs.vehicle_features(spark, folder).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [(got[k], want[k]) for k in bad[:1]])
