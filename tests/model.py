"""A plain-Python model of the job rules, used only by the tests as a brute-force oracle.

It reads the tables with pyarrow and applies each rule row by row with ``json.loads``,
independently of the Spark implementation.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def current(objects: list[dict]) -> list[dict]:
    best = {}
    for o in objects:
        k = o["object_key"]
        if k not in best or (o["uploaded_at"], o["object_id"]) > (best[k]["uploaded_at"], best[k]["object_id"]):
            best[k] = o
    return list(best.values())


def _reject_constant(name):
    raise ValueError(name)


def parse_body(content: bytes):
    """(ok, value): ok when UTF-8 and exactly one standard JSON value amid white space."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    if text.startswith("﻿"):
        text = text[1:]
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def bundles_of(value):
    if isinstance(value, dict):
        return [(0, value)]
    if isinstance(value, list):
        return [(i, b) for i, b in enumerate(value) if isinstance(b, dict)]
    return []


def scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def lineage_rows(objects: list[dict], only_current: bool = True):
    rows = []
    for o in current(objects) if only_current else objects:
        if not o["object_key"].endswith(".json"):
            continue
        ok, doc = parse_body(o["content"])
        if not ok:
            continue
        for bi, b in bundles_of(doc):
            entries = b.get("entry")
            if not isinstance(entries, list):
                continue
            for ei, e in enumerate(entries):
                rows.append(
                    dict(
                        object_key=o["object_key"],
                        object_id=o["object_id"],
                        uploaded_at=o["uploaded_at"],
                        bundle_index=bi,
                        entry_index=ei,
                        entry=e,
                        resource_type=scalar_text(get(e, "resource", "resourceType")),
                        resource_id=scalar_text(get(e, "resource", "id")),
                        text_div=scalar_text(get(e, "resource", "text", "div")),
                    )
                )
    return rows


def _fill(v):
    return "null" if v is None else v


def flat_rows(objects):
    fill = _fill
    return Counter(
        (fill(r["resource_type"]), fill(r["resource_id"]), fill(r["text_div"])) for r in lineage_rows(objects)
    )


def file_status(o) -> tuple[str, int | None]:
    key, content = o["object_key"], o["content"]
    lines = content.count(b"\n") - 1
    if not key.endswith(".json"):
        return "skipped", None
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    if text.strip(" \t\r\n") == "":
        return "no_data", lines
    if o["content_type"] != "application/json":
        return "non_json", lines
    return "ok", lines


def folder_of(key: str) -> str:
    return key.rsplit("/", 1)[0] if "/" in key else ""


def check_files(objects):
    out = {}
    for o in current(objects):
        status, lines = file_status(o)
        out[o["object_key"]] = (folder_of(o["object_key"]), lines, status)
    return out


def gate(objects):
    per = defaultdict(list)
    for key, (folder, _, status) in check_files(objects).items():
        per[folder].append((key, status))
    out = {}
    for folder, files in per.items():
        failed = sorted((k, s) for k, s in files if s in ("bad_encoding", "no_data", "non_json"))
        n_ok = sum(1 for _, s in files if s == "ok")
        first = failed[0] if failed else (None, None)
        out[folder] = (len(files), len(failed), first[0], first[1], not failed and n_ok > 0)
    return out


def delivery(folder, file):
    if folder is None or file is None:
        return "missing_field", None
    if "//" in folder:
        return "invalid_path", None
    f = folder[1:] if folder.startswith("/") else folder
    if not f.endswith("/"):
        f += "/"
    name = file.replace("/", "") if file.startswith("/") else file
    return "ok", f + name


def admit(requests):
    return {r["request_id"]: delivery(r["folder_name"], r["file_name"]) for r in requests}


def parse_instant(s):
    if not isinstance(s, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})", s)
    if m:
        day, hh, mm, ss, frac, zone = m.groups()
        try:
            base = datetime.fromisoformat(f"{day}T{hh}:{mm}:{ss or '00'}")
        except ValueError:
            return None
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        base = base + timedelta(microseconds=micros)
        if zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            base = base - sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return base.replace(tzinfo=timezone.utc)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)
        except ValueError:
            return None
    return None


def occurrences(objects):
    """Occurrences of current objects with their bundle's patient and encounter url maps."""
    out = []
    for o in current(objects):
        if not o["object_key"].endswith(".json"):
            continue
        ok, doc = parse_body(o["content"])
        if not ok:
            continue
        for bi, b in bundles_of(doc):
            entries = b.get("entry")
            if not isinstance(entries, list):
                continue
            urls = defaultdict(list)
            for e in entries:
                rt = get(e, "resource", "resourceType")
                rid = get(e, "resource", "id")
                url = get(e, "fullUrl")
                if isinstance(rt, str) and isinstance(url, str) and isinstance(rid, (str, int, float)) and not isinstance(rid, bool):
                    urls[rt].append((url, scalar_text(rid)))
            for ei, e in enumerate(entries):
                r = get(e, "resource")
                rt = get(r, "resourceType")
                rid = get(r, "id")
                if not isinstance(rt, str) or rid is None or isinstance(rid, (bool, dict, list)):
                    continue
                out.append(
                    dict(
                        object_key=o["object_key"],
                        object_id=o["object_id"],
                        uploaded_at=o["uploaded_at"],
                        bundle_index=bi,
                        entry_index=ei,
                        resource=r,
                        resource_type=rt,
                        resource_id=scalar_text(rid),
                        urls=urls,
                    )
                )
    return out


def resolve(ref, urls, rtype):
    if not isinstance(ref, str):
        return None
    if ref.startswith(rtype + "/"):
        return ref[len(rtype) + 1 :]
    if ref.startswith("urn:uuid:"):
        for url, rid in urls.get(rtype, []):
            if url == ref:
                return rid
    return None


def chosen(occs):
    """Per (type, id) the chosen occurrence and the number of occurrences."""
    best, counts = {}, Counter()
    for occ in occs:
        k = (occ["resource_type"], occ["resource_id"])
        counts[k] += 1
        lu = parse_instant(get(occ["resource"], "meta", "lastUpdated"))
        rank = (
            (lu is not None, lu or datetime.min.replace(tzinfo=timezone.utc)),
            occ["uploaded_at"],
            occ["object_id"],
            occ["bundle_index"],
            occ["entry_index"],
        )
        if k not in best or rank > best[k][0]:
            best[k] = (rank, occ, lu)
    return {k: (v[1], v[2], counts[k]) for k, v in best.items()}


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v):
        return float(v)
    return None


def patients(objects):
    out = {}
    for (rt, rid), (occ, _, _) in chosen(occurrences(objects)).items():
        if rt != "Patient":
            continue
        r = occ["resource"]
        birth = get(r, "birthDate")
        bd = None
        if isinstance(birth, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", birth):
            try:
                bd = date.fromisoformat(birth)
            except ValueError:
                bd = None
        year = int(birth[:4]) if isinstance(birth, str) and re.fullmatch(r"\d{4}", birth[:4]) else None
        nat = None
        for ident in get(r, "identifier") or []:
            if isinstance(ident, dict) and ident.get("system") == "urn:example:national-id":
                v = scalar_text(ident.get("value"))
                nat = v.replace(" ", "") if v is not None else None
                break
        gender = scalar_text(get(r, "gender"))
        parts = occ["object_key"].split("/")
        out[rid] = (
            scalar_text(get(r, "name", 0, "family")),
            scalar_text(get(r, "name", 0, "given", 0)),
            gender.lower() if gender is not None else None,
            bd,
            year,
            nat,
            parts[1] if len(parts) > 1 else None,
        )
    return out


def encounters(objects):
    out = {}
    for (rt, rid), (occ, _, _) in chosen(occurrences(objects)).items():
        if rt != "Encounter":
            continue
        r = occ["resource"]
        start = parse_instant(get(r, "period", "start"))
        end = parse_instant(get(r, "period", "end"))
        out[rid] = (
            resolve(get(r, "subject", "reference"), occ["urls"], "Patient"),
            get(r, "status") if isinstance(get(r, "status"), str) else None,
            scalar_text(get(r, "class", "code")),
            start,
            end,
            (end - start).total_seconds() / 60 if start and end else None,
        )
    return out


def observations(objects):
    out = {}
    for (rt, rid), (occ, _, _) in chosen(occurrences(objects)).items():
        if rt != "Observation":
            continue
        r = occ["resource"]
        out[rid] = (
            resolve(get(r, "subject", "reference"), occ["urls"], "Patient"),
            resolve(get(r, "encounter", "reference"), occ["urls"], "Encounter"),
            get(r, "status") if isinstance(get(r, "status"), str) else None,
            scalar_text(get(r, "code", "coding", 0, "code")),
            parse_instant(get(r, "effectiveDateTime")),
            number(get(r, "valueQuantity", "value")),
            scalar_text(get(r, "valueQuantity", "unit")),
            scalar_text(get(r, "valueString")),
        )
    return out


def request_location(body):
    try:
        v = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(v, dict) or not isinstance(v.get("location"), str):
        return None
    loc = v["location"]
    return loc[:-1] if loc.endswith("/") else loc


def store_as_of(objects, when):
    return current([o for o in objects if o["uploaded_at"] <= when])


def process_verdicts(objects, requests):
    out = {}
    for r in requests:
        loc = request_location(r["body"])
        if loc is None:
            out[r["request_id"]] = (None, "bad_request", None, None, None)
            continue
        store = store_as_of(objects, r["requested_at"])
        inside = [o for o in store if o["object_key"].startswith(loc + "/")]
        itself = [o for o in store if o["object_key"] in (loc, loc + ".json")]
        checks = sorted((o["object_key"], file_status(o)[0], o) for o in inside)
        failing = [(k, s) for k, s, _ in checks if s in ("bad_encoding", "no_data", "non_json")]
        ok_files = [o for k, s, o in checks if s == "ok"]
        n_rows = None
        if not inside and not itself:
            status, first = "no_data", None
        elif not inside:
            status, first = "not_a_folder", None
        elif failing:
            status, first = failing[0][1], failing[0][0]
        elif not ok_files:
            status, first = "no_data", None
        elif not all(parse_body(o["content"])[0] for o in ok_files):
            status, first = "malformed", None
        else:
            status, first = "ok", None
            n_rows = len(lineage_rows(ok_files, only_current=False))
        out[r["request_id"]] = (loc, status, len(inside), first, n_rows)
    return out


def check_locations(objects, requests):
    out = {}
    for r in requests:
        loc = request_location(r["body"])
        if loc is None:
            out[r["request_id"]] = (None, None, None, "bad_request")
            continue
        keys = {o["object_key"] for o in objects if o["uploaded_at"] <= r["requested_at"]}
        n_in = sum(1 for k in keys if k.startswith(loc + "/"))
        n_it = sum(1 for k in keys if k in (loc, loc + ".json"))
        status = "no_data" if n_in == 0 and n_it == 0 else "not_a_folder" if n_in == 0 else "ok"
        out[r["request_id"]] = (loc, n_in, n_it, status)
    return out


EVENT_FIELDS = {
    "Condition": ("code", "onsetDateTime", "subject"),
    "MedicationRequest": ("medicationCodeableConcept", "authoredOn", "subject"),
    "Procedure": ("code", "performedDateTime", "subject"),
    "Immunization": ("vaccineCode", "occurrenceDateTime", "patient"),
    "AllergyIntolerance": ("code", "recordedDate", "subject"),
}


def clinical_events(objects):
    out = {}
    for (rt, rid), (occ, _, _) in chosen(occurrences(objects)).items():
        if rt not in EVENT_FIELDS:
            continue
        r = occ["resource"]
        code_el, time_el, subject_el = EVENT_FIELDS[rt]
        if rt == "Condition":
            status = scalar_text(get(r, "clinicalStatus", "coding", 0, "code"))
        else:
            status = get(r, "status") if isinstance(get(r, "status"), str) else None
        out[(rt, rid)] = (
            resolve(get(r, subject_el, "reference"), occ["urls"], "Patient"),
            scalar_text(get(r, code_el, "coding", 0, "code")),
            status,
            parse_instant(get(r, time_el)),
        )
    return out
