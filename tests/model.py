"""A one-row-at-a-time Python model of the server, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import math

WS = "\t\n\x0b\f\r \x85\xa0                　"


def trim(s):
    return None if s is None else s.strip(WS)


def wrap(x: int) -> int:
    return (x + 2**63) % 2**64 - 2**63


def normalize_row(r: dict) -> dict:
    r = dict(r)
    r["id"] = trim(r["id"])
    r["mtype"] = None if r["mtype"] is None else trim(r["mtype"]).lower()
    h = trim(r["hash"])
    r["hash"] = None if h == "" else h
    return r


def status(r: dict) -> str:
    if r["id"] is None or r["id"] == "":
        return "missing_id"
    if r["mtype"] not in ("gauge", "counter"):
        return "bad_type"
    if (r["mtype"] == "counter" and r["delta"] is None) or (r["mtype"] == "gauge" and r["value"] is None):
        return "bad_value"
    return "ok"


def dedupe_sorted(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["seq"], r["pos"]), r)
    return [normalize_row(seen[k]) for k in sorted(seen)]


def apply(state: dict, r: dict) -> None:
    cur = state.get(r["id"])
    if cur is None:
        state[r["id"]] = {k: r[k] for k in ("mtype", "delta", "value", "hash")}
        return
    if r["mtype"] == "counter":
        cur["delta"] = r["delta"] if cur["delta"] is None else wrap(cur["delta"] + r["delta"])
    else:
        cur["value"] = r["value"]


def replay_batches(state_rows, update_rows):
    """Returns (state dict, outcomes dict) applying each seq as an all-or-nothing batch."""
    state = {s["id"]: {k: s[k] for k in ("mtype", "delta", "value", "hash")} for s in state_rows}
    batches = {}
    for r in dedupe_sorted(update_rows):
        batches.setdefault(r["seq"], []).append(r)
    outcomes = {}
    for seq in sorted(batches):
        rows = batches[seq]
        sts = [status(r) for r in rows]
        if "missing_id" in sts:
            outcomes[seq] = "missing_id"
            continue
        bad = [s for s in sts if s != "ok"]
        if bad:
            outcomes[seq] = bad[0]
            continue
        types = {}
        conflict = False
        for r in rows:
            if types.setdefault(r["id"], r["mtype"]) != r["mtype"]:
                conflict = True
        if conflict or any(r["id"] in state and state[r["id"]]["mtype"] != r["mtype"] for r in rows):
            outcomes[seq] = "type_conflict"
            continue
        folded = {}
        for r in rows:
            if r["id"] not in folded:
                folded[r["id"]] = dict(r)
            else:
                f = folded[r["id"]]
                if r["mtype"] == "counter":
                    f["delta"] = wrap(f["delta"] + r["delta"])
                else:
                    f["value"] = r["value"]
        for f in folded.values():
            apply(state, f)
        outcomes[seq] = "ok"
    return state, outcomes


def single_updates(state_rows, update_rows):
    state = {s["id"]: {k: s[k] for k in ("mtype", "delta", "value", "hash")} for s in state_rows}
    for r in dedupe_sorted(update_rows):
        if status(r) != "ok":
            continue
        cur = state.get(r["id"])
        if cur is not None and cur["mtype"] != r["mtype"]:
            continue
        apply(state, r)
    return state


def same_float(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def diff_states(got: dict, want: dict) -> list:
    out = []
    for k in set(got) | set(want):
        g, w = got.get(k), want.get(k)
        if g is None or w is None:
            out.append((k, g, w))
            continue
        if (g["mtype"], g["delta"], g["hash"]) != (w["mtype"], w["delta"], w["hash"]) or not same_float(g["value"], w["value"]):
            out.append((k, g, w))
    return out
