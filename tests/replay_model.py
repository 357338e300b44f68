"""A plain sequential model of the register rules, used to check the distributed replay.

It processes requests one at a time exactly as the rules read, over Python
lists, with no grouping, chunking or slot tricks.
"""

from __future__ import annotations

import json

ISSUE_KEY = "Закреплено за сотрудником"
RETURN_KEY = "Откреплено от сотрудника"
EQUIPMENT_KEY = "Оборудование"


def replay_model(units, employees, items, notes, requests, edits=()):
    """units: list of dict rows (mutated copies returned); employees: {id: name};
    items: {items_id: title}; notes: set of consignment ids;
    requests: dicts with request_id, op, employee_id, property_ids, sorted in processing order;
    edits: dicts with t, change_id, property_id, new_state, new_owner merged by the caller's order.

    Returns (outcomes by request_id, final unit rows, custody rows).
    """
    rows = [dict(r) for r in units]
    by_id = {}
    for r in rows:
        by_id.setdefault(r["property_id"], []).append(r)
    known = set(by_id)
    outcomes, custody = {}, []

    def of(pids):
        return [r for pid in pids for r in by_id.get(pid, [])]

    def titles_of(pids):
        out = []
        for pid in sorted(pids):
            ts = [items[r["items_id"]] for r in by_id.get(pid, [])
                  if r["items_id"] in items and r["consignment_id"] in notes]
            out.extend(sorted(ts, key=lambda t: (t is None, t or "")))
        return out

    def prev(pid):
        own = [r["employee_owner"] for r in by_id[pid] if r["employee_owner"] is not None]
        st = [r["state"] for r in by_id[pid] if r["state"] is not None]
        return (min(own) if own else None, min(st) if st else None)

    for ev in requests:
        if "change_id" in ev:
            for r in by_id.get(ev["property_id"], []):
                r["employee_owner"], r["state"] = ev["new_owner"], ev["new_state"]
            continue
        rid, op, emp, ids = ev["request_id"], ev["op"], ev["employee_id"], ev["property_ids"]
        ids = list(ids) if ids is not None else []
        if emp is None or emp not in employees:
            outcomes[rid] = ("E1", None)
            continue
        missing = [i for i in ids if i is None or i not in known]
        if missing:
            outcomes[rid] = ("E2", missing)
            continue
        pids = set(ids)
        if op == "issue":
            if any(r["state"] in (2, 3, 4) for r in of(pids)):
                outcomes[rid] = ("E3", None)
                continue
            for pid in sorted(pids):
                po, ps = prev(pid)
                custody.append((rid, pid, po, ps, emp, 2))
            for r in of(pids):
                r["employee_owner"], r["state"] = emp, 2
            t = titles_of(pids)
            outcomes[rid] = ("OK", t or None, employees[emp])
        else:
            released = {r["property_id"] for r in of(pids) if r["employee_owner"] == emp}
            t = titles_of(released)
            if not t:
                outcomes[rid] = ("E4", None)
                continue
            for pid in sorted(released):
                po, ps = prev(pid)
                custody.append((rid, pid, po, ps, None, 1))
            for r in of(released):
                if r["employee_owner"] == emp:
                    r["employee_owner"], r["state"] = None, 1
            outcomes[rid] = ("OK", t, employees[emp])
    return outcomes, rows, custody


def receipt_text(op, name, titles):
    key = ISSUE_KEY if op == "issue" else RETURN_KEY
    return json.dumps({key: name, EQUIPMENT_KEY: titles}, ensure_ascii=False, separators=(",", ":"))
