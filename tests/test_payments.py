"""Receipt matching, duplicate references and reaction approvals against plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from marquee.operators import scan
from marquee.plans import payments
from tests import chat_model


def _load(folder, *names):
    return [pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names]


def _first_copies(hits, pred):
    best = {}
    for h in hits:
        o = chat_model.parse(h["body"])
        if o is None or not pred(h, o):
            continue
        k = o["update_id"]
        if k not in best or (h["received_at"], h["hit_id"]) < best[k][0]:
            best[k] = ((h["received_at"], h["hit_id"]), h, o)
    return best.values()


def _receipt_model(folder):
    hits, users, orders = _load(folder, "webhook_hits", "users", "venue_orders")
    owners = {}
    for u in users:
        if u["telegram_id"] is not None:
            owners.setdefault(u["telegram_id"], set()).add(u["id"])

    def is_photo(h, o):
        m = o.get("message")
        return (h["channel"] == "customer" and isinstance(m, dict) and isinstance(m.get("photo"), list)
                and len(m["photo"]) > 0 and not (isinstance(m.get("text"), str)))
    want = {}
    for _, h, o in _first_copies(hits, is_photo):
        m = o["message"]
        sender = (m.get("from") or {}).get("id")
        sent = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=m["date"]) if m.get("date") is not None else None
        cands = [x for x in orders if x["status"] == "pending" and x["user_id"] in owners.get(sender, ())
                 and sent is not None and x["created_at"] <= sent]
        best = max(cands, key=lambda x: (x["created_at"], x["id"])) if cands else None
        want[h["hit_id"]] = (best["id"] if best else None, m["photo"][-1].get("file_id"))
    return want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
@pytest.mark.parametrize("hot", [False, True])
def test_match_receipts(spark, request, scale, hot, monkeypatch):
    folder = request.getfixturevalue(scale)
    if hot:
        monkeypatch.setattr(scan, "HOT_KEY_ROWS", 0)
    want = _receipt_model(folder)
    got = {r.hit_id: (r.order_id, r.file_id) for r in payments.match_receipts(spark, folder).collect()}
    assert got == want
    assert sum(1 for v in want.values() if v[0] is not None) > 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_duplicate_references(spark, request, scale):
    folder = request.getfixturevalue(scale)
    hits, pays = _load(folder, "webhook_hits", "payments")
    stored = {p["reference_number"] for p in pays if p["reference_number"] is not None}
    batch = []
    for h in hits:
        o = chat_model.parse(h["body"]) if h["body"] else None
        try:
            import json
            o = json.loads(h["body"])
        except Exception:
            o = None
        m = o.get("message") if isinstance(o, dict) else None
        if h["channel"] == "customer" and isinstance(m, dict) and isinstance(m.get("photo"), list) and m["photo"]:
            batch.append((h["received_at"], h["hit_id"], m["photo"][-1].get("file_id")))
    seen, want = set(), {}
    for _, hid, ref in sorted(batch):
        reason = "stored" if ref in stored else ("earlier" if ref is not None and ref in seen else None)
        want[hid] = reason
        if ref is not None:
            seen.add(ref)
    got = {r.hit_id: r.reason for r in payments.duplicate_references(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approval_reactions(spark, request, scale):
    folder = request.getfixturevalue(scale)
    hits, users, orders = _load(folder, "webhook_hits", "users", "venue_orders")
    admins = {u["telegram_id"] for u in users if u["type_user_id"] == 1 and u["telegram_id"] is not None}
    pending = {}
    for x in orders:
        if x["status"] == "pending" and x["admin_msg_id"] is not None:
            pending.setdefault(x["admin_msg_id"], []).append(x["id"])

    def is_reaction(h, o):
        return h["channel"] == "admin" and isinstance(o.get("message_reaction"), dict)
    best = {}
    for _, h, o in _first_copies(hits, is_reaction):
        r = o["message_reaction"]
        thumbs = any(isinstance(e, dict) and e.get("type") == "emoji" and e.get("emoji") == "👍"
                     for e in (r.get("new_reaction") or []))
        if not thumbs or (r.get("user") or {}).get("id") not in admins:
            continue
        for oid in pending.get(r.get("message_id"), []):
            k = (r["date"], o["update_id"])
            if oid not in best or k < best[oid][0]:
                best[oid] = (k, h["hit_id"], r["user"]["id"])
    want = {oid: (v[1], v[2]) for oid, v in best.items()}
    got = {r.order_id: (r.hit_id, r.admin_telegram_id) for r in payments.approval_reactions(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_receipt_job_outputs_agree(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    users, pays = _load(folder, "users", "payments")
    admins = {u["telegram_id"] for u in users if u["type_user_id"] == 1 and u["telegram_id"] is not None}
    want = _receipt_model(folder)
    out = tmp_path / "run"
    got = {r.hit_id: r for r in payments.process_payment_receipts(spark, folder, str(out)).collect()}
    assert set(got) == set(want)
    recorded = [r for r in got.values() if r.status == "recorded"]
    assert all(r.admin_copies == len(admins) for r in recorded)
    assert all(got[h].order_id == o for h, (o, _) in want.items())
    ids = sorted(r.payment_id for r in recorded)
    top = max(p["id"] for p in pays)
    assert ids == list(range(top + 1, top + 1 + len(recorded)))
    grown = spark.read.parquet(str(out / "tables" / "payments.parquet"))
    assert grown.count() == len(pays) + len(recorded)
    audit = spark.read.parquet(str(out / "audit_logs.parquet"))
    assert audit.filter("action = 'INSERT' AND table_name = 'payments'").count() == len(recorded)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approval_job_notifies_buyers_once(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    users, orders = _load(folder, "users", "venue_orders")
    out = tmp_path / "run"
    got = {r.order_id: r for r in payments.process_payment_approvals(spark, folder, str(out)).collect()}
    approved = {r.order_id for r in payments.approval_reactions(spark, folder).collect()}
    assert set(got) == approved and approved
    buyer = {o["id"]: o["user_id"] for o in orders}
    tg = {}
    for u in users:
        tg.setdefault(u["id"], u["telegram_id"])
    for oid, r in got.items():
        assert r.notified == (tg.get(buyer[oid]) is not None)
    new_orders = spark.read.parquet(str(out / "tables" / "venue_orders.parquet"))
    assert new_orders.filter(new_orders.id.isin(list(approved))).filter("status = 'approved'").count() >= len(approved)
    notices = spark.read.parquet(str(out / "buyer_notices_outbox.parquet")).collect()
    assert all(str(n.order_id) in n.message for n in notices)
