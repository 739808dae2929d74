"""Chat jobs agree with a message-at-a-time Python model of the same rules."""

import pyarrow.parquet as pq
import pytest
from marquee.plans import messages
from tests import chat_model

SLOTS = ["event_name", "party_size", "selected_table", "quantity", "ticket_type", "budget_hint"]
STATE = ["active_flow", "event_name", "party_size", "selected_table", "ticket_type", "quantity",
         "budget_hint", "last_user_intent"]


def _hits(folder):
    return pq.read_table(f"{folder}/webhook_hits.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    msgs = chat_model.messages(_hits(folder))
    return folder, msgs


def test_labels_and_slots(spark, case):
    folder, msgs = case
    want = {(m["channel"], m["update_id"]): chat_model.label(m) for m in msgs}
    got = {(r.channel, r.update_id): r.asDict() for r in messages.extract_slots(spark, folder).collect()}
    flows = {(r.channel, r.update_id): r.asDict() for r in messages.classify_flows(spark, folder).collect()}
    intents = {(r.channel, r.update_id): r.intent for r in messages.classify_intents(spark, folder).collect()}
    routes = {(r.channel, r.update_id): r.queue for r in messages.route_messages(spark, folder).collect()}
    assert set(got) == set(want) and len(want) > 100
    for k, w in want.items():
        assert {s: got[k][s] for s in SLOTS} == {s: w[s] for s in SLOTS}, (k, w["text"])
        assert flows[k]["flow"] == w["flow"] and flows[k]["role"] == w["role"]
        assert intents[k] == w["intent"] and routes[k] == w["queue"]


def test_session_states(spark, case):
    folder, msgs = case
    want = chat_model.sessions(msgs)
    got = {(r.channel, r.update_id): r.asDict() for r in messages.session_states(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert {s: got[k][s] for s in STATE} == {s: w.get(s) for s in STATE}, k


def test_session_state_split_and_unsplit_agree(spark, case, monkeypatch):
    folder, msgs = case
    from marquee.operators import scan
    unsplit = sorted(tuple(r) for r in messages.stream_chat_sessions_batch(spark, folder).collect())
    monkeypatch.setattr(scan, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(scan, "BUCKET_SECONDS", 600)
    split = sorted(tuple(r) for r in messages.stream_chat_sessions_batch(spark, folder).collect())
    assert unsplit == split


def test_idle_sessions(spark, case):
    folder, msgs = case
    want = chat_model.sessions(msgs, idle={"customer": 360 * 60, "admin": 30 * 60})
    got = {(r.channel, r.update_id): r.asDict() for r in messages.stream_chat_sessions_batch(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert {s: got[k][s] for s in STATE + ["session_no"]} == {s: w.get(s) for s in STATE + ["session_no"]}, k
    assert max(w["session_no"] for w in want.values()) > 1


def test_thread_reports(spark, case):
    folder, msgs = case
    threads = {}
    for m in sorted(msgs, key=lambda m: (m["date"], m["update_id"])):
        threads.setdefault((m["channel"], m["chat_id"]), []).append(m)
    last = {(r.channel, r.chat_id): (r.last_update_id, r.last_text, r.messages)
            for r in messages.last_messages(spark, folder).collect()}
    assert last == {k: (ms[-1]["update_id"], ms[-1]["text"], len(ms)) for k, ms in threads.items()}
    history = {(r.channel, r.chat_id): [(m.update_id, m.text) for m in r.transcript]
               for r in messages.conversation_history(spark, folder).collect()}
    assert history == {k: [(m["update_id"], m["text"]) for m in ms] for k, ms in threads.items()}

    states = chat_model.sessions(msgs)
    lines = ["Flujo activo actual", "Evento mencionado recientemente", "Cantidad de personas recordada",
             "Mesa mencionada recientemente", "Tipo de ticket en contexto", "Cantidad de tickets o items en contexto",
             "Presupuesto mencionado por el usuario", "Ultima intencion detectada"]
    fields = ["active_flow", "event_name", "party_size", "selected_table", "ticket_type", "quantity", "budget_hint",
              "last_user_intent"]
    want = {}
    for k, ms in threads.items():
        state = states[k[0], ms[-1]["update_id"]]
        notes = [f"- {line}: {state[field]}." for line, field in zip(lines, fields) if state.get(field)]
        want[k] = "\n".join(["[MEMORIA DE SESION]", *notes]) if notes else ""
    assert {(r.channel, r.chat_id): r.summary for r in messages.session_summaries(spark, folder).collect()} == want


def test_admin_traffic(spark, case):
    folder, _ = case
    admins = {u["telegram_id"] for u in pq.read_table(f"{folder}/users.parquet").to_pylist() if u["type_user_id"] == 1}
    want = []
    for h in _hits(folder):
        if h["channel"] == "admin":
            update = chat_model.parse(h["body"]) or {}
            people = [(update.get(kind) or {}).get(who) or {} for kind, who in [
                ("message", "from"), ("message_reaction", "user"), ("callback_query", "from"), ("edited_message", "from")]]
            sender = next((p["id"] for p in people if p.get("id") is not None), None)
            want.append((h["hit_id"], sender, sender is not None and sender in admins))
    got = [tuple(r) for r in messages.split_admin_traffic(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
