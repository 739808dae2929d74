"""A plain-Python model of the chat rules, one message at a time, for checking the Spark jobs."""

from __future__ import annotations

import json

# Words in a message that mean a flow or an intent; the first line with a hit wins.
FLOWS = {
    "reservation": ("reserva", "mesa", "regular"),
    "tickets": ("ticket", "boleta", "entrada"),
    "payment": ("pago", "pagar", "comprobante", "transferencia"),
    "admin": ("aprobar", "gestionar", "crear evento", "cerrar evento"),
}
INTENTS = {
    "reservar mesa": ("reserv", "mesa"),
    "comprar tickets": ("ticket", "boleta", "entrada"),
    "enviar pago": ("pago", "comprobante", "transferencia"),
    "consultar horario": ("horario", "hora", "cuando", "cuándo"),
}
QUEUES = {"reservation": "reservation_agent", "tickets": "ticket_agent", "payment": "payment_agent",
          "admin": "admin_agent", "general": "event_agent"}
INT_MAX = 2 ** 31 - 1


def _int(digits):
    return int(digits) if digits and int(digits) <= INT_MAX else None


def first_hit(text, table, otherwise):
    return next((name for name, words in table.items() if any(w in text for w in words)), otherwise)


def _digits_at(text, i):
    """The digits that start at place i."""
    end = i
    while end < len(text) and text[end] in "0123456789":
        end += 1
    return text[i:end]


def number_before(text, words):
    """The first number that one of the words follows, with or without space between."""
    i = 0
    while i < len(text):
        digits = _digits_at(text, i)
        if digits and text[i + len(digits):].lstrip().startswith(words):
            return digits
        i += max(1, len(digits))
    return None


def table_number(text):
    for i in range(len(text)):
        for word in ("mesa", "table"):
            if text.startswith(word, i):
                rest = text[i + len(word):].lstrip()
                for filler in ("numero", "número"):
                    rest = rest.removeprefix(filler).lstrip()
                if _digits_at(rest, 0):
                    return _digits_at(rest, 0)
    return None


def quoted_name(text):
    """The first span between double quotes that has something in it and stays on its line."""
    for i, c in enumerate(text):
        if c in '"“':
            end = next((k for k in range(i + 2, len(text)) if text[k] in '"”'), None)
            if end is not None and "\n" not in text[i + 1:end]:
                return text[i + 1:end]
    return None


def _is_name_word(word):
    return bool(word) and word[0] in "ABCDEFGHIJKLMNOPQRSTUVWXYZÁÉÍÓÚÑ"


def named_event(text):
    """Up to five capitalised words after the word evento or fiesta, with the space between them."""
    for i in range(len(text)):
        word = next((w for w in ("evento", "fiesta") if text.startswith(w, i)), None)
        if word is None:
            continue
        at, end, names = i + len(word), None, 0
        while names < 5:
            start = at
            while start < len(text) and text[start].isspace():
                start += 1
            if start == at or not _is_name_word(text[start:start + 1]):
                break
            first, at = first if names else start, start + 1
            while at < len(text) and (text[at].isalnum() or text[at] in "_-"):
                at += 1
            end, names = at, names + 1
        if names:
            return text[first:end]
    return None


def budget(text):
    """The first number with its dots and commas, and the dollar sign before it."""
    i = next((k for k, c in enumerate(text) if c in "0123456789"), None)
    if i is None:
        return None
    end, start = i, i
    while end < len(text) and text[end] in "0123456789.,":
        end += 1
    if start and text[start - 1].isspace():
        start -= 1
    if start and text[start - 1] == "$":
        start -= 1
    return text[start:end].replace(" ", "")


def parse(body):
    try:
        o = json.loads(body)
    except Exception:
        return None
    if not isinstance(o, dict) or type(o.get("update_id")) is not int:
        return None
    return o


def messages(hits):
    """hits: iterable of dicts (hit_id, channel, received_at, body) -> first copies of text messages."""
    best = {}
    for h in hits:
        o = parse(h["body"])
        if o is None:
            continue
        m = o.get("message")
        if not isinstance(m, dict) or not isinstance(m.get("text"), str) or m["text"].startswith("/"):
            continue
        key = (h["channel"], o["update_id"])
        cand = (h["received_at"], h["hit_id"])
        if key not in best or cand < best[key][0]:
            best[key] = (cand, dict(channel=h["channel"], update_id=o["update_id"], hit_id=h["hit_id"],
                                     chat_id=m["chat"]["id"], date=m["date"], text=m["text"]))
    return [v for _, v in best.values()]


def flow(role, norm):
    return "admin" if role == "admin" else first_hit(norm, FLOWS, "general")


def intent(norm):
    return first_hit(norm, INTENTS, "consulta general")


def slots(text):
    norm = text.lower().strip()
    quoted = quoted_name(text)
    tickets = number_before(norm, ("ticket", "boleta", "entrada"))
    all_digits = norm if norm and _digits_at(norm, 0) == norm else None
    asks_price = any(w in norm for w in ("presupuesto", "tengo", "máximo", "maximo", "cuesta", "vale"))
    return {
        "event_name": (quoted.strip() or None) if quoted is not None else named_event(text),
        "party_size": _int(number_before(norm, ("persona", "amigos", "amigas"))),
        "selected_table": _int(table_number(norm)),
        "quantity": _int(tickets or all_digits),
        "ticket_type": next((t for t in ("general", "vip", "palco", "preventa") if t in norm), None),
        "budget_hint": budget(norm) if asks_price else None,
    }


def label(msg):
    role = "admin" if msg["channel"] == "admin" else "customer"
    norm = msg["text"].lower().strip()
    f = flow(role, norm)
    queue = "admin_agent" if msg["channel"] == "admin" else QUEUES[f]
    return dict(msg, role=role, flow=f, intent=intent(norm), queue=queue, **slots(msg["text"]))


RESETTABLE = ("party_size", "selected_table", "ticket_type", "quantity")


def sessions(msgs, idle=None):
    """State after each message, threads in (date, update_id) order; idle is a dict channel->seconds."""
    out = {}
    threads = {}
    for m in msgs:
        threads.setdefault((m["channel"], m["chat_id"]), []).append(m)
    for key, ms in threads.items():
        ms.sort(key=lambda m: (m["date"], m["update_id"]))
        state, prev_date, session_no = {}, None, 1
        for m in ms:
            lm = label(m)
            if idle is not None and prev_date is not None and m["date"] - prev_date > idle[m["channel"]]:
                state, session_no = {}, session_no + 1
            prev_flow = state.get("active_flow")
            for k in ("event_name", "party_size", "selected_table", "ticket_type", "quantity", "budget_hint"):
                if lm[k] is not None:
                    state[k] = lm[k]
            if prev_flow is not None and prev_flow != lm["flow"]:
                for k in RESETTABLE:
                    state[k] = None
            state["active_flow"] = lm["flow"]
            state["last_user_intent"] = lm["intent"]
            prev_date = m["date"]
            out[(m["channel"], m["update_id"])] = dict(state, session_no=session_no, chat_id=m["chat_id"])
    return out
