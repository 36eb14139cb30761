"""A plain-Python, one-request-at-a-time replay of the request log.

It states the rules of the log jobs as directly as possible (a loop over requests
in arrival order, mutating in-memory tables), so the set-based Spark jobs can be
checked against it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

PATTERNS = [
    ("workout_post", "POST", r"^/workouts$"),
    ("weight_post", "POST", r"^/users/(\d+)/weight$"),
    ("profile_put", "PUT", r"^/users/(\d+)/profile$"),
    ("purchase", "POST", r"^/users/(\d+)/memberships/(\d+)$"),
    ("revoke", "DELETE", r"^/users/(\d+)/memberships/revoke$"),
    ("promote", "PUT", r"^/users/(\d+)/promote-to-coach$"),
    ("demote", "PUT", r"^/users/(\d+)/demote-to-client$"),
    ("routine_create", "POST", r"^/create-routine/$"),
    ("routine_replace", "PUT", r"^/routines/(\d+)/exercises$"),
    ("routine_delete", "DELETE", r"^/routines/(\d+)$"),
    ("routine_purge", "DELETE", r"^/admin/routines/(\d+)$"),
]
STAFF_PATTERNS = [
    ("client_take", "POST", r"^/coach/assign-client/(\d+)$"),
    ("routine_assign", "POST", r"^/users/(\d+)/routines/(\d+)$"),
    ("routine_withdraw", "DELETE", r"^/users/(\d+)/routines/(\d+)$"),
    ("recipe_create", "POST", r"^/create-recipe/$"),
    ("recipe_edit", "PUT", r"^/recipes/(\d+)$"),
    ("recipe_delete", "DELETE", r"^/recipes/(\d+)$"),
    ("exercise_create", "POST", r"^/create-exercise/$"),
    ("exercise_edit", "PUT", r"^/exercises/(\d+)$"),
    ("exercise_delete", "DELETE", r"^/exercises/(\d+)$"),
    ("plan_create", "POST", r"^/memberships$"),
    ("plan_edit", "PUT", r"^/memberships/(\d+)$"),
]


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def route_of(method, path, patterns=PATTERNS):
    for kind, m, pattern in patterns:
        hit = re.match(pattern, path or "")
        if m == method and hit:
            return kind, [int(g) for g in hit.groups()]
    return None, []


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def iso_utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def form(body, field):
    for pair in (body or "").split("&"):
        key, _, value = pair.partition("=")
        if key == field:
            return unquote_plus(value)
    return None


def workout_reason(actor, body, check_actor=True):
    if check_actor and actor is None:
        return "no_actor", None
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_json", None
    w, items = doc.get("workout"), doc.get("workout_exercises")
    if not isinstance(w, dict) or not isinstance(items, list):
        return "missing_field", None
    for it in items:
        if not isinstance(it, dict) or not all(k in it for k in ("exercise_id", "sets", "position", "sets_data")):
            return "missing_field", None
        if not isinstance(it["sets_data"], list):
            return "missing_field", None
        for s in it["sets_data"]:
            if not isinstance(s, dict) or not all(k in s for k in ("weight", "reps", "date")):
                return "missing_field", None
    ints = [w.get(k) for k in ("user_id", "routine_id", "duration")]
    for it in items:
        ints += [it["exercise_id"], it["sets"], it["position"]]
        for s in it["sets_data"]:
            ints.append(s["reps"])
            if s["weight"] is not None and not is_num(s["weight"]):
                return "bad_value", None
    if any(v is not None and not is_int(v) for v in ints):
        return "bad_value", None
    if iso_utc(w.get("date")) is None:
        return "bad_date", None
    if any(iso_utc(s["date"]) is None for it in items for s in it["sets_data"]):
        return "bad_date", None
    return None, doc


def routine_reason(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_json", None
    if not isinstance(doc.get("name"), str) or not isinstance(doc.get("exercises"), list):
        return "missing_field", None
    for it in doc["exercises"]:
        if not isinstance(it, dict) or not all(k in it for k in ("exercise_id", "sets", "position")):
            return "missing_field", None
    last = {}
    for it in doc["exercises"]:
        last.pop(it["exercise_id"], None)
        last[it["exercise_id"]] = it
    return None, (doc["name"], list(last.values()))


def round2(value):
    return Decimal(str(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


class Replay:
    """In-memory tables and the rules of every route, applied one request at a time."""

    def __init__(self, root: str):
        self.users = {u["id"]: dict(u) for u in load(root, "users")}
        self.routines = {r["id"]: dict(r) for r in load(root, "routines")}
        self.lists = {}
        for re_ in load(root, "routine_exercises"):
            self.lists.setdefault(re_["routine_id"], []).append(re_)
        self.workouts = {w["id"]: dict(w) for w in load(root, "workouts")}
        self.workout_exercises = {w["id"]: dict(w) for w in load(root, "workout_exercises")}
        self.sets = load(root, "workout_exercise_sets")
        self.memberships = {m["id"]: m for m in load(root, "memberships")}
        self.payments = {p["id"]: dict(p) for p in load(root, "paid_memberships")}
        self.weights = load(root, "user_weight")
        self.ids = {"workouts": max(self.workouts), "workout_exercises": max(self.workout_exercises),
                    "routines": max(self.routines), "paid": max(self.payments),
                    "weights": max(w["id"] for w in self.weights)}
        seen = set()
        self.requests = []
        for r in sorted(load(root, "api_requests"), key=lambda r: (r["received_at"], r["request_id"])):
            if r["request_id"] not in seen:
                seen.add(r["request_id"])
                self.requests.append(r)

    def role(self, uid):
        u = self.users.get(uid)
        return u["role"] if u else None

    def run(self, kinds=None) -> dict[int, dict]:
        out = {}
        for r in self.requests:
            kind, ids = route_of(r["method"], r["path"])
            if kinds is not None and kind not in kinds:
                continue
            handler = getattr(self, kind, None) if kind else None
            result = handler(r, ids) if handler else {"outcome": "unknown_route"}
            out[r["request_id"]] = result
        return out

    def workout_post(self, r, ids):
        reason, doc = workout_reason(r["actor_id"], r["body"])
        if reason:
            return {"outcome": reason}
        w = doc["workout"]
        if w.get("routine_id") not in self.routines:
            return {"outcome": "unknown_routine"}
        self.ids["workouts"] += 1
        wid = self.ids["workouts"]
        routine = self.routines[w["routine_id"]]
        self.workouts[wid] = {"id": wid, "user_id": r["actor_id"], "routine_id": w["routine_id"],
                              "name": routine["name"], "description": routine["description"],
                              "date": iso_utc(w["date"]), "time": w.get("duration")}
        n_sets = 0
        for it in doc["workout_exercises"]:
            self.ids["workout_exercises"] += 1
            we = self.ids["workout_exercises"]
            self.workout_exercises[we] = {"id": we, "workout_id": wid, "exercise_id": it["exercise_id"]}
            for k, s in enumerate(it["sets_data"], 1):
                self.sets.append({"workout_exercise_id": we, "set_number": k, "reps": s["reps"],
                                  "weight": None if s["weight"] is None else round2(s["weight"])})
                n_sets += 1
        if r["actor_id"] in self.users:
            self.users[r["actor_id"]]["workouts"] += 1
        return {"outcome": "ok", "workout_id": wid, "exercises": len(doc["workout_exercises"]), "sets": n_sets}

    def weight_post(self, r, ids):
        if r["actor_id"] is None or r["actor_id"] != ids[0]:
            return {"outcome": "denied"}
        raw = form(r["body"], "weight")
        if raw is None or not re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)$", raw):
            return {"outcome": "bad_value"}
        return {"outcome": "ok", "weight": round2(raw), "date": r["received_at"].date()}

    def profile_put(self, r, ids):
        if r["actor_id"] is None or r["actor_id"] != ids[0]:
            return {"outcome": "denied"}
        if ids[0] not in self.users:
            return {"outcome": "unknown_user"}
        name, bio = form(r["body"], "name"), form(r["body"], "description")
        if not name and not bio:
            return {"outcome": "empty_patch"}
        if name:
            self.users[ids[0]]["name"] = name
        if bio:
            self.users[ids[0]]["bio"] = bio
        return {"outcome": "ok"}

    def purchase(self, r, ids):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 3:
            return {"outcome": "denied"}
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or not is_int(body.get("payment_method")):
            return {"outcome": "bad_body"}
        plan = self.memberships.get(ids[1])
        if plan is None or not plan["active"]:
            return {"outcome": "unknown_plan"}
        day = r["received_at"].date()
        mine = [p["expiry_date"] for p in self.payments.values()
                if p["user_id"] == ids[0] and p["expiry_date"] is not None and p["expiry_date"] >= day]
        expiry = max(mine + [day]) + dt.timedelta(days=plan["days"])
        self.ids["paid"] += 1
        self.payments[self.ids["paid"]] = {"id": self.ids["paid"], "user_id": ids[0], "membership_id": ids[1],
                                           "date": day, "expiry_date": expiry}
        return {"outcome": "ok", "expiry_date": expiry, "revoked": 0}

    def revoke(self, r, ids):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 3:
            return {"outcome": "denied"}
        day = r["received_at"].date()
        hit = [p for p in self.payments.values()
               if p["user_id"] == ids[0] and p["expiry_date"] is not None and p["expiry_date"] >= day]
        if not hit:
            return {"outcome": "nothing_to_revoke", "revoked": 0}
        for p in hit:
            p["expiry_date"] = day
        return {"outcome": "ok", "revoked": len(hit)}

    def _role_change(self, r, ids, want, to):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 3:
            return {"outcome": "denied", "role": self.role(ids[0])}
        if ids[0] not in self.users:
            return {"outcome": "unknown_user", "role": None}
        if self.users[ids[0]]["role"] != want:
            return {"outcome": "wrong_role", "role": self.users[ids[0]]["role"]}
        self.users[ids[0]]["role"] = to
        return {"outcome": "ok", "role": to}

    def promote(self, r, ids):
        return self._role_change(r, ids, 1, 2)

    def demote(self, r, ids):
        return self._role_change(r, ids, 2, 1)

    def routine_create(self, r, ids):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 2:
            return {"outcome": "denied", "exercises": 0}
        reason, parsed = routine_reason(r["body"])
        if reason:
            return {"outcome": reason, "exercises": 0}
        name, items = parsed
        self.ids["routines"] += 1
        rid = self.ids["routines"]
        self.routines[rid] = {"id": rid, "name": name, "description": None, "coach_id": r["actor_id"]}
        self.lists[rid] = items
        return {"outcome": "ok", "name": name, "exercises": len({i["exercise_id"] for i in items})}

    def routine_replace(self, r, ids):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 2:
            return {"outcome": "denied"}
        routine = self.routines.get(ids[0])
        if routine is None or routine["coach_id"] != r["actor_id"]:
            return {"outcome": "not_owner"}
        reason, parsed = routine_reason(r["body"])
        if reason:
            return {"outcome": reason}
        routine["name"], self.lists[ids[0]] = parsed
        return {"outcome": "ok"}

    def routine_delete(self, r, ids):
        routine = self.routines.get(ids[0])
        if (r["actor_id"] is None or self.role(r["actor_id"]) != 2 or routine is None
                or routine["coach_id"] != r["actor_id"]):
            return {"outcome": "denied"}
        del self.routines[ids[0]]
        return {"outcome": "ok", "routine_exercises_removed": len(self.lists.pop(ids[0], []))}

    def routine_purge(self, r, ids):
        if r["actor_id"] is None or self.role(r["actor_id"]) != 3:
            return {"outcome": "denied"}
        if ids[0] not in self.routines:
            return {"outcome": "unknown_routine"}
        del self.routines[ids[0]]
        removed = len(self.lists.pop(ids[0], []))
        gone_w = {w for w, row in self.workouts.items() if row["routine_id"] == ids[0]}
        gone_we = {e for e, row in self.workout_exercises.items() if row["workout_id"] in gone_w}
        n_sets = sum(1 for s in self.sets if s["workout_exercise_id"] in gone_we)
        for w in gone_w:
            del self.workouts[w]
        for e in gone_we:
            del self.workout_exercises[e]
        self.sets = [s for s in self.sets if s["workout_exercise_id"] not in gone_we]
        return {"outcome": "ok", "routine_exercises_removed": removed, "workouts_removed": len(gone_w),
                "workout_exercises_removed": len(gone_we), "sets_removed": n_sets}


class StaffReplay(Replay):
    """Both logs in one order, or staff's alone; a request's key is (log, request_id).

    New rows take ids that no request can name: catalog rows count down from -1.
    """

    def __init__(self, root: str, logs=("api_requests", "staff_requests")):
        super().__init__(root)
        self.links = {(c["coach_id"], c["client_id"]) for c in load(root, "coach_clients")}
        self.assigned = {(u["user_id"], u["routine_id"]) for u in load(root, "user_routines")}
        self.catalogs = {"recipe": {r["id"]: dict(r) for r in load(root, "recipes")},
                         "exercise": {r["id"]: dict(r) for r in load(root, "exercises")},
                         "plan": self.memberships}
        self.new_id = 0
        self.ids["routines"] = 10 ** 15
        seen, self.requests = set(), []
        for log, r in sorted(((log, r) for log in logs for r in load(root, log)),
                             key=lambda x: (x[1]["received_at"], x[0], x[1]["request_id"])):
            if (log, r["request_id"]) not in seen:
                seen.add((log, r["request_id"]))
                self.requests.append((log, r))

    def run(self, kinds=None) -> dict[tuple, dict]:
        out = {}
        for log, r in self.requests:
            kind, ids = route_of(r["method"], r["path"], PATTERNS + STAFF_PATTERNS)
            if kinds is None or kind in kinds:
                out[log, r["request_id"]] = getattr(self, kind)(r, ids) if kind else {"outcome": "unknown_route"}
        return out

    def client_take(self, r, ids):
        if self.role(r["actor_id"]) != 2:
            return {"outcome": "denied"}
        if ids[0] not in self.users:
            return {"outcome": "unknown_user"}
        if self.role(ids[0]) != 1:
            return {"outcome": "not_a_client"}
        if (r["actor_id"], ids[0]) in self.links:
            return {"outcome": "link_exists"}
        self.links.add((r["actor_id"], ids[0]))
        return {"outcome": "ok"}

    def routine_assign(self, r, ids):
        if self.role(r["actor_id"]) != 2:
            return {"outcome": "denied"}
        if self.routines.get(ids[1], {}).get("coach_id") != r["actor_id"]:
            return {"outcome": "not_owner"}
        if tuple(ids) in self.assigned:
            return {"outcome": "already_assigned"}
        self.assigned.add(tuple(ids))
        return {"outcome": "ok"}

    def routine_withdraw(self, r, ids):
        if self.role(r["actor_id"]) != 2:
            return {"outcome": "denied"}
        if (r["actor_id"], ids[0]) not in self.links:
            return {"outcome": "not_responsible"}
        if tuple(ids) not in self.assigned:
            return {"outcome": "not_assigned"}
        self.assigned.remove(tuple(ids))
        return {"outcome": "ok"}

    def _form_row(self, catalog, body):
        """The fields a form sends, or None when its muscle group is no integer."""
        fields = {"name": "name", "description": "description", "image_url": "image"}
        row = {c: form(body, f) for c, f in fields.items()}
        if catalog == "exercise":
            group = form(body, "muscle_group_id")
            if group and not re.match(r"^[+-]?\d+$", group):
                return None
            row["muscle_group_id"] = int(group) if group else None
        return {c: v or None for c, v in row.items()} if catalog == "recipe" else {
            c: v if v != "" else None for c, v in row.items()}

    def _create(self, catalog, row):
        self.new_id -= 1
        self.catalogs[catalog][self.new_id] = {"id": self.new_id, **row}
        return {"outcome": "ok", "name": row.get("name", row.get("membership_name"))}

    def _staff(self, r, catalog):
        return self.role(r["actor_id"]) in {"recipe": (2, 3), "exercise": (2,), "plan": (3,)}[catalog]

    def _form_create(self, r, catalog):
        if not self._staff(r, catalog):
            return {"outcome": "denied"}
        row = self._form_row(catalog, r["body"])
        if row is None or None in row.values():
            return {"outcome": "bad_body"}
        return self._create(catalog, row)

    def _form_edit(self, r, ids, catalog):
        if not self._staff(r, catalog):
            return {"outcome": "denied"}
        row = self._form_row(catalog, r["body"])
        if row is None:
            return {"outcome": "bad_body"}
        row = {c: v for c, v in row.items() if v is not None}
        if not row:
            return {"outcome": "empty_patch"}
        if ids[0] not in self.catalogs[catalog]:
            return {"outcome": "unknown_id"}
        self.catalogs[catalog][ids[0]].update(row)
        return {"outcome": "ok", "name": self.catalogs[catalog][ids[0]]["name"]}

    def _delete(self, r, ids, catalog):
        if not self._staff(r, catalog):
            return {"outcome": "denied"}
        if ids[0] not in self.catalogs[catalog]:
            return {"outcome": "unknown_id"}
        return {"outcome": "ok", "name": self.catalogs[catalog].pop(ids[0])["name"]}

    def recipe_create(self, r, ids):
        return self._form_create(r, "recipe")

    def exercise_create(self, r, ids):
        return self._form_create(r, "exercise")

    def recipe_edit(self, r, ids):
        return self._form_edit(r, ids, "recipe")

    def exercise_edit(self, r, ids):
        return self._form_edit(r, ids, "exercise")

    def recipe_delete(self, r, ids):
        return self._delete(r, ids, "recipe")

    def exercise_delete(self, r, ids):
        result = self._delete(r, ids, "exercise")
        if result["outcome"] == "ok":
            for routine, items in self.lists.items():
                self.lists[routine] = [i for i in items if i["exercise_id"] != ids[0]]
        return result

    def _plan_row(self, body):
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            return None
        if not isinstance(doc, dict) or not isinstance(doc.get("membership_name"), str) or not is_num(doc.get("price")) \
                or not is_int(doc.get("days")) or not isinstance(doc.get("active"), bool):
            return None
        return {"membership_name": doc["membership_name"], "price": round2(doc["price"]), "days": doc["days"],
                "active": doc["active"]}

    def plan_create(self, r, ids):
        if not self._staff(r, "plan"):
            return {"outcome": "denied"}
        row = self._plan_row(r["body"])
        return self._create("plan", row) if row else {"outcome": "bad_body"}

    def plan_edit(self, r, ids):
        if not self._staff(r, "plan"):
            return {"outcome": "denied"}
        row = self._plan_row(r["body"])
        if row is None:
            return {"outcome": "bad_body"}
        if ids[0] not in self.memberships:
            return {"outcome": "unknown_id"}
        self.memberships[ids[0]].update(row)
        return {"outcome": "ok", "name": row["membership_name"]}

    def demote(self, r, ids):
        result = super().demote(r, ids)
        if result["outcome"] == "ok":
            self.links = {x for x in self.links if x[0] != ids[0]}
        return result

    def _forget_assignments(self, result, routine):
        if result["outcome"] == "ok":
            self.assigned = {x for x in self.assigned if x[1] != routine}
        return result

    def routine_delete(self, r, ids):
        return self._forget_assignments(super().routine_delete(r, ids), ids[0])

    def routine_purge(self, r, ids):
        return self._forget_assignments(super().routine_purge(r, ids), ids[0])
