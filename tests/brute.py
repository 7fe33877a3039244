"""Plain-Python statements of what each job returns, computed row by row
over the same tables; the Spark jobs are compared against these."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_TIME = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def java_split(s: str, delim: str) -> list[str]:
    """Java's String.split on a literal one-character delimiter."""
    if s == "":
        return [""]
    parts = s.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_split_regex(s: str, pattern: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    first = re.match(pattern, s)
    if first is not None and first.end() == 0 and parts and parts[0] == "":
        parts = parts[1:]  # Java drops the leading empty token of a zero-width match at 0
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_int(s, bounds=INT32):
    if s is None or not _INT_TEXT.fullmatch(s):
        return None
    v = int(s)
    return v if bounds[0] <= v <= bounds[1] else None


def valid_time(s):
    if s is None or not _TIME.fullmatch(s):
        return None
    try:
        return datetime.strptime(s, "%d/%m/%Y:%H:%M:%S")
    except ValueError:
        return None


def utf16_len(s) -> int:
    return 0 if s is None else len(s.encode("utf-16-le")) // 2


def utf16_key(s: str) -> bytes:
    return s.encode("utf-16-be")


# --- access log -------------------------------------------------------------


def log_rows(d):
    for r in rows(d, "access_log_lines"):
        yield r, java_split(r["line"], " ")


def clean_access_log(d):
    return [(r["line_id"], r["line"]) for r, f in log_rows(d) if len(f) >= 12]


def hourly_hits(d):
    c = Counter()
    for r, f in log_rows(d):
        t = valid_time(f[3]) if len(f) > 3 else None
        c[f[3][11:13] if t else None] += 1
    return list(c.items())


def extract_urls(d):
    return [(r["line_id"], f[6] if len(f) > 6 else None) for r, f in log_rows(d)]


def filter_log_day(d, day="17/03/2025"):
    return [(r["line_id"], f[3], r["line"]) for r, f in log_rows(d) if len(f) >= 4 and f[3].startswith(day)]


def requests_per_client(d):
    return list(Counter(f[0] for _, f in log_rows(d) if len(f) >= 12).items())


def url_hits_per_day(d):
    c = Counter()
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) > 3 else None
        if t and len(f) >= 7:
            c[(t.date(), f[6])] += 1
    return [(k[0], k[1], n) for k, n in c.items()]


def distinct_visitors_per_url(d):
    s = defaultdict(set)
    for _, f in log_rows(d):
        if len(f) >= 12:
            s[f[6]].add(f[0])
    return [(u, len(v)) for u, v in s.items()]


def distinct_ips_per_day(d):
    s = defaultdict(set)
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) > 3 else None
        if t:
            s[t.date()].add(f[0])
    return {k: len(v) for k, v in s.items()}


def distinct_access_lines(d):
    first = {}
    for r in rows(d, "access_log_lines"):
        first[r["line"]] = min(first.get(r["line"], r["line_id"]), r["line_id"])
    return list(first.items())


def _day_clients(d, day):
    return {f[0] for _, f in log_rows(d) if len(f) >= 4 and f[3].startswith(day)}


def common_ips_two_days(d, d1="10/03/2025", d2="11/03/2025"):
    return [(c,) for c in _day_clients(d, d1) & _day_clients(d, d2)]


def ips_only_first_day(d, d1="10/03/2025", d2="11/03/2025"):
    second = _day_clients(d, d2)
    return [
        (r["line_id"], f[0]) for r, f in log_rows(d)
        if len(f) >= 4 and f[3].startswith(d1) and f[0] not in second
    ]


def status_per_hour(d):
    c = Counter()
    for _, f in log_rows(d):
        if len(f) >= 12 and valid_time(f[3]):
            s = f[8]
            c[(f[3][11:13], s[0] + "xx" if re.fullmatch(r"[0-9]{3}", s) else None)] += 1
    return [(h, s, n) for (h, s), n in c.items()]


def bytes_per_url(d):
    g = defaultdict(lambda: [0, 0, 0])
    for _, f in log_rows(d):
        if len(f) >= 12:
            size = 0 if f[9] == "-" else strict_int(f[9], INT64)
            acc = g[f[6]]
            acc[1] += 1
            if size is None:
                acc[2] += 1
            else:
                acc[0] += size
    return [(u, b, r, x) for u, (b, r, x) in g.items()]


def status_per_url_day(d):
    g = defaultdict(lambda: [0, 0])
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) >= 12 else None
        if t:
            acc = g[(t.date(), f[6])]
            acc[0] += 1
            acc[1] += 1 if re.fullmatch(r"[45][0-9]{2}", f[8]) else 0
    return [(day, url, r, e, e / r) for (day, url), (r, e) in g.items()]


def referrer_hosts_per_day(d):
    c = Counter()
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) >= 12 else None
        if t:
            m = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", f[10])
            host = re.sub(r":[^:\]]*$", "", m.group(1).split("@")[-1]).lower() if m else None
            c[(t.date(), host or None)] += 1
    return [(day, host, n) for (day, host), n in c.items()]


def crawler_share_per_day(d):
    g = defaultdict(Counter)
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) >= 12 else None
        if t:
            g[t.date()][f[0]] += 1
    out = []
    for day, clients in g.items():
        top, n = min(clients.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        total = sum(clients.values())
        out.append((day, total, top, n, n / total))
    return out


def sessions_per_client(d, gap=1800):
    per = defaultdict(list)
    for r, f in log_rows(d):
        if len(f) >= 12:
            t = valid_time(f[3])
            if t:
                per[f[0]].append((t, r["line_id"]))
    out = []
    for client, reqs in per.items():
        reqs.sort()
        sessions = 1 + sum(1 for a, b in zip(reqs, reqs[1:]) if (b[0] - a[0]).total_seconds() > gap)
        out.append((client, len(reqs), sessions, reqs[0][0], reqs[-1][0]))
    return out


def top_urls_per_day(d, n=10):
    c = Counter()
    for _, f in log_rows(d):
        t = valid_time(f[3]) if len(f) > 3 else None
        if t and len(f) >= 7:
            c[(t.date(), f[6])] += 1
    per_day = defaultdict(list)
    for (day, url), k in c.items():
        per_day[day].append((url, k))
    out = []
    for day, urls in per_day.items():
        best = sorted(urls, key=lambda u: (-u[1], utf16_key(u[0])))[:n]
        out += [(day, i + 1, u, k) for i, (u, k) in enumerate(best)]
    return out


# --- orders and products ----------------------------------------------------------


def orders(d):
    out = []
    for r in rows(d, "order_file_lines"):
        f = java_split(r["line"], "\t")
        if len(f) >= 3 and strict_int(f[2]) is not None:
            out.append(dict(line_id=r["line_id"], id=f[0], pid=f[1], amount=strict_int(f[2]), amount_text=f[2]))
    return out


def products(d):
    out = []
    for r in rows(d, "product_file_lines"):
        f = java_split(r["line"], "\t")
        if len(f) >= 2:
            out.append(dict(line_id=r["line_id"], pid=f[0], pname=f[1]))
    return out


def catalog(d):
    best = {}
    for p in products(d):
        if p["pid"] not in best or p["line_id"] > best[p["pid"]]["line_id"]:
            best[p["pid"]] = p
    return {k: v["pname"] for k, v in best.items()}


def order_amounts_per_day(d):
    days = {r["line_id"]: r["file_name"] for r in rows(d, "order_file_lines")}
    g = defaultdict(lambda: [0, 0, set()])
    for o in orders(d):
        m = re.fullmatch(r".*order_([0-9]{8})\.txt.*", days[o["line_id"]], re.S)
        try:
            day = datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        except ValueError:
            day = None
        g[day][0] += o["amount"]
        g[day][1] += 1
        g[day][2].add(o["pid"])
    return [(k, v[0], v[1], len(v[2])) for k, v in g.items()]


def scale_order_amounts(d):
    return [(o["line_id"], o["pid"], o["amount"] * 2) for o in orders(d)]


def filter_odd_amounts(d):
    return [(o["line_id"], o["id"], o["pid"], o["amount"]) for o in orders(d) if o["amount"] % 2 != 0]


def amount_per_product(d):
    c = Counter()
    for o in orders(d):
        c[o["pid"]] += o["amount"]
    return list(c.items())


def amounts_list_per_product(d):
    g = defaultdict(list)
    for o in orders(d):
        g[o["pid"]].append(o["amount"])
    return [(k, sorted(v)) for k, v in g.items()]


def sum_count_per_product(d):
    g = defaultdict(list)
    for o in orders(d):
        g[o["pid"]].append(o["amount"])
    return [(k, sum(v), len(v), sum(v) / len(v)) for k, v in g.items()]


def _by_pid_shard(d, n=4):
    g = defaultdict(lambda: defaultdict(list))
    for o in orders(d):
        g[o["pid"]][o["line_id"] % n].append(o["amount"])
    return g


def aggregate_by_key_shards(d):
    return [(pid, sum(max(0, *v) for v in sh.values())) for pid, sh in _by_pid_shard(d).items()]


def fold_by_key_shards(d, zero=10):
    return [(pid, sum(sum(v) + zero for v in sh.values())) for pid, sh in _by_pid_shard(d).items()]


def _shards(d, n):
    g = defaultdict(list)
    for o in orders(d):
        g[o["line_id"] % n].append(o["amount"])
    return g


def shard_maxima(d):
    return [(k, max(v)) for k, v in _shards(d, 4).items()]


def glom_shards(d):
    return [(k, sorted(v)) for k, v in _shards(d, 1024).items()]


def sum_shard_maxima(d):
    return [(sum(max(v) for v in _shards(d, 4).values()),)]


def select_shard(d, index=1):
    return [(o["line_id"], o["id"], o["pid"], o["amount"]) for o in orders(d) if o["line_id"] % 4 == index]


def parse_order_records(d):
    out = [("order", o["line_id"], o["id"], o["pid"], None, o["amount"]) for o in orders(d)]
    out += [("product", p["line_id"], None, p["pid"], p["pname"], None) for p in products(d)]
    return out


def read_tagged_files(d):
    out = []
    for name in ("order_file_lines", "product_file_lines"):
        for r in rows(d, name):
            fn = r["file_name"]
            tag = "order" if "order" in fn else "product" if "product" in fn else None
            out.append((tag, r["line_id"], r["line"]))
    return out


def enrich_orders(d):
    cat = catalog(d)
    return [(o["line_id"], o["id"], cat.get(o["pid"]), o["amount"]) for o in orders(d)]


def _pairs(d):
    ps = defaultdict(list)
    for p in products(d):
        ps[p["pid"]].append(p)
    return ps


def inner_join_orders_products(d):
    ps = _pairs(d)
    return [
        (o["line_id"], p["line_id"], o["id"], o["pid"], o["amount"], p["pname"])
        for o in orders(d) for p in ps.get(o["pid"], [])
    ]


def left_join_orders_products(d):
    ps = _pairs(d)
    out = []
    for o in orders(d):
        matches = ps.get(o["pid"], [])
        for p in matches:
            out.append((o["line_id"], p["line_id"], o["id"], o["pid"], o["amount"], p["pname"]))
        if not matches:
            out.append((o["line_id"], None, o["id"], o["pid"], o["amount"], None))
    return out


def right_join_orders_products(d):
    ordered = {o["pid"] for o in orders(d)}
    out = inner_join_orders_products(d)
    out += [(None, p["line_id"], None, p["pid"], None, p["pname"]) for p in products(d) if p["pid"] not in ordered]
    return out


def cogroup_orders_products(d):
    a, n = defaultdict(list), defaultdict(list)
    for o in orders(d):
        a[o["pid"]].append(o["amount"])
    for p in products(d):
        n[p["pid"]].append(p["pname"])
    return [(k, sorted(a.get(k, [])), sorted(n.get(k, []))) for k in set(a) | set(n)]


def orphan_orders(d):
    known = {p["pid"] for p in products(d)}
    return [(o["line_id"], o["id"], o["pid"], o["amount"]) for o in orders(d) if o["pid"] not in known]


def product_amount_totals(d):
    g = defaultdict(lambda: [0, 0])
    for _, _, pname, amount in enrich_orders(d):
        g[pname][0] += amount
        g[pname][1] += 1
    return [(k, v[0], v[1]) for k, v in g.items()]


def sort_by_text_key(d):
    os_ = sorted(orders(d), key=lambda o: (utf16_key(o["id"]), o["line_id"]))
    return [(i + 1, o["line_id"], o["id"], o["pid"], o["amount"]) for i, o in enumerate(os_)]


def sample_by_key(d, fraction=0.4, seed=1):
    out = []
    for o in orders(d):
        h = int(hashlib.md5(f"{seed}:{o['line_id']}".encode()).hexdigest()[:8], 16)
        if h < fraction * 2**32:
            out.append((o["line_id"], o["id"], o["pid"], o["amount"]))
    return out


# --- words ---------------------------------------------------------------------


def word_counts(d):
    return Counter(t for r in rows(d, "word_lines") for t in java_split(r["line"], " "))


def top_words(d, n=50):
    best = sorted(word_counts(d).items(), key=lambda kv: (-kv[1], utf16_key(kv[0])))[:n]
    return [(i + 1, w, c) for i, (w, c) in enumerate(best)]


def group_words_by_initial(d):
    g = defaultdict(set)
    for w in word_counts(d):
        if w:
            g[w[0]].add(w)
    return [(k, sorted(v)) for k, v in g.items()]


def utf16_string_length(d):
    return [(r["line_id"], utf16_len(r["line"])) for r in rows(d, "word_lines")]


def regex_split_rows(d, pattern="[ \t]+"):
    out = []
    for r in rows(d, "word_lines"):
        if r["line"] is None:
            continue
        for i, w in enumerate(java_split_regex(r["line"], pattern)):
            out.append((r["line_id"], i, w))
    return out


# --- site hits ------------------------------------------------------------------


def hits(d):
    out = []
    for r in rows(d, "site_hit_lines"):
        f = java_split(r["line"], " ")
        if len(f) >= 2 and strict_int(f[0], INT64) is not None:
            out.append((r["line_id"], strict_int(f[0], INT64), f[1]))
    return out


def site_hits_routed(d, own="www.own-site.example"):
    c = Counter()
    for _, h, s in hits(d):
        c[s] += h
    return [("self" if own in s else "other", s, n) for s, n in c.items()]


def zip_sorted_hits(d):
    rs = rows(d, "site_hit_lines")
    left = sorted(r["line_id"] for r in rs)
    right = [r["line_id"] for r in sorted(rs, key=lambda r: (utf16_key(r["line"]), r["line_id"]))]
    return [(i + 1, a, b) for i, (a, b) in enumerate(zip(left, right))]


# --- traffic -----------------------------------------------------------------------


def flow(d):
    out = []
    for r in rows(d, "flow_lines"):
        f = java_split(r["line"], "\t")
        if len(f) >= 6:
            up, down = strict_int(f[-3], INT64), strict_int(f[-2], INT64)
            if up is not None and down is not None:
                out.append(dict(line_id=r["line_id"], phone=f[1], up=up, down=down, total=up + down))
    return out


def bucket(phone: str) -> int:
    return {"136": 1, "137": 2, "138": 3, "139": 4}.get(phone[:3], 0) if len(phone) >= 3 else 0


def flow_last_per_phone(d):
    last = {}
    for rec in flow(d):
        if rec["phone"] not in last or rec["line_id"] > last[rec["phone"]]["line_id"]:
            last[rec["phone"]] = rec
    return [(p, r["up"], r["down"], r["up"] + r["down"]) for p, r in last.items()]


def flow_totals_per_phone(d):
    g = defaultdict(lambda: [0, 0])
    for rec in flow(d):
        g[rec["phone"]][0] += rec["up"]
        g[rec["phone"]][1] += rec["down"]
    return [(p, u, dn, u + dn) for p, (u, dn) in g.items()]


def top_subscribers_by_traffic(d, n=100):
    best = sorted(flow_totals_per_phone(d), key=lambda r: (-r[3], utf16_key(r[0])))[:n]
    return [(i + 1, r[0], r[3]) for i, r in enumerate(best)]


def phone_bucket_counts(d):
    g = defaultdict(lambda: [0, set(), 0])
    for rec in flow(d):
        b = g[bucket(rec["phone"])]
        b[0] += 1
        b[1].add(rec["phone"])
        b[2] += rec["total"]
    return [(k, v[0], len(v[1]), v[2]) for k, v in g.items()]


# --- people ------------------------------------------------------------------------


def _json_object(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _age(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT32[0] <= v <= INT32[1] else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() and INT32[0] <= v <= INT32[1] else None
    if isinstance(v, str):
        return strict_int(v)
    return None


def people(d):
    out = []
    for r in rows(d, "person_json"):
        obj = _json_object(r["body"])
        if obj is not None:
            name = obj.get("name")
            out.append((r["line_id"], name if isinstance(name, str) else None, _age(obj.get("age"))))
    return out


def flatten_person_tags(d):
    out = []
    for r in rows(d, "person_json"):
        obj = _json_object(r["body"])
        if obj is None:
            continue
        tags = obj.get("tags")
        if isinstance(tags, str):
            out.append((r["line_id"], 0, tags))
        elif isinstance(tags, list):
            out += [(r["line_id"], i, t if isinstance(t, str) else None) for i, t in enumerate(tags)]
    return out


# --- messages and membership -----------------------------------------------------


def messages(d):
    return rows(d, "broker_messages")


def _ms(ts) -> int:
    return int(ts.timestamp() * 1000) if ts.microsecond % 1000 == 0 else math.floor(ts.timestamp() * 1000)


def stamp_messages(d):
    return [
        (m["topic"], m["partition"], m["offset"], m["key"],
         f"{_ms(m['timestamp'])},{'null' if m['value'] is None else m['value']}")
        for m in messages(d)
    ]


def delivery_counts(d):
    ms = messages(d)
    ok = sum(1 for m in ms if m["value"] is not None)
    return [(ok, len(ms) - ok)]


def dedup_messages(d):
    seen = {}
    for m in messages(d):
        seen[(m["topic"], m["partition"], m["offset"])] = (
            m["topic"], m["partition"], m["offset"], m["key"], m["value"], m["timestamp"])
    return list(seen.values())


def latest_value_per_key(d):
    best = {}
    for m in messages(d):
        if m["key"] is None:
            continue
        k = (m["topic"], m["key"])
        order = (m["timestamp"], m["offset"], m["partition"])
        if k not in best or order > best[k][0]:
            best[k] = (order, m["value"], m["timestamp"])
    return [(k[0], k[1], v[1], v[2]) for k, v in best.items()]


def topic_partition_offsets(d):
    g = defaultdict(lambda: [set(), 0])
    for m in messages(d):
        g[(m["topic"], m["partition"])][0].add(m["offset"])
        g[(m["topic"], m["partition"])][1] += 1
    out = []
    for (t, p), (offs, n) in g.items():
        lo, hi = min(offs), max(offs)
        out.append((t, p, len(offs), lo, hi, hi - lo + 1 - len(offs), n - len(offs)))
    return out


def messages_per_key(d):
    g = defaultdict(set)
    for m in messages(d):
        g[(m["topic"], m["key"])].add((m["partition"], m["offset"]))
    return [(t, k, len(v)) for (t, k), v in g.items()]


def live_members(d):
    last = {}
    for e in rows(d, "node_events"):
        if e["node"] not in last or e["event_seq"] > last[e["node"]]["event_seq"]:
            last[e["node"]] = e
    return [(n, e["host"]) for n, e in last.items() if e["state"] == "up"]


def node_uptime(d):
    g = defaultdict(lambda: {"up": None, "down": None, "host": None, "seq": -1})
    for e in rows(d, "node_events"):
        s = g[e["node"]]
        if e["event_seq"] > s["seq"]:
            s["seq"], s["host"] = e["event_seq"], e["host"]
        t = e["event_time"]
        if s[e["state"]] is None or t < s[e["state"]]:
            s[e["state"]] = t
    out = []
    for n, s in g.items():
        sec = (s["down"] - s["up"]).total_seconds() if s["up"] and s["down"] else None
        out.append((n, s["host"], s["up"], s["down"], sec))
    return out


def apply_changes_merge(d):
    table = {pid: (name, None) for pid, name in catalog(d).items()}
    last = {}
    for c in rows(d, "catalog_changes"):
        if c["pid"] not in last or c["change_seq"] > last[c["pid"]]["change_seq"]:
            last[c["pid"]] = c
    for pid, c in last.items():
        if c["op"] == "delete":
            table.pop(pid, None)
        else:
            table[pid] = (c["pname"], c["price_cents"])
    return [(k, v[0], v[1]) for k, v in table.items()]


def keys_exist_lookup(d):
    cat = catalog(d)
    return [(pid, pid in cat) for pid in {o["pid"] for o in orders(d)}]


def last_value_lookup(d):
    last = {}
    for c in rows(d, "catalog_changes"):
        if c["pid"] not in last or c["change_seq"] > last[c["pid"]]["change_seq"]:
            last[c["pid"]] = c
    out = []
    for pid in {o["pid"] for o in orders(d)}:
        v = last.get(pid, {}).get("price_cents")
        out.append((pid, 0 if v is None else v))
    return out


def revenue_per_product_day(d):
    day_of = {}
    for r in rows(d, "order_file_lines"):
        name = re.fullmatch(r"order_([0-9]{8})\.txt", r["file_name"])
        if name:
            day = datetime.strptime(name[1], "%Y%m%d").replace(tzinfo=timezone.utc)
            day_of[r["line"]] = min(day, day_of.get(r["line"], day))
    amounts = Counter()
    for line, day in day_of.items():
        f = java_split(line, "\t")
        amount = strict_int(f[2]) if len(f) >= 3 else None
        if amount is not None:
            amounts[day, f[1]] += amount
    out = []
    for (day, pid), amount in amounts.items():
        before = [(c["changed_at"], c["change_seq"], c) for c in rows(d, "catalog_changes") if c["pid"] == pid and c["changed_at"] < day]
        last = max(before, key=lambda c: c[:2])[2] if before else {"op": "delete"}
        price = None if last["op"] == "delete" else last["price_cents"]
        out.append((day.date(), pid, amount, price, None if price is None else amount * price))
    return out


def catalog_history(d):
    changes = defaultdict(dict)
    for c in sorted(rows(d, "catalog_changes"), key=lambda c: c["change_seq"]):
        changes[c["pid"]][c["changed_at"]] = None if c["op"] == "delete" else (c["pname"], c["price_cents"])
    out = []
    for pid, at in changes.items():
        state, since = None, None
        for when in sorted(at):
            if at[when] != state:
                if state:
                    out.append((pid, *state, since, when))
                state, since = at[when], when
        if state:
            out.append((pid, *state, since, None))
    return out


def load_access_log_table(d):
    out = []
    for r, f in log_rows(d):
        if (len(f) >= 12 and valid_time(f[3]) and re.fullmatch("[+-]([01][0-9]|2[0-3])[0-5][0-9]", f[4])
                and re.fullmatch("[0-9]{3}", f[8])):
            ahead = timedelta(hours=int(f[4][1:3]), minutes=int(f[4][3:])) * (-1 if f[4][0] == "-" else 1)
            size = strict_int(f[9], INT64) if re.fullmatch("[0-9]+", f[9]) else None
            out.append((r["line_id"], valid_time(f[3]) - ahead, f[0], f[5], f[6], int(f[8]), size,
                        None if f[10] == "-" else f[10], " ".join(f[11:])))
    return out


def text_search_index(d):
    lines = rows(d, "word_lines")
    counts = Counter((w, r["file_name"]) for r in lines for w in re.split("[ \n]", r["line"]) if w)
    files, total = Counter(w for w, _ in counts), len({r["file_name"] for r in lines})
    return [(w, name, n, files[w], n * math.log(total / files[w])) for (w, name), n in counts.items()]


def column_text_widths(d):
    out = []
    for table in ("documents", "embeddings"):
        data = pq.read_table(f"{d}/{table}.parquet")
        for field in data.schema:
            nested = pa.types.is_nested(field.type)
            widths = [] if nested else [utf16_len(None if v is None else str(v)) for v in data[field.name].to_pylist()]
            out.append((table, field.name, not nested, None if nested else max(widths, default=0)))
    return out


def host_availability(d):
    changes = rows(d, "node_events")
    last, up, down = max((c["event_time"] for c in changes), default=None), {}, {}
    for c in changes:
        if c["host"]:
            times, key = up if c["state"] == "up" else down, (c["node"], c["host"])
            times[key] = min(c["event_time"], times.get(key, c["event_time"]))
    spans = defaultdict(list)
    for key, start in up.items():
        if down.get(key, last) > start:
            spans[key[1]].append((start, down.get(key, last)))
    out = []
    for host, found in spans.items():
        periods = []
        for start, end in sorted(found):
            if periods and start <= periods[-1][1]:
                periods[-1][1] = max(end, periods[-1][1])
            else:
                periods.append([start, end])
        out.append((host, len(found), len(periods), sum((b - a for a, b in periods), timedelta()) / timedelta(seconds=1)))
    return out


def streaming_event_totals(d):
    totals = defaultdict(lambda: [0, 0])
    for m in {(m["topic"], m["partition"], m["offset"]): m for m in messages(d)}.values():
        try:
            body = json.loads(m["value"] or "")
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("event"), str) and type(body.get("amount")) is int and (
                INT64[0] <= body["amount"] <= INT64[1]):
            total = totals[m["timestamp"].replace(minute=0, second=0, microsecond=0), m["topic"], body["event"]]
            total[0] += 1
            total[1] += body["amount"]
    return [(*key, n, amount) for key, (n, amount) in totals.items()]
