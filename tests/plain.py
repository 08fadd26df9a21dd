"""Plain-Python versions of the reports, read row by row from the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb

TRACKED = ("SENT", "DELIVERED", "OPEN", "CLICK")
UTC = dt.timezone.utc


def rows(lake: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(lake, table)}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r, strict=True)) for r in cur.fetchall()]


def seconds(text):
    """Event time text as whole epoch seconds, or None."""
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,11}", text):
        return int(text)
    if re.fullmatch(r"[0-9]{12,13}", text):
        return int(text) // 1000
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?", text)
    try:
        return int(dt.datetime.fromisoformat(f"{m[1]}T{m[2]}{(m[3] or 'Z').replace('Z', '+00:00')}").timestamp()) if m else None
    except ValueError:
        return None


def mail_time(text):
    m = re.fullmatch(r"[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})", text or "")
    try:
        return dt.datetime.strptime(m[1], "%d %b %Y %H:%M:%S %z").astimezone(UTC).replace(tzinfo=None) if m else None
    except ValueError:
        return None


def low(*values):
    """A sort key with nulls first."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def in_tree(r):
    return r["_corrupt_record"] is None and re.fullmatch(r"email_events/([^/]+/){4}[^/]+\.jsonl", r["source_file"]) is not None


def events(lake):
    return [r for r in rows(lake, "email_events") if in_tree(r)]


def documents(lake):
    return [r for r in rows(lake, "order_docs") if r["_corrupt_record"] is None]


def first_times(lake):
    found = {}
    for r in events(lake):
        if r["type"] in TRACKED:
            own = found.setdefault((r["emailCampaignId"], r["recipient"]), {})
            at = seconds(r["created"])
            if at is not None:
                own[r["type"]] = min(at, own.get(r["type"], at))
    return found


def time_to_open(lake):
    delays = defaultdict(list)
    for (campaign, recipient), t in first_times(lake).items():
        if campaign is not None and recipient is not None and "SENT" in t and "OPEN" in t:
            delays[campaign].append(t["OPEN"] - t["SENT"])
    out = []
    for campaign, own in delays.items():
        kept = sorted(d for d in own if d >= 0)
        cuts = [kept[math.ceil(len(kept) * p / 100) - 1] if kept else None for p in (25, 50, 75, 90)]
        out.append((campaign, len(kept), len(own) - len(kept), *cuts))
    return out


def link_clicks(lake):
    found = defaultdict(lambda: (set(), set()))
    for r in events(lake):
        if r["type"] == "CLICK":
            page = re.split("[?#]", r["url"])[0] if r["url"] is not None else None
            ids, people = found[r["emailCampaignId"], page]
            ids.add(r["event_id"])
            people.add(r["recipient"])
    return [(*key, len(ids - {None}), len(people - {None})) for key, (ids, people) in found.items()]


def delivery_problems(lake):
    kinds, found = ("BOUNCE", "DROPPED", "SPAMREPORT", "DELIVERED"), {}
    for r in events(lake):
        if r["type"] in kinds and r["recipient"] is not None:
            latest, campaigns, bad = found.setdefault(r["recipient"].strip(" ").lower(), ({}, set(), []))
            at = seconds(r["created"])
            if at is not None:
                latest[r["type"]] = max(at, latest.get(r["type"], at))
            if r["type"] != "DELIVERED":
                campaigns.add(r["emailCampaignId"])
                bad.append(1)
    return [(address, len(campaigns - {None}), *[latest.get(k) for k in kinds]) for address, (latest, campaigns, bad) in found.items() if bad]


def clean_events(lake):
    found = defaultdict(dict)
    for r in events(lake):
        key = r["event_id"] if r["event_id"] is not None else (r["source_file"], r["line_no"])
        found[key][r["source_file"], r["line_no"]] = r
    out = []
    for lines in found.values():
        r = min(lines.values(), key=lambda r: (r["file_modified_at"], r["source_file"], r["line_no"]))
        at, place = seconds(r["created"]), r["location"] or {}
        out.append((r["event_id"], r["emailCampaignId"], None if r["recipient"] is None else r["recipient"].strip(" ").lower(),
                    None if r["type"] is None else r["type"].strip(" ").upper(),
                    None if at is None else dt.datetime.fromtimestamp(at, UTC).replace(tzinfo=None), r["url"],
                    place.get("country"), place.get("state"), place.get("city"), len(lines), r["source_file"], r["line_no"]))
    return out


def shopper_groups(lake):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    accounts = defaultdict(set)
    docs = [r for r in documents(lake) if r["id"] is not None]
    for r in docs:
        node = ("order", r["id"])
        root(node)
        email = ((r["billing_address"] or {}).get("email") or "").strip(" ").lower()
        for value in (("account", r["customer_id"]) if r["customer_id"] else None, ("email", email) if email else None):
            if value:
                parent[root(value)] = root(node)
        if r["customer_id"]:
            accounts[r["id"]].add(r["customer_id"])
    groups = defaultdict(set)
    for r in docs:
        groups[root(("order", r["id"]))].add(r["id"])
    return [(order, min(own), len(own), len(set().union(*(accounts[o] for o in own)))) for own in groups.values() for order in own]


def status_history(lake):
    versions = defaultdict(set)
    for r in documents(lake):
        if r["id"] is not None:
            versions[r["id"]].add(tuple(r[c] for c in ("_sdc_sequence", "_sdc_batched_at", "_sdc_received_at", "status_id", "status", "date_modified")))
    out = []
    for order, own in versions.items():
        periods = []
        for v in sorted(own, key=lambda v: low(*v)):
            if not periods or periods[-1][:2] != v[3:5]:
                periods.append((*v[3:5], mail_time(v[5])))
        out += [(order, no, *p, periods[no][2] if no < len(periods) else None) for no, p in enumerate(periods, 1)]
    return out


def content(value):
    """A sort key of nested values: nulls first, lists by their elements."""
    if isinstance(value, (list, tuple)):
        return True, tuple(content(x) for x in value)
    return low(value)[0]


def line_content(r):
    return r["products"] and [x and tuple(x[c] for c in ("product_id", "quantity", "quantity_refunded", "total_inc_tax")) for x in r["products"]]


def total_and_email(r):
    return r["total_inc_tax"], (r["billing_address"] or {}).get("email")


def current_orders(lake, ties=line_content):
    """The latest version of every order that is not deleted; tied versions go by what they hold."""
    best = {}
    for r in documents(lake):
        key = content([r[c] for c in ("_sdc_sequence", "_sdc_batched_at", "_sdc_received_at", "is_deleted", "date_created",
                                      "currency_code")] + [ties(r)])
        if r["id"] is not None and (r["id"] not in best or key > best[r["id"]][0]):
            best[r["id"]] = key, r
    return [r for _, r in best.values() if not r["is_deleted"]]


def product_orders_daily(lake):
    found = defaultdict(lambda: (set(), [], [], []))
    for r in current_orders(lake):
        day = mail_time(r["date_created"])
        for line in r["products"] or []:
            if line and line["product_id"] is not None:
                own = found[day and day.date(), line["product_id"], r["currency_code"]]
                own[0].add(r["id"])
                for values, name in zip(own[1:], ("quantity", "quantity_refunded", "total_inc_tax"), strict=True):
                    values += [line[name]] if line[name] is not None else []
    return [(*key, len(ids), *[sum(v) if v else None for v in values]) for key, (ids, *values) in found.items()]


def address(text):
    return (text or "").strip(" ").lower() or None


def order_attribution(lake):
    clicks = defaultdict(list)
    for r in events(lake):
        at = seconds(r["created"])
        if r["type"] == "CLICK" and r["emailCampaignId"] is not None and at is not None and address(r["recipient"]):
            clicks[address(r["recipient"])].append((at, r["emailCampaignId"]))
    out = []
    for r in current_orders(lake, total_and_email):
        at = mail_time(r["date_created"])
        own = clicks[address((r["billing_address"] or {}).get("email"))] if at else []
        last = max((c for c in own if c[0] <= at.replace(tzinfo=UTC).timestamp()), default=(None, None)) if at else (None, None)
        clicked = None if last[0] is None else dt.datetime.fromtimestamp(last[0], UTC).replace(tzinfo=None)
        out.append((r["id"], at, r["currency_code"], r["total_inc_tax"], last[1], clicked))
    return out


def product_pairs(lake):
    baskets = [{x["product_id"] for x in r["products"] or [] if x and x["product_id"] is not None} for r in current_orders(lake)]
    held = Counter(p for b in baskets for p in b)
    both = Counter((a, b) for basket in baskets for a in basket for b in basket if a < b)
    return [(a, b, n, held[a], held[b]) for (a, b), n in both.items()]


def ingest_coverage(lake):
    runs, out = rows(lake, "job_runs"), []
    for job, table in (("email_events_ingest", "email_events"), ("orders_normalize", "order_docs"), ("accounts_kv_load", "export_lines")):
        read = Counter(f for r in runs if r["job_name"] == job and r["status"] == "SUCCEEDED" for f in set(r["files"]))
        files, days = {}, defaultdict(list)
        for r in rows(lake, table):
            n, at = files.get(r["source_file"], (0, r["file_modified_at"]))
            files[r["source_file"]] = n + 1, max(at, r["file_modified_at"])
        for file, (n, at) in files.items():
            days[at.astimezone(UTC).date() if at.tzinfo else at.date()].append((read[file], n))
        out += [(job, day, len(own), sum(k > 0 for k, _ in own), sum(k == 0 for k, _ in own), sum(k > 1 for k, _ in own),
                 sum(n for k, n in own if k == 0)) for day, own in days.items()]
    return out


def field_profile(lake):
    found = {}

    def walk(value, path, seen):
        below = ([(f"{path}.{k}" if path else k, x) for k, x in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", x) for x in value] if isinstance(value, list) else [])
        for place, x in below:
            if x is not None:
                kind = ("object" if isinstance(x, dict) else "array" if isinstance(x, list) else "string" if isinstance(x, str)
                        else "boolean" if isinstance(x, bool) else "number")
                seen[place, kind] += 1
                walk(x, place, seen)

    for r in documents(lake):
        seen, file = Counter(), r["source_file"]
        walk({k: v for k, v in r.items() if k not in ("source_file", "file_modified_at", "_corrupt_record")}, "", seen)
        for key, n in seen.items():
            docs, values, example = found.get(key, (0, 0, file))
            found[key] = docs + 1, values + n, min(example, file)
    return [(*key, *v) for key, v in found.items()]


def json_lines(folder: str) -> list[dict]:
    """Every row of a folder of JSON Lines files."""
    return [json.loads(line) for name in sorted(os.listdir(folder)) if name.endswith(".json")
            for line in open(os.path.join(folder, name), encoding="utf-8")]
