"""A plain-Python reading of the change-message rules, used as a brute-force
oracle: it shares no code with the Spark implementation."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

DECLARED = {
    "products_on_hand": [("quantity", "INT"), ("product_id", "INT")],
    "customers": [("id", "INT"), ("first_name", "STRING"), ("last_name", "STRING"), ("email", "STRING")],
    "orders": [("order_number", "BIGINT"), ("purchaser", "INT"), ("quantity", "BIGINT"), ("product_id", "BIGINT")],
    "products": [("id", "INT"), ("name", "STRING"), ("description", "STRING"), ("weight", "DOUBLE")],
}


def _fits(value, declared: str) -> bool:
    if value is None:
        return True
    if declared == "INT":
        return type(value) is int and -(2**31) <= value < 2**31
    if declared == "BIGINT":
        return type(value) is int and -(2**63) <= value < 2**63
    if declared == "STRING":
        return isinstance(value, str)
    if declared == "DOUBLE":
        return type(value) in (int, float)
    raise ValueError(declared)


def reason(raw: bytes, table: str) -> str | None:
    try:
        doc = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "malformed"
    if not isinstance(doc, dict) or not isinstance(doc.get("payload"), dict):
        return "malformed"
    p = doc["payload"]
    op = p.get("op")
    if op not in ("r", "c", "u", "d"):
        return "unknown_op"
    before, after = p.get("before"), p.get("after")
    if (op in ("r", "c") and after is None) or (op == "u" and (before is None or after is None)) \
            or (op == "d" and before is None):
        return "missing_image"
    for image in (before, after):
        if image is None:
            continue
        if not isinstance(image, dict):
            return "wrong_type"
        for name, declared in DECLARED[table]:
            if name in image and not _fits(image[name], declared):
                return "wrong_type"
    return None


def load(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def included(data_dir: str) -> set[tuple[str, str, str]]:
    out = set()
    for c in load(data_dir, "connections"):
        for t in c["tables"]:
            out.add((c["env_id"], c["db_name"], t))
    return out


def messages(data_dir: str):
    """Distinct included messages: (env, table, record) per position."""
    inc = included(data_dir)
    seen = {}
    for r in load(data_dir, "source_records"):
        parts = r["topic"].split(".")
        if len(parts) != 3 or tuple(parts) not in inc:
            continue
        seen[(r["topic"], r["partition"], r["offset"])] = (parts[0], parts[2], r)
    return seen


def valid_events(data_dir: str, table: str):
    """Valid messages of ``table``: (env, position, payload, record)."""
    out = []
    for pos, (env, t, r) in messages(data_dir).items():
        if t != table or r["value"] is None or reason(r["value"], t) is not None:
            continue
        out.append((env, pos, json.loads(r["value"])["payload"], r))
    return out


def contents(data_dir: str, table: str) -> dict[tuple, int]:
    """Current contents per (env, row of declared columns): copies with net weight > 0."""
    cols = [n for n, _ in DECLARED[table]]
    net: dict[tuple, int] = {}

    def add(env, image, w):
        key = (env, *[image.get(c) for c in cols])
        net[key] = net.get(key, 0) + w

    for env, _, p, _ in valid_events(data_dir, table):
        if p["op"] in ("u", "d"):
            add(env, p["before"], -1)
        if p["op"] in ("r", "c", "u"):
            add(env, p["after"], 1)
    return {k: v for k, v in net.items() if v > 0}
