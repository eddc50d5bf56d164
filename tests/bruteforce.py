"""Plain-Python statements of query results, computed row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
LENIENT = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def lenient_time(text):
    if text is None:
        return None
    m = LENIENT.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:].ljust(6, "0")
    off = m.group(4) or "Z"
    off = "+00:00" if off == "Z" else off
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{off}").astimezone(UTC)
    except ValueError:
        return None


def utc_text(t):
    return None if t is None else t.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def decode_object(value):
    """The JSON object in a binary value, or None when it is not valid UTF-8 JSON of an object."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_data(value):
    obj = decode_object(value)
    if obj is None:
        return None
    data = obj.get("data")
    return data if isinstance(data, dict) else None


def thread_documents(threads, replies=False):
    out = []
    for t in threads:
        out.append(dict(document_type="post", document_id=t["post_id"], document_url=t["post_url"],
                        parent_document_id=None, user_id=t["user_id"], username=t["username"],
                        document_time=lenient_time(t["time"]), document_text=t["text"],
                        shares=t["shares"], reactions=t["reactions"]))
        for c in t["comments_full"] or []:
            out.append(dict(document_type="comment", document_id=c["comment_id"], document_url=c["comment_url"],
                            parent_document_id=t["post_id"], user_id=c["commenter_id"],
                            username=c["commenter_name"], document_time=lenient_time(c["comment_time"]),
                            document_text=c["comment_text"], shares=None, reactions=None))
        if replies:
            for c in t["comments_full"] or []:
                for r in c["replies"] or []:
                    out.append(dict(document_type="reply", document_id=r["comment_id"],
                                    document_url=r["comment_url"], parent_document_id=c["comment_id"],
                                    user_id=r["commenter_id"], username=r["commenter_name"],
                                    document_time=lenient_time(r["comment_time"]),
                                    document_text=r["comment_text"], shares=None, reactions=None))
    return out


def envelope(doc):
    data = dict(doc)
    data["document_time"] = utc_text(doc["document_time"])
    data["reactions"] = None if doc["reactions"] is None else dict(doc["reactions"])
    return {"data": data}


def errors(doc):
    names = ["document_id", "document_url", "user_id", "username", "document_time", "document_text"]
    if doc["document_type"] == "post":
        names += ["shares", "reactions"]
    return [n for n in names if doc[n] is None]


def roots(docs):
    """Root post and depth of every document id, following parent links."""
    info = {}
    for d in docs:
        if d["document_id"] is None:
            continue
        info.setdefault(d["document_id"], set()).add((d["document_type"], d["parent_document_id"]))
    out = {}
    for node in info:
        seen, cur, depth, result = set(), node, 0, (None, None)
        while True:
            if cur not in info or len(info[cur]) != 1 or cur in seen:
                break
            seen.add(cur)
            kind, parent = next(iter(info[cur]))
            if parent is None:
                if kind == "post":
                    result = (cur, depth)
                break
            cur, depth = parent, depth + 1
        kinds = {k for k, _ in info[node]}
        out[node] = (kinds.pop() if len(kinds) == 1 else None, *result)
    return out
