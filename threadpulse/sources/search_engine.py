"""Loading the store into a search engine that takes JSON documents over HTTP in bulk.

Documents are only created, without ids of their own, so nothing is overwritten. A task that Spark
repeats after a failure creates its documents again: load into a new index, and switch readers to it
once the load has succeeded.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.text import stop_words
from threadpulse.functions.times import format_utc_seconds
from threadpulse.operators.serving import STRING_FIELDS

BULK_BYTES = 8 << 20
Send = Callable[[str, str, str, bytes], bytes]


def index_settings() -> dict:
    """Ids, type and polarity match exactly, time is a date, and text is analyzed with Italian stop words."""
    exact = ["document_type", "document_id", "parent_document_id", "user_id", "username", "polarity"]
    return {
        "settings": {"analysis": {
            "tokenizer": {"letters": {"type": "letter"}},
            "filter": {"italian_stop_words": {"type": "stop", "stopwords": list(stop_words("italian"))}},
            "analyzer": {"italian_text": {"type": "custom", "tokenizer": "letters",
                                          "filter": ["lowercase", "italian_stop_words"]}}}},
        "mappings": {"properties": {
            **{name: {"type": "keyword"} for name in exact},
            "document_time": {"type": "date"},
            # Charts of the most frequent terms count the analyzed words.
            "document_text": {"type": "text", "analyzer": "italian_text", "fielddata": True}}}}


def _utc_millis(time: Column) -> Column:
    millis = F.pmod(F.floor(F.unix_micros(time) / 1000), F.lit(1000)).cast("string")
    return F.concat(F.translate(format_utc_seconds(time), " ", "T"), F.lit("."), F.lpad(millis, 3, "0"), F.lit("Z"))


def search_documents(store: DataFrame) -> DataFrame:
    """Store rows as JSON objects of strings (``document``); null fields are left out, duplicates stay."""
    fields = [F.col(name) for name in [*STRING_FIELDS, "polarity"]]
    return store.select(F.to_json(F.struct(*fields, _utc_millis(F.col("document_time")).alias("document_time")),
                                  {"ignoreNullFields": "true"}).alias("document"))


def bulk_bodies(documents: Iterable[str], most_bytes: int = BULK_BYTES) -> Iterator[bytes]:
    """Bulk requests that create documents, each of ``most_bytes`` at most unless one document is larger."""
    body = bytearray()
    for document in documents:
        entry = b'{"create":{}}\n' + document.encode() + b"\n"
        if body and len(body) + len(entry) > most_bytes:
            yield bytes(body)
            body.clear()
        body += entry
    if body:
        yield bytes(body)


def send_request(method: str, url: str, content_type: str, body: bytes) -> bytes:
    """Send one HTTP request; raises on any status that is not a success."""
    request = urllib.request.Request(url, body, {"Content-Type": content_type}, method=method)
    with urllib.request.urlopen(request, timeout=120) as response:
        return response.read()


def load_documents(documents: DataFrame, server: str, index: str, send: Send = send_request) -> None:
    """Set up a new ``index`` on ``server`` (such as ``http://search:9200``) and create all documents in it.

    Every partition sends its own requests. A document that the engine refuses fails the load.
    """
    send("PUT", f"{server}/{index}", "application/json", json.dumps(index_settings()).encode())

    def load(rows) -> None:
        for body in bulk_bodies(row["document"] for row in rows):
            answer = json.loads(send("POST", f"{server}/{index}/_bulk", "application/x-ndjson", body))
            if answer.get("errors"):
                refused = [item["create"]["error"] for item in answer["items"] if "error" in item["create"]]
                raise RuntimeError(f"{len(refused)} documents were refused, the first because of {refused[0]}")

    documents.select("document").foreachPartition(load)
