"""A bulk endpoint inside the task, to try a load before a real index takes it.

It answers as an index with the strict film mapping would, without storing anything, so a load
shows which documents would be refused and how often bodies must be sent again.
"""

from __future__ import annotations

import json
import math
import struct
from collections.abc import Callable

from docweave.operators.bulk import body_items, reply_body
from docweave.operators.documents import MAX_TERM_BYTES
from docweave.schemas import DOCUMENT_FIELDS, PERSON_OBJECT

PEOPLE = ("actors", "writers", "directors")


def refusal_of(doc: dict, max_bytes: int = MAX_TERM_BYTES) -> tuple[str, str] | None:
    """The error type and reason with which the mapping refuses a document, if it does."""
    people = [p for field in PEOPLE for p in doc.get(field) or []]
    unknown = [*(doc.keys() - set(DOCUMENT_FIELDS)), *(k for p in people for k in p.keys() - set(PERSON_OBJECT.names))]
    if unknown:
        return "strict_dynamic_mapping_exception", f"[{min(unknown)}] is not declared"
    rating = doc.get("rating")
    if rating is not None:
        try:
            fits = math.isfinite(struct.unpack("f", struct.pack("f", float(rating)))[0])
        except (OverflowError, ValueError, TypeError):
            fits = False
        if not fits:
            return "mapper_parsing_exception", "[rating] is not a finite 32-bit number"
    terms = [doc.get("title"), *(doc.get("genres") or []), *(p.get("id") for p in people)]
    if any(len(t.encode()) > max_bytes for t in terms if t is not None):
        return "illegal_argument_exception", f"an exact term has more than {max_bytes} bytes"
    return None


def rehearsal_endpoint(queue: int = 1000) -> Callable[[bytes], str]:
    """A transport for :func:`~docweave.operators.bulk.bulk_load` that applies the mapping's rules.

    Each request finds room for ``queue`` documents; the index is too busy for those after
    them, which have to be sent again.
    """
    def post(body: bytes) -> str:
        results = []
        for i, lines in enumerate(body_items(body.decode())):
            action, *source = lines.rstrip("\n").split("\n")
            (kind, target), = json.loads(action).items()
            result = {"_index": target.get("_index"), "_id": target["_id"]}
            refused = ("es_rejected_execution_exception", "the write queue is full") if i >= queue else (
                refusal_of(json.loads(source[0])) if source else None)
            if refused:
                error = dict(zip(("type", "reason"), refused, strict=True))
                results.append({kind: result | {"status": 429 if i >= queue else 400, "error": error}})
            else:
                results.append({kind: result | {"status": 201 if source else 200}})
        return reply_body(results)
    return post
