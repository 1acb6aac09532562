"""A document collection after a series of inserts, deletes and layout changes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.documents import DOC_COLUMNS, cluster_by, delete_documents, insert_documents
from auditlake.sources.documents import scan_documents

DOCUMENTS = "_id string, collection string, body string"


@dataclass
class Request:
    """What one request did: documents added (with their new ids) or removed, and rows refused."""

    name: str
    count: int = 0
    added: DataFrame | None = None
    refused: DataFrame | None = None


@dataclass
class Edited:
    """The documents left after all requests, and what each request did."""

    documents: DataFrame
    requests: list[Request] = field(default_factory=list)


def edit_collection(store: DataFrame, requests: Iterable[tuple[str, Any]], folder: str) -> Edited:
    """Carry out requests in turn on a collection that starts empty, kept in a new ``folder``.

    ``("insert", name)`` adds the documents of collection ``name`` of ``store``
    under new ids, ``("delete", filter)`` removes those that match, and
    ``("cluster", field)`` orders them by a field.  Inserts append to the
    current table; the others read it and write the next one, so each request
    works on what the one before left.  A job that stopped is run again in
    another folder.
    """
    spark, number = store.sparkSession, 0
    table = lambda: f"{folder}/table-{number}"
    spark.createDataFrame([], DOCUMENTS).write.parquet(table())
    # Only these columns: tables hold more after some requests than after others.
    current = lambda: spark.read.schema(DOCUMENTS).parquet(table())
    done = []
    for turn, (request, argument) in enumerate(requests):
        if request == "insert":
            batch = store.where(F.col("collection") == argument).select(*DOC_COLUMNS)
            result = insert_documents(batch, table(), batch_id=f"request-{turn}")
            done.append(Request(request, result.count, result.inserted, scan_documents(batch).rejected))
            continue
        documents = current()
        number += 1
        if request == "delete":
            done.append(Request(request, delete_documents(documents, argument, table()).removed))
        elif request == "cluster":
            cluster_by(documents, argument, table())
            done.append(Request(request))
        else:
            raise ValueError(f"unknown request {request!r}")
    return Edited(current(), done)
