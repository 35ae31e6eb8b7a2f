"""A sink for search servers that support the ``_bulk`` API and ``dense_vector`` fields."""

import hashlib
import json
from collections.abc import Sequence
from http import HTTPStatus
from urllib.error import HTTPError

import pyarrow as pa

from passagemill.sources.endpoint import Endpoint


def create_remote_index(endpoint: Endpoint, index_name: str, dim: int) -> bool:
    """Create the index if it does not exist, and return whether it was created."""
    try:
        endpoint.request("HEAD", index_name)
        return False
    except HTTPError as error:
        if error.code != HTTPStatus.NOT_FOUND:
            raise
    # Field mappings: the vector is indexed for cosine search; the text is stored but not indexed.
    fields = {
        "em": {
            "type": "dense_vector",
            "dims": dim,
            "index": True,
            "similarity": "cosine",
        },
        "chunk": {"type": "text", "index": False},
    }
    endpoint.request(
        "PUT", index_name, json.dumps({"mappings": {"properties": fields}})
    )
    return True


class BulkClient:
    """Sends one bulk request per batch. IDs are hashed from row keys, so retries are idempotent."""

    def __init__(
        self, endpoint: Endpoint, index_name: str, key: Sequence[str], _writer_no: int
    ):
        self._endpoint = endpoint
        self._route = f"{index_name}/_bulk"
        self._key = key

    def send(self, batch_no: int, batch: pa.Table) -> Sequence[int]:
        lines = []
        for row in batch.to_pylist():
            key_json = json.dumps([row[name] for name in self._key])
            lines += [
                {"index": {"_id": hashlib.sha256(key_json.encode()).hexdigest()}},
                row,
            ]
        body = "".join(f"{json.dumps(line)}\n" for line in lines)
        items = self._endpoint.request(
            "POST", self._route, body, "application/x-ndjson"
        )["items"]
        if len(items) != batch.num_rows:
            raise ValueError(
                f"batch {batch_no}: {len(items)} outcomes for {batch.num_rows} rows"
            )
        return [
            position for position, item in enumerate(items) if "error" in item["index"]
        ]

    def close(self) -> None:
        """No-op: no connection is kept open between batches."""
