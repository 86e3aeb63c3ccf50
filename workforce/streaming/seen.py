"""The change_ids that earlier batches of a stream took in, so that re-delivered requests are dropped.

They lie in buckets of neighbouring ids, and a batch reads and rewrites only those of its own ids. Which
folders hold them stands in the batch's commit, so the cost does not grow with the age of the stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from workforce.schemas import SCHEMAS
from workforce.sources.buckets import BUCKET_IDS, BucketedTable
from workforce.streaming.ledger import BatchLedger


class SeenRequests:
    def __init__(self, ledger: BatchLedger, batch_id: int, last_commit: dict | None):
        """As the commit before this batch left them."""
        folders = json.loads(last_commit["seen"]) if last_commit else {}
        self.ledger, self.batch_id = ledger, batch_id
        self.table = BucketedTable(StructType([SCHEMAS["employee_changes"]["change_id"]]), "change_id", BUCKET_IDS,
                                   {int(bucket): folder for bucket, folder in folders.items()})

    def only_new(self, requests: DataFrame) -> DataFrame:
        self.reached = self.table.buckets_named(requests.select("change_id"))
        self.known = self.table.read(self.ledger.spark, self.reached)
        if not self.reached:
            return requests
        return requests.join(self.known, "change_id", "left_anti").select(*requests.columns)

    def add(self, requests: DataFrame) -> str:
        """Write the ids of new requests; gives the ``seen`` value of the batch's commit."""
        ids = self.known.union(requests.select("change_id"))
        return json.dumps(self.table.replace(ids, self.reached, self.ledger.path("seen", self.batch_id)).folders)
