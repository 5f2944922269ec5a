"""Where a job reads its tables and where it writes its own."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from clickguard.session import prepare_session
from clickguard.sources.store import TableStore
from clickguard.sources.tables import read_table


class JobContext:
    """Inputs of one folder of raw tables and the table store its outputs go to.

    Outputs go under ``out`` if given, else under the session setting
    ``spark.clickguard.warehouse``, else under Spark's warehouse folder.  Each
    input folder gets its own sub-folder, so runs on different inputs never
    share stored tables.
    """

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark = prepare_session(spark)
        self.root = root
        base = out or spark.conf.get("spark.clickguard.warehouse", None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/clickguard"
        place = root if "://" in root else os.path.abspath(root)
        tag = hashlib.sha1(place.encode()).hexdigest()[:10]
        self.store = TableStore(spark, f"{base.rstrip('/')}/{os.path.basename(root.rstrip('/'))}-{tag}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
