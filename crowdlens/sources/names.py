"""Tables and views that any later session reads by namespace and name.

The registry is a folder that all sessions share; it needs no metastore.  Each name has a folder
of entries, one small file per publication, and the newest entry says what the name stands for:

- a table: the data folders it consists of, and its schema;
- a view: a model of this library and the name it reads, computed anew on every read.

New data always goes to folders of its own, and only then is the entry written, by one rename.  So
a reader sees a whole version, the last or the new one, wherever a run stops.  A table that is
partitioned by month can take over the folders of untouched months from its last version.

Superseded folders stay until storage rules expire them; ``superseded`` lists them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.plans.staging import stage_campaigns
from crowdlens.schema import PARTITION_COLUMN
from crowdlens.sources.fs import child_names, matching_folders, read_text, write_text
from crowdlens.sources.tables import write_clustered_by_month, write_table

#: What a published view can compute.
MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {"stage_campaigns": stage_campaigns}

RUN = "publication"


@dataclass(frozen=True)
class Names:
    """The names published under one shared folder."""

    spark: SparkSession
    root: str

    def _home(self, namespace: str, name: str) -> str:
        if any(not part or "/" in part for part in (namespace, name)):
            raise ValueError(f"not a name: {namespace!r}, {name!r}")
        return f"{self.root}/{namespace}/{name}"

    def entry(self, namespace: str, name: str) -> dict | None:
        """What the name stands for now; None if it was never published."""
        home = self._home(namespace, name)
        entries = sorted(n for n in child_names(self.spark, f"{home}/entries") if n.endswith(".json"))
        return json.loads(read_text(self.spark, f"{home}/entries/{entries[-1]}")) if entries else None

    def _publish(self, namespace: str, name: str, entry: dict) -> None:
        home = self._home(namespace, name)
        entries = sorted(n for n in child_names(self.spark, f"{home}/entries") if n.endswith(".json"))
        number = max(time.time_ns() // 1000, int(entries[-1].split("-")[0]) + 1 if entries else 0)
        write_text(self.spark, f"{home}/entries/{number:020d}-{uuid.uuid4().hex}.json", json.dumps(entry))

    def publish_table(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of a table and switch the name to it; return the table."""
        folder = f"{self._home(namespace, name)}/data/{RUN}={uuid.uuid4().hex}"
        write_table(df, folder)
        self._publish(namespace, name, {"folders": [folder], "schema": df.schema.jsonValue()})
        return self.read(namespace, name)

    def publish_months(self, namespace: str, name: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Like ``publish_table`` for a month-partitioned table, clustered within each month."""
        return self.replace_months(namespace, name, df, None, note)

    def replace_months(self, namespace: str, name: str, df: DataFrame, emptied: list | None, note: str | None = None) -> DataFrame:
        """Switch a month-partitioned table to the rows of ``df``, and to its present files for all other months.

        ``emptied`` lists months that lose their present files though ``df`` may have no row of them;
        None stands for all months.  ``note`` is kept in the entry.
        """
        data, run = f"{self._home(namespace, name)}/data", uuid.uuid4().hex
        write_clustered_by_month(df.withColumn(RUN, F.lit(run)), data, then_by=[RUN], mode="append")
        folders = matching_folders(self.spark, f"{data}/{PARTITION_COLUMN}=*/{RUN}={run}")
        if emptied is not None:
            gone = {_month(f) for f in folders} | {"__HIVE_DEFAULT_PARTITION__" if m is None else str(m) for m in emptied}
            folders += [f for f in self.entry(namespace, name)["folders"] if _month(f) not in gone]
        self._publish(namespace, name, {"base": data, "folders": sorted(folders), "schema": df.schema.jsonValue(), "note": note})
        return self.read(namespace, name)

    def publish_view(self, namespace: str, name: str, model: str, over: tuple[str, str]) -> DataFrame:
        """Let a name stand for a model of this library over another name."""
        if model not in MODELS:
            raise ValueError(f"unknown model {model!r}")
        self._publish(namespace, name, {"model": model, "over": list(over)})
        return self.read(namespace, name)

    def read(self, namespace: str, name: str) -> DataFrame:
        """The rows a name stands for."""
        entry = self.entry(namespace, name)
        if entry is None:
            raise LookupError(f"{namespace}.{name} was never published under {self.root}")
        if "model" in entry:
            return MODELS[entry["model"]](self.read(*entry["over"]))
        schema = T.StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if "base" in entry:
            reader = reader.option("basePath", entry["base"]).schema(T.StructType([*schema.fields, T.StructField(RUN, T.StringType())]))
        else:
            reader = reader.schema(schema)
        return reader.parquet(*entry["folders"]).select(*schema.names)

    def superseded(self, namespace: str, name: str) -> list[str]:
        """Data folders that the name no longer stands for, stopped runs included."""
        home, entry = self._home(namespace, name), self.entry(namespace, name) or {}
        present = matching_folders(self.spark, f"{home}/data/{RUN}=*") + matching_folders(self.spark, f"{home}/data/*/{RUN}=*")
        used = {f.split("/data/")[-1] for f in entry.get("folders", [])}
        return [f for f in present if f.split("/data/")[-1] not in used]


def _month(folder: str) -> str:
    return folder.split(f"/{PARTITION_COLUMN}=")[1].split("/")[0]
