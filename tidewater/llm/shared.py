"""Draw the rows that a model learns from, and hand the fitted model to the executors."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Packed:
    """Unpickles as the model itself, whose class travels along."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcasts ``model``; in a task, ``value`` is the model, and the executors need not have this
    package installed. A Python worker keeps it between its tasks, with whatever it caches.

    Models are of bounded size, which their own parameters state, or say how they grow with the data.
    """
    return spark.sparkContext.broadcast(Packed(model))


def draw_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, by a hash of ``doc_id``, so reruns agree."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    return rows.where(draw < size / max(1, rows.count()))
