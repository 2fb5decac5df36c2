"""Distribute a tokenizer file to the executors."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcensus.llm.kernels.encoder import Encoder


def read_definition(path: str) -> str:
    """Read the JSON of a ``tokenizers`` file. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def make_encoder_provider(
    spark: SparkSession, definition: str
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per worker, so its word cache is reused across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
