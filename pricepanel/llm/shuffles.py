"""Frees the disk that finished steps of a long job would hold on to."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pricepanel.session import delete_folder, new_run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets Spark delete the shuffle files of each step as soon as it ends, for operators that take a DataFrame first.

    Meant for operators that write or checkpoint the result of every step: no
    later step needs the files.  The session's own setting is back in place when
    the operator returns, before its result is computed.
    """
    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        conf = rows.sparkSession.conf
        before = conf.get(CLEANUP, "false")
        conf.set(CLEANUP, "true")
        try:
            return operator(rows, *args, **kwargs)
        finally:
            conf.set(CLEANUP, before)

    return run


@contextmanager
def step_folder(spark: SparkSession, kind: str) -> Iterator[str]:
    """A fresh folder for the tables of one step, which goes with all it holds when the step ends.

    What later steps need must be checkpointed or written elsewhere by then.
    """
    folder = new_run_folder(spark, kind)
    try:
        yield folder
    finally:
        delete_folder(spark, folder)
