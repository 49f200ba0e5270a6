"""Fault injection for testing task retries."""

from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt on its fourth batch."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)
