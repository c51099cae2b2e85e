"""Executor-side console output. Spark's console sink collects each batch to the driver and truncates it."""

from pyspark.sql import DataFrame

_PRINT_BATCH_SIZE = 1000

show = print


def print_lines(lines: DataFrame) -> None:
    """Print every value of a single-column DataFrame in batches, without truncation."""

    def print_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _PRINT_BATCH_SIZE):
                show(
                    "\n".join(batch[0][start : start + _PRINT_BATCH_SIZE].to_pylist()),
                    flush=True,
                )
        yield from ()

    lines.toDF("line").mapInArrow(print_batches, "line string").write.format(
        "noop"
    ).mode("append").save()
