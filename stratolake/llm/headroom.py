"""Free up memory for Python workers on executors with little overhead beyond the JVM heap."""

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def configure_for_python_udfs(spark: SparkSession) -> None:
    """Tune a session for a step that does most of its work in Python. Results are unaffected.

    The JVM and the Python worker each hold a full Arrow batch, so the batch size is reduced unless
    the session already sets it. A JVM also retains the heap it allocated for earlier shuffles until
    a full garbage collection, so one is requested on every executor.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    one_row_per_core = spark.range(num_cores, numPartitions=num_cores)
    gc_calls = one_row_per_core.selectExpr("reflect('java.lang.System', 'gc')")
    gc_calls.write.format("noop").mode("append").save()
