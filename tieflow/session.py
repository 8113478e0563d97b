"""SparkSession configuration for iterative graph jobs."""

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder. The caller or ``spark-submit`` sets the master, memory and checkpoint directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.compress", "true")
        # Enlarge the codegen cache and omit stage ids from class names so iterations can reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", "500")
        .config("spark.sql.codegen.useIdInClassName", "false")
        # Limit the Arrow batch size because the JVM and Python each buffer a full batch off-heap.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))
        # Let Spark clean up checkpoints that are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
