"""A local session with the settings the library is tuned for.

On a cluster, build the session as usual; the library only needs
``spark.sql.session.timeZone=UTC`` (months and days are UTC) and a shared
``spark.checkpoint.dir`` for jobs that write.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM never compiles a method with more bytes of bytecode than this.
LONGEST_COMPILED_METHOD = 8000


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark split the code of wide projections into methods that the JVM compiles.

    By default such a projection becomes one long method, which runs interpreted and several times slower.
    For jobs started inside the block; the session's own value returns afterwards.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(LONGEST_COMPILED_METHOD))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "churnlens") -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        # Local runs only: a private folder stands in for the cluster's shared one.
        folder = tempfile.mkdtemp(prefix="churnlens-")
        spark.sparkContext.setCheckpointDir(folder)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
