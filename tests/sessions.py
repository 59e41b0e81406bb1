from pyspark.sql import SparkSession


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the same SparkContext and apply ``conf`` without affecting the original session."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
