"""Datasets on an S3-compatible object store.

Jobs take any Hadoop URI, so the same code writes to ``s3a://bucket/...`` or to a file
system path. The endpoint and keys are configuration, set on the session builder.
"""

from pyspark.sql import DataFrame, SparkSession

from eventloom.schemas import EVENT_SCHEMA


def s3a_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible endpoint with static keys.

    Pass them to ``SparkSession.builder.config(map=...)``; they need the ``hadoop-aws``
    module on the class path.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def dataset_uri(root: str, bucket: str, name: str) -> str:
    """The location of dataset ``name`` in ``bucket`` under ``root``.

    ``root`` is ``s3a://`` for an object store or any file-system URI.
    """
    if root.startswith("s3a://") or root == "s3a:":
        return f"s3a://{bucket}/{name}"
    return f"{root.rstrip('/')}/{bucket}/{name}"


def write_dataset(df: DataFrame, uri: str) -> None:
    df.write.mode("overwrite").parquet(uri)


def read_dataset(spark: SparkSession, uri: str, schema=EVENT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(uri)
