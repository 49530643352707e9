"""Read the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    The operators require these columns and allow additional ones:

    - ``documents``: ``doc_id``, ``text``, ``source``
    - ``labels``: ``doc_id``, ``toxic``
    - ``benchmark``: ``item_id``, ``text``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
