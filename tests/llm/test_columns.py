from __future__ import annotations

from pyspark.sql.types import StringType

from roastledger.llm.columns import convert_column
from roastledger.session import session_conf
from tests.llm.corpus import documents

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_convert_column_preserves_session_config(spark):
    def convert_and_get_batch_bytes() -> str | None:
        convert_column(
            documents(spark, []), "text", "copy", StringType(), lambda texts: texts
        )
        return spark.conf.get(BATCH_BYTES_KEY, None)

    with session_conf(spark, {BATCH_BYTES_KEY: "32m"}):
        assert convert_and_get_batch_bytes() == "32m"
        spark.conf.unset(BATCH_BYTES_KEY)
        assert convert_and_get_batch_bytes() is None
