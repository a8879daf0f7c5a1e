import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import COLLIDING_COLUMN_NAMES, documents


@pytest.fixture
def cluttered(spark):
    """Provide a factory for documents with extra columns that collide with internal and given output column names."""

    def create_docs_df(rows, *output_columns: str):
        return documents(spark, rows).select(
            "*",
            *(
                F.lit("own").alias(name)
                for name in [*COLLIDING_COLUMN_NAMES, *output_columns]
            )
        )

    return create_docs_df
