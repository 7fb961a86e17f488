import pytest


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    """Reduce shuffle partitions, since task overhead dominates the operators' many short stages on small tables."""
    set_conf("spark.sql.shuffle.partitions", 3)
