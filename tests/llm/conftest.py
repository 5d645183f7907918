import pytest


@pytest.fixture
def several_slices(configure) -> None:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
