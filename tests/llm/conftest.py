import pytest

from fleetpace.operators.joins import broadcast_if_small


@pytest.fixture
def no_broadcasts(as_if_large, monkeypatch):
    """Disable size-based broadcasts, including ``broadcast_if_small``, to mimic a large corpus."""
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the shuffle bytes written since the test started."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_total_shuffle_bytes()
    return lambda: get_total_shuffle_bytes() - baseline
