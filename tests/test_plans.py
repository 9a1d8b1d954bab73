"""Physical plans: no Python evaluation or cartesian products, filters pushed into scans,
payloads parsed once."""

import contextlib
import io

import pytest

from fleetstream.plans import cdc

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    
     cdc.cdc_latest_per_key,
    
])
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, bad


def test_spread_only_touches_narrow_inputs(spark):
    import tempfile

    from fleetstream.sources.tables import spread_narrow
    cores = spark.sparkContext.defaultParallelism
    base = tempfile.mkdtemp(prefix="fleetstream-spread-")
    spark.range(0, 10_000, numPartitions=cores * 4).write.parquet(f"{base}/wide")
    spark.range(0, 10_000, numPartitions=1).write.parquet(f"{base}/narrow")
    wide = spark.read.parquet(f"{base}/wide")
    assert spread_narrow(wide) is wide
    narrow = spark.read.parquet(f"{base}/narrow")
    spread = spread_narrow(narrow)
    assert spread is not narrow and spread.rdd.getNumPartitions() == cores
    assert "RoundRobinPartitioning" in plan_text(spread) and "RoundRobinPartitioning" not in plan_text(wide)
