from types import SimpleNamespace

import pytest

from wattledger.session import get_checkpoint_dir, configure, run_in_parallel


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    new_session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64m")

    conf = configure(configure(new_session)).conf
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "64m"
    assert conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
