"""Where published tables go."""

from courtside.config import WAREHOUSE_CONF, checkpoint_dir, warehouse_root


def test_warehouse_under_checkpoint_dir_unless_set(spark):
    base = checkpoint_dir(spark)
    assert base and warehouse_root(spark).startswith(base.rstrip("/"))
    spark.conf.set(WAREHOUSE_CONF, "/tmp/run-explicit-warehouse/")
    try:
        assert warehouse_root(spark) == "/tmp/run-explicit-warehouse"
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert warehouse_root(spark).startswith(base.rstrip("/"))
