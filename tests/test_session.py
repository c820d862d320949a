from emberflow.session import scale_settings


def test_scale_settings_size_partitions_from_input():
    big = scale_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)
    small = scale_settings(10 * 2**20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
