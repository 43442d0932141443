from stratolake.llm.frames import sample_training_rows
from stratolake.llm.headroom import BATCH_BYTES_SETTING, configure_for_python_udfs
from tests.support import settings, collect_values


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_df, partitioned_df = (
        spark.range(0, 5000, numPartitions=n).toDF("doc_id") for n in (1, 7)
    )
    sampled_ids = collect_values(sample_training_rows(single_df, 100), "doc_id")
    assert len(sampled_ids) == 100
    assert (
        collect_values(sample_training_rows(partitioned_df, 100), "doc_id")
        == sampled_ids
    )
    assert sample_training_rows(partitioned_df, 5000).count() == 5000


def test_configure_for_python_udfs_preserves_explicit_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "9m"}):
        configure_for_python_udfs(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
