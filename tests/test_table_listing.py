"""Reading a table with many buckets does not launch one listing task per bucket folder."""

from hoopmill.runtime import get_task_slots
from hoopmill.sources.keyed_table import BUCKETS_SETTING


def test_bucket_listing_uses_one_task_per_core(spark, workspace, set_conf):
    set_conf(BUCKETS_SETTING, str(get_task_slots(spark) + 40))
    bucketed_table = workspace.table("numbers", "id", bucket_by="id")
    bucketed_table.replace(spark.range(2000))

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = bucketed_table.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == 2000
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == get_task_slots(spark)
