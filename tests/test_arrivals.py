from foldwise.streaming.arrivals import create_file_stream_reader


def test_file_listing_uses_few_tasks_for_many_directories(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    n_dirs = 40 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    for i in range(n_dirs):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "upload.csv").write_text("id\n1\n")
    previous_job_ids = set(tracker.getJobIdsForGroup())
    create_file_stream_reader(session).text(str(tmp_path), recursiveFileLookup=True)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < n_dirs / 2
    )
