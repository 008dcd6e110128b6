"""The command that runs one configured job, as cluster submission starts it:

    spark-submit run_job.py -c hdfs:///jobs/top_recipients.properties

The job file is read as the cluster's Spark reads any path. `sparkMaster` and
`sparkLocalDir` in it are for runs without spark-submit, whose own settings count
otherwise.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mailframe.plans import configured

_SESSION_SETTINGS = {"sparkMaster": "spark.master", "sparkLocalDir": "spark.local.dir"}


def _local_settings(path: str) -> dict[str, str]:
    """Session settings from a job file on this machine; others are read later."""
    if not os.path.isfile(path):
        return {}
    with open(path, encoding="utf-8") as lines:
        stated = configured.parse_properties(lines)
    return {name: stated[key] for key, name in _SESSION_SETTINGS.items() if stated.get(key)}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job of a job file and print what it reports, one `name=value` a
    line. Returns 0, or 1 with the reason on the error output."""
    parser = argparse.ArgumentParser(description="Run one configured email job.")
    parser.add_argument("-c", "--job-config", required=True, metavar="FILE", help="properties file of the job")
    path = parser.parse_args(arguments).job_config
    builder = SparkSession.builder
    if not os.environ.get("PYSPARK_GATEWAY_PORT"):  # not started by spark-submit
        builder = builder.config(map=_local_settings(path))
    spark = builder.getOrCreate()
    try:
        config = configured.load_config(spark, path)
        configured.validate(config, complete=True)
        spark.sparkContext.setJobDescription(config["jobName"])
        for name, value in configured.run_configured_job(spark, config).items():
            print(f"{name}={value}")
        return 0
    except Exception as reason:  # every failure must reach the submitter as a status
        print(f"job failed: {type(reason).__name__}: {reason}", file=sys.stderr)
        return 1
