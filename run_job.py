"""Run one configured job: spark-submit run_job.py -c FILE."""

import sys

from mailframe.plans.submit import main

if __name__ == "__main__":
    sys.exit(main())
