"""mailframe: email-archive ingest and analytics as Spark DataFrame jobs.

Raw ZIP archives, loose RFC 822 files and decoded personal mailboxes become
one nested email table; corpus questions (average body length, weighted top
recipients and many more) are answered over it with built-in Spark
expressions.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python stages (unzipping, MIME decoding, mailbox decoders) ship this
# package's code inside the task closure, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
