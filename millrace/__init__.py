"""PySpark streaming and batch jobs for a web shop's event streams."""

from millrace.operators.windows import cumulate, hop, tumble
from millrace.session import build_session
from millrace.sources.tables import ClockStamped, ParquetTables
from millrace.sources.topics import FolderTopics, KafkaTopics, TopicTables
from millrace.streaming.job import Job, Mode, RunningJob

__all__ = [
    "ClockStamped",
    "FolderTopics",
    "Job",
    "KafkaTopics",
    "Mode",
    "ParquetTables",
    "RunningJob",
    "TopicTables",
    "build_session",
    "cumulate",
    "hop",
    "tumble",
]
