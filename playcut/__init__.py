"""Transform game-server logs into time-ordered player histories and segments with Spark."""

from playcut.operators.parsing import LogParser
from playcut.operators.segmentation import cut_table
from playcut.plans.history import History
from playcut.plans.segment_job import JobReport, SegmentJob
from playcut.plans.segment_store import SegmentStore
from playcut.rules import Rules
from playcut.session import build_session

__all__ = [
    "History",
    "JobReport",
    "LogParser",
    "Rules",
    "SegmentJob",
    "SegmentStore",
    "build_session",
    "cut_table",
]
