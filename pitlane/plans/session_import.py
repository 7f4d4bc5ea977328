"""Import of landed session records into flat tables of sessions and meetings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.sessions import flatten_events, session_records
from pitlane.schemas import SESSION_RECORD
from pitlane.sources.files import read_drifting_json


def import_session_records(spark: SparkSession, records: str, out: str) -> DataFrame:
    """Read the nested records below ``records``, write the tables ``sessions`` and
    ``meetings`` (one row per meeting) to ``out``, and return each session with its meeting.

    The records' fields may drift from file to file: keys as text or numbers, unknown
    fields as null or left out.
    """
    info = read_drifting_json(spark, records, SESSION_RECORD)
    session_records(info).write.parquet(f"{out}/sessions")
    flatten_events(info, session_number=None).write.parquet(f"{out}/meetings")
    meetings = spark.read.parquet(f"{out}/meetings").withColumnsRenamed({"id": "event_id", "name": "meeting_name"})
    sessions = spark.read.parquet(f"{out}/sessions")
    places = ("Country_Key", "Country_Code", "Country_Name", "Circuit_Key", "Circuit_ShortName")
    return sessions.join(meetings, "event_id", "left").select(
        "id", "session_number", "event_id", *sessions.columns[3:], "meeting_name", *(F.col(c) for c in places)
    )
