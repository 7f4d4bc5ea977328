"""Session records whose fields drift; the records are made up for the test."""

import json

from pitlane.plans.session_import import import_session_records


def test_no_record_is_lost(spark, tmp_path):
    spa = {"Key": 7, "Name": " Spa é\n", "Country": {"Key": "3", "Code": "", "Name": None}, "Circuit": {"Key": 5, "ShortName": "007"}}
    records = [
        {"Key": "1", "Number": 4, "Name": "Race", "StartDate": "2024-01-01T10:00:00", "Meeting": {"Key": "7"}},
        {"Key": 2, "Number": "5", "Name": None, "GmtOffset": "-1 day, 19:00:00", "Meeting": spa, "Extra": [1, {"a": 2}]},
        {"Key": 3, "Name": {"en": "Sprint"}, "Meeting": None},
        {"Key": 4, "Meeting": {"Key": 8, "Country": "unknown"}},
    ]
    for n, record in enumerate(records):
        (tmp_path / "in" / f"day={n}").mkdir(parents=True)
        (tmp_path / "in" / f"day={n}" / "record.json").write_text(json.dumps(record) + "\n")
    got = {r.id: r for r in import_session_records(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].session_number == "4" and got[1].start_date == "2024-01-01T10:00:00" and got[1].local_timezone_utc_offset is None
    for n in (1, 2):  # both sessions of the meeting know what one of them says
        assert (got[n].meeting_name, got[n].Country_Key, got[n].Country_Code, got[n].Country_Name) == (spa["Name"], 3, "", None)
        assert (got[n].Circuit_Key, got[n].Circuit_ShortName) == (5, "007")
    assert got[3].event_id is None and got[4].event_id == 8 and got[4].Country_Key is None
    assert spark.read.parquet(str(tmp_path / "out" / "meetings")).count() == 2
