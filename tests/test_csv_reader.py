"""Reading delivered CSV files with drifting headers, gzip and malformed lines."""

import gzip
import os

from railpulse.plans import ingest
from railpulse.plans.delivery import csv_to_daily_performance
from railpulse.schemas import SERVICES_FEED_HEADERS
from railpulse.session import scratch_path
from railpulse.sources import feeds


def _write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path, "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _row(values: dict, header: list[str]) -> str:
    return ",".join(values.get(h, "") for h in header)


def test_layouts_align_by_name(spark):
    root = scratch_path(spark, "csv-reader").replace("file:", "")
    documented = SERVICES_FEED_HEADERS
    swapped = documented[:11] + documented[14:17] + documented[11:14] + documented[17:]
    extra = documented[:11] + ["Stop:Track section"] + documented[11:]
    lacking = [h for h in documented if h != "Service:Maximum delay"]
    # made-up stops: one per layout, plus malformed lines
    base = {"Service:RDT-ID": "7", "Service:Date": "2024-03-01", "Service:Type": "Sprinter",
            "Service:Company": " NS", "Service:Train number": "1234", "Stop:RDT-ID": "70",
            "Stop:Station code": "XA", "Stop:Station name": "\"Xa, perron A\"",
            "Stop:Arrival time": "2024-03-01T08:00:00+01:00", "Stop:Arrival delay": " 4",
            "Stop:Departure time": "2024-03-01T08:01:00+01:00", "Stop:Departure delay": "3.5",
            "Service:Maximum delay": "9", "Stop:Track section": "T1"}
    _write(f"{root}/a/doc.csv", [",".join(documented), _row(base, documented), "1,2,3"])
    _write(f"{root}/a/swapped.csv.gz", [",".join(swapped), _row({**base, "Stop:RDT-ID": "71"}, swapped)],
           compress=True)
    _write(f"{root}/b/extra.csv", [",".join(extra), _row({**base, "Stop:RDT-ID": "72"}, extra),
                                   _row(base, extra) + ",surplus"])
    _write(f"{root}/b/lacking.csv", [",".join(lacking), _row({**base, "Stop:RDT-ID": "73"}, lacking),
                                     '8,"2024-03-01,open quote'])
    df = feeds.read_evolving_csv(spark, root)
    assert df.columns[:20] == [h.lower().replace(":", "_").replace("-", "_").replace(" ", "_")
                               for h in documented]
    assert df.columns[20:] == ["stop_track_section", "_corrupt_record", "file_name", "ingest_datetime"]
    good = {r.stop_rdt_id: r for r in df.where("_corrupt_record IS NULL").collect()}
    assert sorted(good) == [70, 71, 72, 73]
    for r in good.values():
        assert (r.service_rdt_id, str(r.service_date), r.service_company, r.service_train_number) == \
            (7, "2024-03-01", " NS", 1234)
        assert r.stop_station_name == "Xa, perron A" and r.stop_arrival_delay == " 4"
        assert r.stop_arrival_time == "2024-03-01T08:00:00+01:00"
    assert good[72].stop_track_section == "T1" and good[70].stop_track_section is None
    assert good[73].service_maximum_delay is None and good[71].service_maximum_delay == "9"
    bad = df.where("_corrupt_record IS NOT NULL").collect()
    assert sorted(r._corrupt_record[:5] for r in bad) == ["1,2,3", "7,202", "8,\"20"]
    assert all(r.service_rdt_id is None for r in bad)
    assert {os.path.basename(r.file_name) for r in df.collect()} == \
        {"doc.csv", "swapped.csv.gz", "extra.csv", "lacking.csv"}


def test_sanitize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A:b` int, `a b` int")
    try:
        feeds.sanitize_columns(df)
    except ValueError:
        return
    raise AssertionError("colliding names were accepted")


def test_no_line_or_column_is_lost(spark):
    root = scratch_path(spark, "csv-reader").replace("file:", "")
    # made-up files: a new first column, an open quote in the last field, a quoted empty field
    _write(f"{root}/new.csv", ["Batch,Service:RDT-ID,Stop:Station name", 'b1,5,""', 'b2,6,"open', "b3,7,x"])
    rows = {r.batch: r for r in feeds.read_evolving_csv(spark, root).collect()}
    assert rows["b1"].service_rdt_id == 5 and rows["b1"].stop_station_name is None
    assert rows["b3"].stop_station_name == "x" and rows[None]._corrupt_record == 'b2,6,"open'


def test_blank_lines_repeated_headers_and_odd_separators_are_kept(spark):
    root = scratch_path(spark, "csv-reader").replace("file:", "")
    # made-up file: line 1 comes again twice, two blank lines, a value with Unicode line and paragraph separators
    head, name = "Service:RDT-ID,Stop:Station name", "Xa\u2028b\u2029 \"\"c\"\""
    _write(f"{root}/odd.csv", [head, f'1,"{name}"', "", head, "", head, "2,x"])
    _write(f"{root}/short.csv", [head])
    rows = feeds.read_evolving_csv(spark, root).collect()
    assert sorted((r.service_rdt_id or 0, r.stop_station_name or "", r._corrupt_record) for r in rows if r._corrupt_record is None) == [
        (0, "Stop:Station name", None), (0, "Stop:Station name", None), (1, name.replace('""', '"'), None), (2, "x", None)]
    assert [r._corrupt_record for r in rows if r._corrupt_record is not None] == ["", ""]


def test_types_that_no_longer_fit(spark):
    root = scratch_path(spark, "csv-types").replace("file:", "")
    # made-up files: train numbers become text in one layout
    _write(f"{root}/a.csv", ["Service:RDT-ID,Service:Train number,Service:Date", "1,12,2024-03-01", "2,13,2024-03-01"])
    _write(f"{root}/b.csv.gz", ["Service:Train number,Service:RDT-ID", "IC12,1", "13,"], compress=True)
    drift = ingest.feed_type_drift(spark, root).collect()
    assert [(r.files, r.column_name, r.stored_type, r.inferred_type) for r in drift] == [(1, "service_train_number", "int", "string")]


def test_second_delivery_replaces_every_table(spark):
    root = scratch_path(spark, "csv-delivery").replace("file:", "")
    # made-up station and stops, one file a delivery
    _write(f"{root}/stations.csv", ["rdt_id,code,uic,name_short,name_medium,name_long,slug,country,type,geo_lat,geo_lng",
                                    "1,XA,8400001,Xa,Xa,Xa,xa,NL,megastation,52.0,5.0"])
    for n, day in enumerate(["2024-03-01", "2024-03-02"]):
        stop = {"Service:RDT-ID": "7", "Service:Date": day, "Stop:RDT-ID": "70", "Stop:Station code": "XA",
                "Stop:Arrival time": f"{day}T08:00:00+01:00", "Stop:Departure time": f"{day}T08:01:00+01:00",
                "Stop:Arrival delay": "9", "Stop:Actual platform": "1"}
        _write(f"{root}/{n}/stops.csv.gz", [",".join(SERVICES_FEED_HEADERS), _row(stop, SERVICES_FEED_HEADERS),
                                            "1,2,3"], compress=True)
        daily = csv_to_daily_performance(spark, f"{root}/{n}", f"{root}/stations.csv", f"{root}/warehouse")
        assert [(str(r.full_date), r.total_stops, r.max_arrival_delay_min) for r in daily.collect()] == [(day, 1, 9)]
    assert spark.table("bronze_services").where("_corrupt_record = '1,2,3'").count() == 1
    about = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED fact_stops").collect()}
    assert "one stop at one station" in about["Comment"] and "quality=gold" in about["Table Properties"]
