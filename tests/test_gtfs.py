"""Reading GTFS feeds from folders and zips (made-up feeds)."""

import zipfile

import pytest

from omnibus.sources.gtfs import read_gtfs

FEED = {
    "stops.txt": '﻿stop_id,stop_name,stop_lat,stop_lon\n4120,"Plaza ""Mayor""",40.41,-3.70\npar_4_7,,40.42,-3.71\n',
    "routes.txt": "route_id,route_short_name\n001,1\n",
    "trips.txt": "route_id,service_id,trip_id,direction_id\n001,s,t0,0\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence\nt0,4120,1\nt0,par_4_7,2\n",
}


def write_feed(folder, files):
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")


def check(tables):
    stops = {r.stop_id: r for r in tables["stops"].collect()}
    assert stops["4120"].stop_name == 'Plaza "Mayor"' and stops["4120"].stop_lat == "40.41"
    assert "stop_desc" in tables["stops"].columns
    trips = tables["trips"].collect()
    assert trips[0].trip_headsign is None and trips[0].direction_id == "0"
    assert "shapes" not in tables


def test_folder_with_nested_files(spark, tmp_path):
    nested = tmp_path / "feed" / "inner"
    nested.mkdir(parents=True)
    write_feed(nested, FEED)
    check(read_gtfs(spark, str(tmp_path / "feed")))


def test_zip(spark, tmp_path):
    zpath = tmp_path / "feed.zip"
    with zipfile.ZipFile(zpath, "w") as z:
        for name, text in FEED.items():
            z.writestr(f"gtfs/{name}", text.encode("utf-8"))
    check(read_gtfs(spark, str(zpath)))


def test_missing_required_file(spark, tmp_path):
    files = dict(FEED)
    del files["stop_times.txt"]
    write_feed(tmp_path, files)
    with pytest.raises(FileNotFoundError, match="stop_times"):
        read_gtfs(spark, str(tmp_path))


def test_catalogue_from_feed(spark, tmp_path):
    from omnibus.plans.catalogue import catalogue_from_feed
    write_feed(tmp_path, FEED)
    c = catalogue_from_feed(spark, str(tmp_path))
    assert sorted((r.stop_id, r.is_terminus) for r in c.stop_lines.collect()) == [(7, False), (4120, True)]
    assert [r.line_label for r in c.lines.collect()] == ["1"]
