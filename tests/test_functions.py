import datetime as dt

from pyspark.sql import functions as F

from omnibus.functions.ids import decimal_text, integer_text, stop_int, truncated_int
from omnibus.functions.text import fold_destination, name_key
from omnibus.functions.time import envelope_time
from omnibus.operators.arrivals import observation_key


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_envelope_time_forms(spark):
    cases = {
        "2026-03-24T17:50:10.918Z": dt.datetime(2026, 3, 24, 17, 50, 10),
        "2026-03-24T18:50:10.918123": dt.datetime(2026, 3, 24, 17, 50, 10),   # winter, UTC+1
        "2026-03-29T12:00:00": dt.datetime(2026, 3, 29, 10, 0, 0),            # summer, UTC+2
        "2026-03-29T12:00:00+02:00": dt.datetime(2026, 3, 29, 10, 0, 0),
        "2026-03-29T12:00:00-01:30": dt.datetime(2026, 3, 29, 13, 30, 0),
        "2026-07-13T12:19:32.250000": dt.datetime(2026, 7, 13, 10, 19, 32),
        "24/03/2026 18:50:10": None,
        "2026": None,
        "": None,
        None: None,
    }
    for raw, want in cases.items():
        assert one(spark, envelope_time, raw) == want, raw


def test_stop_int(spark):
    cases = {"4120": 4120, " 73 ": 73, "par_4_4120": 4120, "-5": -5, "12A": None, "": None, None: None,
             "99999999999": None}
    for raw, want in cases.items():
        assert one(spark, stop_int, raw) == want, raw


def test_numbers_from_text(spark):
    assert one(spark, truncated_int, "12.7") == 12
    assert one(spark, truncated_int, "-12.7") == -12
    assert one(spark, truncated_int, "n/d") is None
    assert one(spark, truncated_int, "999999") == 999999
    assert one(spark, integer_text, "3017.0") == "3017"
    assert one(spark, integer_text, " 501 ") == "501"
    assert one(spark, decimal_text, "40,41") is None
    assert one(spark, decimal_text, "NaN") is None
    assert one(spark, decimal_text, " 40.5 ") == 40.5


def test_folding(spark):
    assert one(spark, name_key, "  Cuesta de Río Jerte ") == "CUESTA DE RIO JERTE"
    assert one(spark, name_key, "Íñigo Velasco") == "INIGO VELASCO"
    assert one(spark, fold_destination, 'Galería "La  Nube".') == "GALERIA LA NUBE"
    assert one(spark, fold_destination, "NTRA. SRA. DE BEGOÑA") == one(spark, fold_destination, "ntra sra de begona")


def test_observation_key_example(spark):
    import hashlib
    df = spark.createDataFrame([(86, "027", "501", dt.datetime(2026, 7, 13, 10, 19, 32))],
                               "s int, l string, b string, t timestamp")
    got = df.select(observation_key(F.col("s"), F.col("l"), F.col("b"), F.col("t")).alias("k")).first()["k"]
    assert got == hashlib.sha256(b"860275012026-07-13T10:19:32").hexdigest()
