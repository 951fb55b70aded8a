"""End to end on four tiny releases and two lookups, with output derived by hand.

All values are made up for the test.  The releases differ in columns and
column order; the first lacks the 10-year count column.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from vintagekit.plans.growth_map import growth_map
from vintagekit.plans.history_store import INGEST_COLUMNS
from vintagekit.sources import csv_lines as C

RELEASES = {
    "R2020Q1.csv": """institution,degree_level,inst_level,grad_cohort,cipcode,y1_ipeds_count,y5_ipeds_count
00000400,05,I,0000,00,7,8""",
    "R2020Q3.csv": """inst_level,institution,degree_level,cipcode,grad_cohort,y1_ipeds_count,y5_ipeds_count,y10_ipeds_count
I,00000100,05,00,0000,100,50,25
I,00000100,07,00,0000,10,,
I,00000100,05,52,0000,9,9,9
I,00000100,05,00,2016,9,9,9
S,00000100,05,00,0000,9,9,9
I,00000200,05,00,0000,,,
I,00000300,05,00,0000,0,0,0
I,00000400,05,00,0000,1,1,1
I,00000500,05,00,0000,5,0,0
I,00000600,05,00,0000,6,0,0""",
    "R2021Q2.csv": """y10_ipeds_count,y5_ipeds_count,y1_ipeds_count,institution,degree_level,inst_level,grad_cohort,cipcode,extra
1,1,999,00000100,05,I,0000,00,x
0,0,12.9,00000100,17,I,0000,00,x
0,10,30,00000200,05,I,0000,00,x
0,0,0,00000300,05,I,0000,00,x
0,0,3,00000700,05,I,0000,00,x""",
    "R2021Q4.csv": """institution,degree_level,inst_level,grad_cohort,cipcode,y1_ipeds_count,y5_ipeds_count,y10_ipeds_count
00000200,05,I,0000,00,1,1,1
00000800,05,I,0000,00,4,0,0
00000800,05,I,0000,00,6,0,0""",
}

CROSSWALK = """opeid,ipedsmatch,source
00000100,900100,1
00000200,900200,2
00000200,900200,3
00000300,900300,1
00000400,900400,1
00000500,900500,5
00000600,900600,1
00000800,900800,1"""

LOCATIONS = """UNITID,NAME,STFIP,LAT,LON
900100,"Alder College, Main",08,39.70,-104.90
900200,Birch Institute,48,30.20,-97.70
900300,Cedar College,36,42.60,-73.70
900400,Dogwood University,06,38.50,-121.40
900500,Elm College,17,39.80,-89.60
900800,Hazel College,41,44.90,-123.00"""

EXPECTED = """opeid,grad_count,date_release,degree_level,name,st,lat,lon
00000100,175,2020-07,05,"Alder College, Main",08,39.70,-104.90
00000100,10,2020-07,07,"Alder College, Main",08,39.70,-104.90
00000100,12,2021-04,17,"Alder College, Main",08,39.70,-104.90
00000200,40,2020-07,05,Birch Institute,48,30.20,-97.70
00000400,,2020-01,05,Dogwood University,06,38.50,-121.40
00000800,4,2021-10,05,Hazel College,41,44.90,-123.00
00000800,6,2021-10,05,Hazel College,41,44.90,-123.00
00000100,185,2020-07,00,"Alder College, Main",08,39.70,-104.90
00000100,12,2021-04,00,"Alder College, Main",08,39.70,-104.90
00000200,40,2020-07,00,Birch Institute,48,30.20,-97.70
00000400,,2020-01,00,Dogwood University,06,38.50,-121.40
00000800,10,2021-10,00,Hazel College,41,44.90,-123.00"""


def lines_frame(spark, files: dict[str, str]):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def table_from_csv(spark, name: str, text: str, columns):
    recs = C.records(C.tokenize(lines_frame(spark, {name: text})))
    return C.accepted(recs).select(*[C.field_by_name(c).alias(c) for c in columns])


def golden_map(spark):
    recs = C.records(C.tokenize(lines_frame(spark, RELEASES)))
    history = C.wide_rows(recs, INGEST_COLUMNS)
    crosswalk = table_from_csv(spark, "crosswalk.csv", CROSSWALK, ["opeid", "ipedsmatch", "source"])
    locations = table_from_csv(spark, "locations.csv", LOCATIONS, ["UNITID", "NAME", "STFIP", "LAT", "LON"])
    return growth_map(history, crosswalk, locations)


def test_golden_missing_column_is_null_not_zero(spark):
    got = golden_map(spark).filter(F.col("opeid") == "00000400").collect()
    assert [r.grad_count for r in got] == [None, None]
