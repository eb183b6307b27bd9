"""Tables in parts keep few files, whatever wrote them."""

import glob

from pyspark.sql import functions as F

from straddlekit.sources.parts import read_parts, replace_parts


def test_a_part_has_one_file_however_many_tasks_computed_its_rows(spark, tmp_out):
    rows = spark.range(0, 600, 1, 12).select("id", F.concat(F.lit("m"), F.col("id") % 3).alias("part"))
    replace_parts(rows, tmp_out, "part", ["m0", "m1", "m2"])
    for part in ("m0", "m1", "m2"):
        assert len(glob.glob(f"{tmp_out}/part={part}/slot=1/*.parquet")) == 1
    assert read_parts(spark, tmp_out, "part", "id long").count() == 600
